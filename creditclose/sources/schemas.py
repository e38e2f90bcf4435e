"""Schemas for all input tables. Keys are not unique and nearly every column is nullable."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

RATIO_TYPE = "decimal(9,4)"

_INGESTION_COLUMNS = {"period_suffix": "string", "loaded_at": "timestamp_ntz"}

SCHEMAS: dict[str, dict[str, str]] = {
    "loans": {
        "date_key": "int",
        "source_code": "string",
        "account_id": "string",
        "formatted_id": "string",
        "category": "string",
        "orig_balance": "decimal(18,2)",
        "curr_fico": "int",
        "lien_position": "int",
        "orig_date": "date",
        "loan_status": "string",
        "loaded_at": "timestamp_ntz",
    },
    "origination": {"customer_key": "string", "min_fico": "int"},
    "loan_facts": {"loan_key": "string", "ltv": RATIO_TYPE, "cltv": RATIO_TYPE},
    "employee_facts": {"customer_key": "string", "ltv": RATIO_TYPE, "cltv": RATIO_TYPE},
    "collateral": {
        "collateral_key": "string",
        "guarantor_fico": "int",
        "final_ltv": RATIO_TYPE,
    },
    "review_afs": {
        "account_no": "string",
        "formatted_no": "string",
        "orig_ltv": RATIO_TYPE,
        "original_fico": "int",
        "current_fico": "int",
        "check_mark": "string",
        **_INGESTION_COLUMNS,
    },
    "review_ml": {
        "account_no": "string",
        "original_ltv_used": RATIO_TYPE,
        "original_fico": "int",
        "current_fico": "int",
        "checked": "string",
        **_INGESTION_COLUMNS,
    },
    "review_il": {
        "account_no_0002": "string",
        "final_ltv": RATIO_TYPE,
        "original_fico": "int",
        "current_fico": "int",
        "manually_checked": "string",
        **_INGESTION_COLUMNS,
    },
    "review_sheets": {
        "sheet_id": "bigint",
        "list_code": "string",
        "period_suffix": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
}

# Join key of each lookup table. Lookups with the same key are adjacent so they can reuse a shuffle.
LOOKUP_KEYS = {
    "origination": "customer_key",
    "employee_facts": "customer_key",
    "loan_facts": "loan_key",
    "collateral": "collateral_key",
}

# Canonical fields common to all review lists.
REVIEW_FIELDS = (
    "account_id",
    "formatted_id",
    "orig_ltv",
    "orig_fico",
    "curr_fico",
    "check_status",
)


@dataclass(frozen=True)
class ReviewList:
    """Mapping from review fields to one team's table columns and spreadsheet headers."""

    code: str
    table: str
    fields: Mapping[str, tuple[str, str]]

    @property
    def columns(self) -> dict[str, str]:
        return {field: column for field, (column, _) in self.fields.items()}

    @property
    def headers(self) -> dict[str, str]:
        return {field: header for field, (_, header) in self.fields.items()}


# Column names and spreadsheet headers exactly as the three review teams use them.
REVIEW_LISTS = (
    ReviewList(
        "AFS",
        "review_afs",
        {
            "account_id": ("account_no", "Account #"),
            "formatted_id": ("formatted_no", "BISYS #"),
            "orig_ltv": ("orig_ltv", "Orig LTV"),
            "orig_fico": ("original_fico", "Original FICO"),
            "curr_fico": ("current_fico", "Current FICO"),
            "check_status": ("check_mark", "CHECK"),
        },
    ),
    ReviewList(
        "ML",
        "review_ml",
        {
            "account_id": ("account_no", "Account #"),
            "formatted_id": ("account_no", "Account #"),
            "orig_ltv": ("original_ltv_used", "Original LTV Used"),
            "orig_fico": ("original_fico", "Original FICO"),
            "curr_fico": ("current_fico", "Current FICO"),
            "check_status": ("checked", "CHECKED"),
        },
    ),
    ReviewList(
        "IL",
        "review_il",
        {
            "account_id": ("account_no_0002", "Account No# (0002)"),
            "formatted_id": ("account_no_0002", "Account No# (0002)"),
            "orig_ltv": ("final_ltv", "Final LTV"),
            "orig_fico": ("original_fico", "Original FICO"),
            "curr_fico": ("current_fico", "Current FICO"),
            "check_status": ("manually_checked", "Manually Checked?"),
        },
    ),
)

REVIEW_TABLES = tuple(review_list.table for review_list in REVIEW_LISTS)

# The eight input tables of the month-end close.
CLOSE_INPUTS = ("loans", *LOOKUP_KEYS, *REVIEW_TABLES)


def lookup_value_columns(name: str) -> list[str]:
    """Return the non-key columns of a lookup table."""
    return [column for column in SCHEMAS[name] if column != LOOKUP_KEYS[name]]
