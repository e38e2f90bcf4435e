"""The reconciled loan book, with one record per loan, used as the basis for reports and models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, lit, nvl2

from creditclose.functions import ColumnOrName
from creditclose.functions.aggregates import highest
from creditclose.functions.credit import CREDIT_FIELDS
from creditclose.functions.text import normalize_columns
from creditclose.operators.lookup import first_per_key
from creditclose.plans.scope import LOAN_PARTITION_KEYS, LOAN_KEY_COLUMNS
from creditclose.plans.snapshot import reconcile
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import Inputs

BOOK_COLUMNS = (
    "category",
    "orig_balance",
    "lien_position",
    "orig_date",
    "orig_ltv",
    "orig_fico",
    "curr_fico",
    "included",
)


def record_precedence() -> list[ColumnOrName]:
    """Return the sort order for deduplicating loans: most complete, then most conservative."""
    null_count = sum(nvl2(name, lit(0), lit(1)) for name in CREDIT_FIELDS)
    riskiest_first = [highest("orig_ltv"), "orig_fico", "curr_fico"]
    return [
        null_count,
        *riskiest_first,
        "category",
        "orig_balance",
        "lien_position",
        "orig_date",
        "included",
    ]


def normalize_identified_loans(snapshot: DataFrame) -> DataFrame:
    """Drop snapshot rows without an account id, and normalize the loan keys and category."""
    return snapshot.filter(isnotnull("account_id")).withColumns(
        normalize_columns(*LOAN_KEY_COLUMNS, "category")
    )


def deduplicate_loans(snapshot: DataFrame, **aggregates: Column) -> DataFrame:
    """Select one row per loan from a snapshot with balances, and add per-loan ``aggregates``."""
    normalized = normalize_identified_loans(snapshot)
    records = first_per_key(
        normalized, LOAN_PARTITION_KEYS, record_precedence(), BOOK_COLUMNS, **aggregates
    )
    return records.select(*LOAN_KEY_COLUMNS, *BOOK_COLUMNS, *aggregates)


def build_loan_book(inputs: Inputs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the month-end's loans, each with its snapshot row count as ``report_rows``."""
    snapshot = reconcile(inputs, replace(settings, include_balance=True))
    return deduplicate_loans(snapshot, report_rows=count("*"))
