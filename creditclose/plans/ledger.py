"""Resolve duplicate and restated ledger rows to one version per loan and month-end.

A century has 1,200 month-ends, so a window over one deduplicated loan is small no matter how
often the loan occurs in the raw ledger.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import coalesce, count, isnotnull, lit

from creditclose.functions import ColumnOrName
from creditclose.functions.aggregates import latest_first
from creditclose.functions.periods import is_month_end
from creditclose.functions.text import TextMatch, normalize_columns
from creditclose.operators.joins import balanced_aggregate
from creditclose.operators.lookup import first_per_key
from creditclose.plans.scope import (
    LOAN_PARTITION_KEYS,
    LOAN_KEY_COLUMNS,
    in_sources,
    is_reported,
)
from creditclose.settings import Settings

VERSION_COLUMNS = (
    "formatted_id",
    "category",
    "orig_balance",
    "curr_fico",
    "lien_position",
    "orig_date",
    "loan_status",
    "loaded_at",
)

# Break ties between versions loaded at the same time, so that input order never matters.
_TIE_BREAKERS = (
    "curr_fico",
    "loan_status",
    "category",
    "formatted_id",
    "lien_position",
    "orig_balance",
    "orig_date",
)


def is_valid_loan_month() -> Column:
    """Return whether a ledger row has non-null loan keys and a month-end date."""
    return is_month_end("date_key") & isnotnull("source_code") & isnotnull("account_id")


def normalize_loan_months(loans: DataFrame) -> DataFrame:
    """Filter to valid loan-month rows and normalize the loan keys, category and status."""
    return loans.filter(is_valid_loan_month()).withColumns(
        normalize_columns(*LOAN_KEY_COLUMNS, "category", "loan_status")
    )


def version_precedence(
    columns: Collection[str] = VERSION_COLUMNS,
) -> list[ColumnOrName]:
    """Return the sort order for versions, latest first.

    Tie-breakers that cannot affect ``columns`` are omitted so that they are not read.
    """
    positions = [
        position
        for position, name in enumerate(_TIE_BREAKERS, start=1)
        if name in columns
    ]
    return [latest_first("loaded_at"), *_TIE_BREAKERS[: max(positions, default=0)]]


def get_latest_versions(
    loans: DataFrame, columns: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the latest version of each loan per month-end, with a ``versions`` count."""
    order_by = version_precedence(columns)
    keys = [*LOAN_PARTITION_KEYS, "date_key"]

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        return first_per_key(df, keys, order_by, columns, versions=count("*"))

    latest = balanced_aggregate(
        normalize_loan_months(loans), LOAN_PARTITION_KEYS, deduplicate_versions
    )
    return latest.select("date_key", *LOAN_KEY_COLUMNS, *columns, "versions")


def get_latest_loans(loans: DataFrame, settings: Settings, *columns: str) -> DataFrame:
    """Return the latest versions for the reported sources, with ``is_open`` derived from them."""
    settings = replace(settings, text_match=TextMatch.FOLDED)
    scope_columns = (
        ["loan_status"] if settings.categories is None else ["loan_status", "category"]
    )
    latest = get_latest_versions(
        loans.filter(in_sources(settings)), [*columns, *scope_columns]
    )
    is_open = coalesce(is_reported(settings), lit(False))
    return latest.select(
        "date_key", *LOAN_KEY_COLUMNS, *columns, is_open.alias("is_open")
    )


def get_ledger_month_ends(loans: DataFrame) -> DataFrame:
    """Return the distinct ``date_key`` values of ``get_latest_versions`` (at most 1,200 rows)."""
    return loans.filter(is_valid_loan_month()).select("date_key").distinct()


def loan_history_window() -> WindowSpec:
    """Return a window over the month-ends of each deduplicated loan, oldest first."""
    return Window.partitionBy(*LOAN_PARTITION_KEYS).orderBy("date_key")
