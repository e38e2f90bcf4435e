"""Filters and join keys for the ledger rows in scope for a close."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from creditclose.functions.keys import KEY_NAMES, ledger_key
from creditclose.functions.periods import from_date_key, is_month_end, to_date_key
from creditclose.functions.text import TextMatch
from creditclose.operators.joins import Join, salted_join
from creditclose.settings import Settings

# The columns that identify a loan; two source systems may use the same account id.
LOAN_KEY_COLUMNS = ("source_code", "account_id")
LOAN_ID_COLUMNS = (*LOAN_KEY_COLUMNS, "formatted_id")

# The loan key for grouping, highest cardinality first: Spark sorts on a prefix of the first key.
LOAN_PARTITION_KEYS = ("account_id", "source_code")


def in_month_ends(*month_ends: date) -> Column:
    """Match the month-ends on the raw column, to allow partition and row-group pruning."""
    return col("date_key").isin([to_date_key(day) for day in month_ends])


def in_sources(settings: Settings) -> Column:
    return settings.text_match.is_one_of("source_code", settings.sources)


def has_status(settings: Settings) -> Column:
    return settings.text_match.is_one_of("loan_status", [settings.status])


def in_categories(settings: Settings) -> Column:
    if settings.categories is None:
        return lit(True)
    return settings.text_match.is_one_of("category", settings.categories)


def is_commercial(settings: Settings) -> Column:
    """Return whether the loan is commercial, meaning the collateral system holds its values.

    A null category yields false.
    """
    has_commercial_category = settings.text_match.is_one_of(
        "category", settings.commercial_categories
    )
    return coalesce(has_commercial_category, lit(False))


def is_reported(settings: Settings) -> Column:
    """Return whether a ledger row is in scope for the report of its own date."""
    return in_sources(settings) & has_status(settings) & in_categories(settings)


def filter_open_loans(loans: DataFrame, settings: Settings) -> DataFrame:
    """Return the reported ledger rows for ``settings.as_of``, including duplicates."""
    return loans.filter(in_month_ends(settings.as_of)).filter(is_reported(settings))


def filter_open_loan_history(loans: DataFrame, settings: Settings) -> DataFrame:
    """Return the reported ledger rows for all month-ends, including duplicates."""
    return loans.filter(is_month_end("date_key")).filter(is_reported(settings))


def collect_month_ends(loans: DataFrame) -> list[date]:
    """Collect the distinct month-ends in the ledger rows, oldest first (at most 1,200)."""
    date_keys = loans.select("date_key").distinct().filter(is_month_end("date_key"))
    return sorted(from_date_key(row.date_key) for row in date_keys.collect())


def normalized_keys(
    text_match: TextMatch, key_names: Iterable[str] = KEY_NAMES
) -> dict[str, Column]:
    """Return expressions for the named ledger join keys, normalized according to ``text_match``."""
    return {name: text_match.key(ledger_key(name, text_match)) for name in key_names}


def with_join_keys(
    loans: DataFrame, text_match: TextMatch, key_names: Iterable[str] = KEY_NAMES
) -> DataFrame:
    """Add the named join keys, normalized according to ``text_match``."""
    return loans.withColumns(normalized_keys(text_match, key_names))


def open_loans_with_keys(loans: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows of ``filter_open_loans`` with all join keys added."""
    return with_join_keys(filter_open_loans(loans, settings), settings.text_match)


def join_loans(
    loans: DataFrame, *joins: Join, keys: dict[str, Column] | None = None
) -> DataFrame:
    """Apply ``salted_join`` to ledger rows, using existing join keys or deriving ``keys``."""
    return salted_join(loans, *joins, spread_by=LOAN_ID_COLUMNS, derived=keys)
