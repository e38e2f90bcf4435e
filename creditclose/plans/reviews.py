"""Consolidate the three manual-review lists into one."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from creditclose.functions.aggregates import fingerprint, row_hash
from creditclose.functions.credit import CREDIT_FIELDS
from creditclose.functions.periods import suffix_to_date_key, to_suffix
from creditclose.functions.text import TextMatch
from creditclose.operators.conform import conform, deduplicate, union_by_name
from creditclose.operators.joins import Join
from creditclose.operators.lookup import as_lookup
from creditclose.settings import Settings
from creditclose.sources.inputs import Inputs
from creditclose.sources.schemas import (
    REVIEW_FIELDS,
    REVIEW_LISTS,
    REVIEW_TABLES,
    ReviewList,
)

REVIEW_COLUMNS = (*REVIEW_FIELDS, "source_code")
REVIEW_TEXT_COLUMNS = ("account_id", "formatted_id", "check_status")

# Reviews join to ledger rows on these keys, regardless of which list they come from.
REVIEW_JOIN_KEYS = ("review_key", "date_key")

# The sort order used to pick a review where only one per loan is allowed.
REVIEW_PRECEDENCE = ("source_code", *CREDIT_FIELDS, "check_status")


def conform_review_list(df: DataFrame, review_list: ReviewList) -> DataFrame:
    """Map a review list to the common schema and tag it with its source system."""
    ingestion_cols = {"period_suffix": "period_suffix", "loaded_at": "loaded_at"}
    return conform(
        df, {**review_list.columns, **ingestion_cols}, {"source_code": review_list.code}
    )


def read_review_entries(inputs: Inputs, *month_ends: date) -> DataFrame:
    """Union the three lists, filtered to ``month_ends`` if given. Also supports streaming."""
    inputs.open(REVIEW_TABLES)
    entries = union_by_name(
        conform_review_list(inputs[item.table], item) for item in REVIEW_LISTS
    )
    if not month_ends:
        return entries
    return entries.filter(
        col("period_suffix").isin([to_suffix(day) for day in month_ends])
    )


def fingerprint_reviews(inputs: Inputs, month_end: date) -> str:
    """Fingerprint the month-end's review entries, to detect later whether they have changed."""
    return (
        read_review_entries(inputs, month_end)
        .agg(fingerprint(row_hash(REVIEW_COLUMNS)))
        .first()[0]
    )


def deduplicate_reviews(entries: DataFrame, text_match: TextMatch) -> DataFrame:
    """Drop duplicate entries. Entries for the same account with different values are all kept."""
    return deduplicate(
        entries.select(*REVIEW_COLUMNS, "period_suffix"),
        REVIEW_TEXT_COLUMNS,
        text_match,
    )


def get_month_end_reviews(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the consolidated, deduplicated review list for ``settings.as_of``."""
    entries = read_review_entries(inputs, settings.as_of)
    return deduplicate_reviews(entries, settings.text_match).drop("period_suffix")


def review_join_keys(text_match: TextMatch) -> dict[str, Column]:
    """Return expressions that derive ``REVIEW_JOIN_KEYS`` from a review's columns."""
    return {
        "date_key": suffix_to_date_key("period_suffix"),
        "review_key": text_match.key("account_id"),
    }


def build_review_join(
    entries: DataFrame, text_match: TextMatch, how: str = "left"
) -> Join:
    """Build the join that adds each distinct review to keyed ledger rows as ``review_*`` columns."""
    keys = review_join_keys(text_match)
    lookup_df = as_lookup(
        deduplicate_reviews(entries, text_match), keys, REVIEW_COLUMNS, "review"
    )
    normalized_cols = {name: text_match.key(name) for name in REVIEW_TEXT_COLUMNS}
    probe = entries.withColumns({**keys, **normalized_cols}).drop("loaded_at")
    return Join(lookup_df, REVIEW_JOIN_KEYS, how, probe=probe)
