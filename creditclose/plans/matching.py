"""Count the matches of each open ledger row in each table, without join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, isnotnull, lit

from creditclose.functions.text import TextMatch
from creditclose.operators.joins import Join
from creditclose.plans.reviews import get_month_end_reviews
from creditclose.plans.scope import join_loans, open_loans_with_keys
from creditclose.settings import Settings
from creditclose.sources.inputs import Inputs

# The ledger join key for each table, in the order in which audits list the tables.
MATCH_KEYS = {
    "origination": "customer_key",
    "loan_facts": "loan_key",
    "employee_facts": "customer_key",
    "collateral": "collateral_key",
    "reviews": "review_key",
}


def count_rows_per_key(
    df: DataFrame, key: str, count_col: str, text_match: TextMatch
) -> DataFrame:
    """Count the rows for each non-null key, normalized according to ``text_match``."""
    non_null_df = df.filter(isnotnull(key))
    return non_null_df.groupBy(text_match.key(key)).count().toDF(key, count_col)


def count_matches(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return open ledger rows with their join keys and a match count per ``MATCH_KEYS`` table."""
    loans = open_loans_with_keys(inputs.open()["loans"], settings)
    text_match = settings.text_match
    reviews = get_month_end_reviews(inputs, settings).withColumnRenamed(
        "account_id", "review_key"
    )
    joins = []
    for name, key in sorted(MATCH_KEYS.items(), key=lambda item: item[1]):
        table = reviews if name == "reviews" else inputs[name]
        joins.append(
            Join(count_rows_per_key(table, key, name, text_match), [key], unique=True)
        )
    return join_loans(loans, *joins).fillna(0, list(MATCH_KEYS))


def row_counts_after_joins() -> dict[str, Column]:
    """Return the cumulative fan-out of a ``count_matches`` row after each successive join."""
    row_counts, fanout = {}, lit(1)
    for name in MATCH_KEYS:
        fanout = row_counts[name] = fanout * greatest(name, lit(1))
    return row_counts
