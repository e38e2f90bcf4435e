"""Audits of manual reviews that are unmatched, suspect or in conflict with a source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    nvl2,
    sort_array,
    struct,
    when,
)

from creditclose.functions.credit import CREDIT_VALUE_TYPE, CREDIT_FIELDS
from creditclose.functions.text import TextMatch, normalize_text, normalize_columns
from creditclose.operators.conform import unpivot_values, project
from creditclose.operators.edits import find_single_edit_pairs
from creditclose.operators.joins import Join, salted_join
from creditclose.plans.reviews import (
    REVIEW_COLUMNS,
    get_month_end_reviews,
    read_review_entries,
    build_review_join,
)
from creditclose.plans.scope import (
    LOAN_KEY_COLUMNS,
    LOAN_ID_COLUMNS,
    in_month_ends,
    in_sources,
    is_reported,
    join_loans,
    open_loans_with_keys,
    filter_open_loans,
    with_join_keys,
)
from creditclose.plans.snapshot import get_reviewed_loans
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.staging import materialize

# Ledger row statuses, ranked by how close the row is to being reported (closest first).
_REVIEW_STATUSES = ("reported", "not_open", "other_source", "other_period")


def orphan_reviews(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List reviews that the report silently drops because no open loan matches, with the reason."""
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    in_period = in_month_ends(settings.as_of)
    status_rank = (
        when(in_period & is_reported(settings), 0)
        .when(in_period & in_sources(settings), 1)
        .when(in_period, 2)
        .otherwise(3)
    )
    best_ranks = (
        with_join_keys(inputs["loans"], text_match, ["review_key"])
        .groupBy("review_key")
        .agg(F.min(status_rank).alias("standing"))
    )
    reviews = get_month_end_reviews(inputs, settings).withColumn(
        "review_key", text_match.key("account_id")
    )
    reason = coalesce(
        get(lit(list(_REVIEW_STATUSES)), "standing"),
        nvl2("account_id", lit("unknown"), lit("no_account")),
    )
    ranked_reviews = salted_join(
        materialize(reviews), Join(best_ranks, ["review_key"], unique=True)
    )
    return project(ranked_reviews, *REVIEW_COLUMNS, reason=reason).filter(
        col("reason") != "reported"
    )


def orphan_review_suggestions(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each reviewed account missing from the ledger, list all open loans at edit distance 1."""
    inputs = Inputs(spark, data)
    ledger = with_join_keys(inputs["loans"], TextMatch.FOLDED, ["review_key"])
    ledger = ledger.filter(isnotnull("review_key"))
    entries = read_review_entries(inputs, settings.as_of).filter(
        isnotnull("account_id")
    )
    review_keys = project(entries, review_key=normalize_text("account_id")).distinct()

    unmatched_keys = review_keys.join(
        ledger.select("review_key").distinct(), "review_key", "anti"
    )
    open_loan_keys = filter_open_loans(ledger, settings).select("review_key").distinct()
    pairs = find_single_edit_pairs(unmatched_keys, open_loan_keys).toDF(
        "review_account", "suggested_key", "edit_kind"
    )
    return pairs.withColumn(
        "candidates", count("*").over(Window.partitionBy("review_account"))
    )


def suspect_review_matches(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find loans matched to a review from another system's list or with a conflicting loan id."""
    inputs = Inputs(spark, data)
    text_match = settings.text_match
    reviewed_loans = join_loans(
        open_loans_with_keys(inputs["loans"], settings),
        build_review_join(
            read_review_entries(inputs, settings.as_of), text_match, "inner"
        ),
    )
    issue = when(
        text_match.key("source_code") != col("review_source_code"), "other_list"
    ).when(
        text_match.key("formatted_id") != text_match.key("review_formatted_id"),
        "id_conflict",
    )
    return project(
        reviewed_loans,
        *LOAN_ID_COLUMNS,
        review_list="review_source_code",
        review_formatted_id="review_formatted_id",
        check_status="review_check_status",
        issue=issue,
    ).filter(isnotnull("issue"))


def conflicting_reviews(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List accounts with multiple distinct reviews and the spread of their values."""
    reviews = get_month_end_reviews(Inputs(spark, data), settings).filter(
        isnotnull("account_id")
    )
    credit_values = struct(*CREDIT_FIELDS)
    return (
        reviews.groupBy(settings.text_match.key("account_id").alias("account_id"))
        .agg(
            count("*").alias("review_rows"),
            array_join(sort_array(collect_set("source_code")), ",").alias("lists"),
            (F.max("orig_ltv") - F.min("orig_ltv")).alias("ltv_spread"),
            (F.max("orig_fico").cast("long") - F.min("orig_fico")).alias(
                "orig_fico_spread"
            ),
            (F.max("curr_fico").cast("long") - F.min("curr_fico")).alias(
                "curr_fico_spread"
            ),
            (F.min(credit_values) != F.max(credit_values)).alias("values_differ"),
        )
        .filter(col("review_rows") > 1)
    )


def review_system_differences(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List source system values that differ from the reviewed value.

    The report keeps the system value, so these must be corrected at the source.
    """
    value_pairs = {
        name: [
            col(column).cast(CREDIT_VALUE_TYPE) for column in (name, f"review_{name}")
        ]
        for name in CREDIT_FIELDS
    }
    system_value = col("system_value")
    review_value = col("review_value")
    return (
        get_reviewed_loans(Inputs(spark, data), settings)
        .withColumns(normalize_columns(*LOAN_KEY_COLUMNS))
        .select(
            *LOAN_KEY_COLUMNS,
            unpivot_values(value_pairs, "field_name", "system_value", "review_value"),
        )
        .filter(system_value != review_value)
        .distinct()
        .withColumn("difference", review_value - system_value)
    )
