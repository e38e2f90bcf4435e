"""Reconcile the report with its inputs using control totals and value-level lineage."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from creditclose.functions.aggregates import sum_counts, sum_money
from creditclose.functions.credit import (
    CREDIT_FIELDS,
    select_by_lien,
    matched_or_fallback,
)
from creditclose.functions.text import TextMatch, normalize_columns
from creditclose.operators.conform import count_differences, project
from creditclose.plans.matching import count_matches, row_counts_after_joins
from creditclose.plans.scope import (
    LOAN_ID_COLUMNS,
    in_month_ends,
    in_sources,
    is_commercial,
)
from creditclose.plans.snapshot import (
    build_copartitioned_lookups,
    fill_from_joined_review,
    is_included,
    get_matched_loans,
    reconcile,
)
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import REVIEW_TABLES


def control_totals(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the row count and balance after each filter and join, from ledger to extracts.

    Shows where loans are dropped or double-counted. The joins are not executed: each ledger row is
    weighted by the number of output rows it would produce.
    """
    inputs = Inputs(spark, data)
    filter_weights = {"period": lit(1), "source": in_sources(settings).cast("int")}
    join_weights = {"open": lit(1), **row_counts_after_joins()}
    join_weights["included"] = when(col("reviews") > 0, join_weights["reviews"])
    period_loans = inputs["loans"].filter(in_month_ends(settings.as_of))
    return _compute_stage_totals(period_loans, filter_weights, first_number=1).union(
        _compute_stage_totals(
            count_matches(inputs, settings),
            join_weights,
            first_number=len(filter_weights) + 1,
        )
    )


def value_provenance(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Identify the source system or review that supplied each reported score and ratio."""
    is_commercial_loan = is_commercial(settings)
    uses_guarantor_score = is_commercial_loan & isnotnull("collateral_guarantor_fico")
    ratio_table = matched_or_fallback(
        "employee_facts_found", lit("employee"), lit("loan_facts")
    )
    ratio_column = select_by_lien("lien_position", lit("ltv"), lit("cltv"))
    system_by_field = {
        "orig_fico": when(uses_guarantor_score, "collateral").otherwise("origination"),
        "orig_ltv": when(is_commercial_loan, "collateral").otherwise(
            concat_ws("_", ratio_table, ratio_column)
        ),
        "curr_fico": lit("loans"),
    }
    origin_columns = {
        f"{name}_origin": when(isnotnull(name), system)
        .when(isnotnull(f"review_{name}"), "review")
        .otherwise("missing")
        for name, system in system_by_field.items()
    }
    loans_with_origins = fill_from_joined_review(
        get_matched_loans(Inputs(spark, data), settings).withColumns(origin_columns)
    )
    output_columns = [
        column for name in system_by_field for column in (name, f"{name}_origin")
    ]
    return project(
        loans_with_origins,
        *LOAN_ID_COLUMNS,
        *output_columns,
        review_list="review_source_code",
    )


def backfill_completeness(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count nulls backfilled from reviews and nulls remaining, per source, category and field."""
    group_columns = ["source_code", "category"]

    def build_completeness_stats(name: str) -> Column:
        is_missing = isnull(name)
        is_unfilled = is_missing & isnull(f"review_{name}")
        return struct(
            count("*").alias("row_count"),
            count_if(is_missing).alias("missing_before"),
            count_if(is_missing & ~is_unfilled).alias("filled"),
            count_if(is_unfilled & is_included()).alias("missing_reviewed"),
            count_if(is_unfilled & ~is_included()).alias("missing_unreviewed"),
            (count_if(~is_unfilled) / count("*")).alias("complete_share"),
        ).alias(name)

    return (
        get_matched_loans(Inputs(spark, data), settings)
        .withColumns(normalize_columns(*group_columns))
        .groupBy(*group_columns)
        .agg(*map(build_completeness_stats, CREDIT_FIELDS))
        .unpivot(group_columns, list(CREDIT_FIELDS), "field_name", "gaps")
        .select(*group_columns, "field_name", "gaps.*")
    )


def exact_text_differences(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List report rows that would change if matching were sensitive to case and trailing spaces."""
    inputs = Inputs(spark, data)
    return count_differences(
        folded_rows=reconcile(inputs, replace(settings, text_match=TextMatch.FOLDED)),
        exact_rows=reconcile(inputs, replace(settings, text_match=TextMatch.EXACT)),
    )


def late_arrival_impact(
    spark: SparkSession,
    data: InputData,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: datetime | None = None,
) -> DataFrame:
    """List report rows changed by late-arriving ledger rows and reviews, to decide on a rerun.

    Compares the report as of ``cutoff`` (by default the first close) with the current report.
    """
    inputs = Inputs(spark, data).open()
    inputs_at_cutoff = inputs.loaded_before(
        cutoff or settings.first_close, ["loans", *REVIEW_TABLES]
    )
    lookups = build_copartitioned_lookups(inputs, settings)
    return count_differences(
        first_rows=reconcile(inputs_at_cutoff, settings, lookups=lookups),
        current_rows=reconcile(inputs, settings, lookups=lookups),
    )


def _compute_stage_totals(
    loans: DataFrame, weights: dict[str, Column], first_number: int
) -> DataFrame:
    """Return one row of totals per stage, computed in a single pass.

    A stage's weight is the number of rows that each ledger row produces at that stage.
    """
    stage_totals = [
        struct(
            lit(stage_number).alias("stage_no"),
            lit(stage).alias("stage"),
            sum_counts(weight).alias("row_count"),
            sum_money(col("orig_balance") * weight).alias("balance"),
        )
        for stage_number, (stage, weight) in enumerate(
            weights.items(), start=first_number
        )
    ]
    return loans.agg(array(*stage_totals).alias("stages")).select(inline("stages"))
