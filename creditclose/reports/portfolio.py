"""Credit quality reports on the reconciled loan book. Every report counts each loan once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    isnotnull,
    row_number,
    try_divide,
    when,
    year,
)

from creditclose.functions.aggregates import sum_money
from creditclose.functions.credit import ratio_band, score_band, clean_credit_columns
from creditclose.operators.conform import unpivot_values
from creditclose.operators.quantiles import describe_by_histogram
from creditclose.plans.book import build_loan_book
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.plans.snapshot import is_included
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import RATIO_TYPE


def one_row_per_loan(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the report by loan, keeping the most complete, then most conservative, row."""
    return build_loan_book(Inputs(spark, data), settings)


def score_ltv_grid(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate loan counts and balances by category, origination score band and LTV band."""
    bands = {"score_band": score_band("orig_fico"), "ltv_band": ratio_band("orig_ltv")}
    grid_df = (
        build_loan_book(Inputs(spark, data), settings)
        .withColumns(bands)
        .groupBy("category", *bands)
        .agg(
            count("*").alias("loan_count"),
            count_if(is_included()).alias("reviewed_count"),
            sum_money("orig_balance").alias("balance"),
        )
    )
    category_balance = F.sum("balance").over(Window.partitionBy("category"))
    return grid_df.withColumn(
        "balance_share", _safe_divide(col("balance"), category_balance)
    )


def weighted_credit_rollup(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute balance-weighted mean scores and LTV by category, by source system and in total.

    Loans without a positive balance are excluded, and each mean ignores implausible values.
    """
    balance = col("orig_balance")

    def weighted_mean(name: str) -> Column:
        total_weight = F.sum(when(isnotnull(name), balance))
        return _safe_divide(F.sum(balance * col(name)), total_weight).alias(
            f"avg_{name}"
        )

    measures = [
        count("*").alias("loan_count"),
        sum_money(balance).alias("balance"),
        *map(weighted_mean, ["orig_fico", "curr_fico", "orig_ltv"]),
    ]
    grain = (
        when(grouping("category") == 0, "category")
        .when(grouping("source_code") == 0, "source")
        .otherwise("total")
    )
    rollup_df = (
        build_loan_book(Inputs(spark, data), settings)
        .filter(balance > 0)
        .withColumns(clean_credit_columns())
        .rollup("source_code", "category")
        .agg(*measures, grain.alias("grain"))
    )
    return rollup_df.select("grain", *rollup_df.columns[:-1])


def vintage_credit_quality(
    spark: SparkSession, data: InputData, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare underwriting by origination year: exact medians, p90 LTV and mean score change."""
    measures = {
        "score": [col("orig_fico").cast(RATIO_TYPE)],
        "ratio": ["orig_ltv"],
        "change": [(col("curr_fico") - col("orig_fico")).cast(RATIO_TYPE)],
    }
    group_cols = ["source_code", "vintage"]
    unpivoted_df = (
        build_loan_book(Inputs(spark, data), settings)
        .withColumns({**clean_credit_columns(), "vintage": year("orig_date")})
        .select(*group_cols, unpivot_values(measures, "measure", "value"))
    )

    def pivot_stat(measure: str, stat_name: str) -> Column:
        return F.max(when(col("measure") == measure, col(stat_name)))

    return (
        describe_by_histogram(unpivoted_df, [*group_cols, "measure"], "value", [50, 90])
        .groupBy(*group_cols)
        .agg(
            F.max("row_count").alias("loan_count"),
            pivot_stat("score", "p50").cast("int").alias("median_orig_fico"),
            pivot_stat("ratio", "p50").alias("median_orig_ltv"),
            pivot_stat("ratio", "p90").alias("p90_orig_ltv"),
            pivot_stat("change", "mean").alias("mean_score_change"),
        )
    )


def highest_ltv_loans(
    spark: SparkSession,
    data: InputData,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 25,
) -> DataFrame:
    """Return the ``top`` loans by LTV per source and category, breaking ties by larger balance.

    Spark applies the rank limit in every task before the shuffle, so large groups stay cheap.
    """
    rank_window = Window.partitionBy("source_code", "category").orderBy(
        desc("orig_ltv"), desc_nulls_last("orig_balance"), "account_id"
    )
    return (
        build_loan_book(Inputs(spark, data), settings)
        .filter(isnotnull("orig_ltv"))
        .withColumn("ltv_rank", row_number().over(rank_window))
        .filter(col("ltv_rank") <= top)
        .select(
            *LOAN_KEY_COLUMNS,
            "category",
            "ltv_rank",
            "orig_ltv",
            "orig_fico",
            "orig_balance",
            "included",
        )
    )


def _safe_divide(part: Column, total: Column) -> Column:
    """Divide as doubles, since decimal division loses precision. Return null if ``total`` is 0."""
    return try_divide(part.cast("double"), total.cast("double"))
