"""Detect credit values that pass the range checks but are outliers within their peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, sqrt, struct

from creditclose.functions.credit import select_by_lien, clean_credit_columns
from creditclose.operators.conform import unpivot_values, project
from creditclose.operators.joins import Join, salted_join
from creditclose.operators.quantiles import describe_by_histogram
from creditclose.plans.book import build_loan_book
from creditclose.plans.scope import LOAN_KEY_COLUMNS
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import RATIO_TYPE
from creditclose.sources.staging import materialize

# The interquartile range (IQR) of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Lower bound on the IQR, in points, for peer groups concentrated at a single policy value.
MIN_IQR = 5

# Quartiles of small groups are noisy, so the variance is scaled by 1 + this / peer count.
SMALL_SAMPLE_ALLOWANCE = 8


def credit_value_anomalies(
    spark: SparkSession,
    data: InputData,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = 3.5,
) -> DataFrame:
    """Flag in-range FICO scores and LTV ratios that are outliers among similar loans, for review.

    Also checks ``score_change`` (current minus origination score), which catches a wrong score
    that looks normal on its own. Peer groups are defined by source, category and lien class.
    ``deviation`` is a robust z-score: the distance from the peer median in standard deviations.
    The standard deviation is estimated from the IQR so that outliers cannot mask each other, and
    is inflated smoothly as the peer group gets smaller.
    """
    measures = {
        "orig_ltv": ["orig_ltv"],
        "orig_fico": [col("orig_fico").cast(RATIO_TYPE)],
        "curr_fico": [col("curr_fico").cast(RATIO_TYPE)],
        "score_change": [(col("curr_fico") - col("orig_fico")).cast(RATIO_TYPE)],
    }
    loan_kind = struct(
        "category", select_by_lien("lien_position", lit("first"), lit("other"))
    )
    values_df = (
        materialize(build_loan_book(Inputs(spark, data), settings))
        .withColumns({**clean_credit_columns(), "loan_kind": loan_kind})
        .select(
            *LOAN_KEY_COLUMNS,
            "category",
            "loan_kind",
            unpivot_values(measures, "field_name", "value"),
        )
        .filter(isnotnull("value"))
        .withColumn("peers", struct("field_name", "source_code", "loan_kind"))
    )

    peer_stats_df = describe_by_histogram(values_df, ["peers"], "value", [25, 50, 75])
    joined_df = salted_join(
        values_df, Join(materialize(peer_stats_df), ["peers"], unique=True)
    )
    small_sample_factor = sqrt(1 + SMALL_SAMPLE_ALLOWANCE / col("value_count"))
    robust_stddev = (
        greatest(col("p75") - col("p25"), lit(MIN_IQR))
        / NORMAL_IQR
        * small_sample_factor
    )
    return project(
        joined_df,
        *LOAN_KEY_COLUMNS,
        "category",
        "field_name",
        "value",
        peer_count="value_count",
        peer_median="p50",
        deviation=(col("value") - col("p50")) / robust_stddev,
    ).filter(F.abs("deviation") > threshold)
