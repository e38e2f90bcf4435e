"""Detect a bad score feed, invalid IDs or a truncated lookup without shuffling the ledger.

Each task pre-aggregates its rows into small summaries, and only those are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from creditclose.functions.credit import SCORE_RANGE
from creditclose.functions.keys import KEY_NAMES, PLACEHOLDER_KEY
from creditclose.functions.text import TextMatch, normalize_text, normalize_columns
from creditclose.operators.conform import unpivot_values, project, union_by_name
from creditclose.operators.quantiles import describe_by_histogram
from creditclose.plans.scope import filter_open_loan_history, with_join_keys
from creditclose.session import shuffle_partitions
from creditclose.settings import DEFAULT_SETTINGS, Settings
from creditclose.sources.folders import PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.schemas import LOOKUP_KEYS
from creditclose.sources.tables import Table

PERCENTILES = (5, 25, 50, 75, 95)
ALL_SOURCES = "ALL"

# Log2 of the sketch sizes, giving standard errors of about 0.8 and 0.55 percent.
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 15

# Theta sketches are large, so per-task sketches are first merged into this many groups.
MERGE_GROUPS = 128


def approx_score_quantiles(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute five quantiles of the valid current FICO scores per ledger date and category.

    There are only 551 valid scores, so a histogram is both exact and smaller than a quantile
    sketch.
    """
    scores_df = Inputs(spark, data)["loans"].filter(
        col("curr_fico").between(*SCORE_RANGE)
    )
    group_columns = ["date_key", "category"]
    stats_df = describe_by_histogram(
        scores_df.withColumns(normalize_columns("category")),
        group_columns,
        "curr_fico",
        PERCENTILES,
    )
    quantiles = {
        percentile: ["row_count", f"p{percentile}"] for percentile in PERCENTILES
    }
    return stats_df.select(
        *group_columns, unpivot_values(quantiles, "pct", "row_count", "fico_estimate")
    )


def approx_distinct_customers(
    spark: SparkSession,
    data: InputData,
    *,
    output: PathLike | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate monthly and cumulative distinct customer keys of open loans, per source.

    The ledger's HyperLogLog sketches are merged into ``customer_sketches``. The merge is
    idempotent, so a later run can process either just the new month or the whole ledger again.
    """
    loans_df = filter_open_loan_history(Inputs(spark, data)["loans"], settings)
    group_columns = ["date_key", "source_code"]
    sketches_df = (
        with_join_keys(loans_df, TextMatch.FOLDED, ["customer_key"])
        .filter(~col("customer_key").isin("", PLACEHOLDER_KEY))
        .withColumns(normalize_columns("source_code"))
        .groupBy(*group_columns)
        .agg(hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("sketch"))
    )
    table = Table(resolve_output_folder(spark, output) / "customer_sketches")
    if table.exists:
        combined_df = table.read().unionByName(sketches_df)
        sketches_df = combined_df.groupBy(*group_columns).agg(
            hll_union_agg("sketch").alias("sketch")
        )
    return estimate_customer_counts(table.replace(sketches_df))


def estimate_customer_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative customer counts from sketches, per source and overall."""
    monthly_df = (
        sketches_df.withColumn(
            "source_code", explode(array("source_code", lit(ALL_SOURCES)))
        )
        .groupBy("date_key", "source_code")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("source_code").orderBy("date_key")
    )
    return project(
        monthly_df,
        "date_key",
        "source_code",
        month_estimate=hll_sketch_estimate("sketch"),
        to_date_estimate=hll_sketch_estimate(cumulative_sketch),
    )


def approx_hot_keys(
    spark: SparkSession, data: InputData, *, one_in: int = 1000
) -> DataFrame:
    """Find hot keys: join keys that occur in at least one in ``one_in`` ledger rows.

    One bad lookup row with such a key would join to all of those rows. A frequent-items pass finds
    at most about ``one_in`` candidates per key column, with no false negatives. A second pass
    counts only those candidates.
    """
    loans_df = Inputs(spark, data)["loans"]
    keys_df = with_join_keys(loans_df, TextMatch.FOLDED).select(*KEY_NAMES)
    # Build one summary per task slot rather than per file to keep the final merge small.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    frequent_items_df = keys_df.coalesce(num_partitions).freqItems(
        list(KEY_NAMES), support=0.9 / one_in
    )
    candidates_df = frequent_items_df.select(
        unpivot_values(
            {name: [f"{name}_freqItems"] for name in KEY_NAMES}, "key_name", "values"
        )
    ).select("key_name", explode("values").alias("key_value"))
    return (
        keys_df.unpivot([], list(KEY_NAMES), "key_name", "key_value")
        .join(broadcast(candidates_df), ["key_name", "key_value"], "semi")
        .groupBy("key_name", "key_value")
        .agg(count("*").alias("row_estimate"))
        .filter(col("row_estimate") * one_in >= loans_df.agg(count("*")).scalar())
    )


def approx_key_overlap(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate each lookup's key overlap with the ledger, to catch truncated or reformatted feeds.

    Each table is scanned once to build theta sketches, which are intersected to avoid a join.
    """
    inputs = Inputs(spark, data)
    key_names = list(dict.fromkeys(LOOKUP_KEYS.values()))
    ledger_keys_df = with_join_keys(
        inputs["loans"], TextMatch.FOLDED, key_names
    ).unpivot([], key_names, "set", "key")
    lookup_key_dfs = [
        project(inputs[name], set=lit(name), key=normalize_text(key))
        for name, key in LOOKUP_KEYS.items()
    ]
    partial_sketches_df = (
        union_by_name([ledger_keys_df, *lookup_key_dfs])
        .filter(isnotnull("key"))
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("set", "merge_group")
        # Hash the keys first: sketches ignore empty strings, which are valid keys here.
        .agg(theta_sketch_agg(xxhash64("key"), THETA_LG_NOM_ENTRIES).alias("sketch"))
    )

    def merge_sketches(set_name: str) -> Column:
        set_sketch = when(col("set") == set_name, col("sketch"))
        return theta_union_agg(set_sketch, THETA_LG_NOM_ENTRIES).alias(set_name)

    def estimate_overlap(lookup: str, key: str) -> list[Column]:
        cardinalities = [theta_sketch_estimate(key), theta_sketch_estimate(lookup)]
        return [
            *cardinalities,
            least(
                theta_sketch_estimate(theta_intersection(key, lookup)), *cardinalities
            ),
        ]

    overlaps = {
        lookup: estimate_overlap(lookup, key) for lookup, key in LOOKUP_KEYS.items()
    }
    return partial_sketches_df.agg(
        *map(merge_sketches, [*key_names, *LOOKUP_KEYS])
    ).select(
        unpivot_values(
            overlaps, "lookup_name", "loan_keys", "lookup_keys", "shared_keys"
        )
    )
