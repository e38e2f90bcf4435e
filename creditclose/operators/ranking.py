"""Global running totals and ranks that avoid sorting in a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, split

from creditclose.operators.joins import Join, salted_join, salt_hash
from creditclose.sources.staging import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exact, inclusive running total of ``value_col``; ``order_by`` must have no ties.

    The rows are range-partitioned and summed in parallel. One total per partition is collected
    to the driver to compute each partition's starting offset.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so both passes must read the same materialized partitioning.
    partitioned = materialize(partitioned)
    totals = partitioned.groupBy("_range").agg(F.sum(value_col))
    partition_totals = dict(totals.collect())
    ordered_totals = (
        partition_totals.get(index) or 0
        for index in range(max(partition_totals, default=0))
    )
    offsets = ",".join(map(str, accumulate(ordered_totals, initial=0)))
    offset = split(lit(offsets), ",").cast(f"array<{totals.dtypes[1][1]}>")[
        col("_range")
    ]

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = coalesce(F.sum(value_col).over(window), lit(0))
    return partitioned.withColumn(output_col, offset + local_total).drop("_range")


def salted_sort(df: DataFrame, sort_key: Column) -> DataFrame:
    """Sort globally like ``orderBy``, but allow rows with the same key to span partitions."""
    return _range_sort(_add_sort_key_and_salt(df, sort_key), "_sort_key").drop(
        "_sort_key"
    )


def sort_with_rank(df: DataFrame, sort_key: Column, rank_col: str) -> DataFrame:
    """Sort like ``salted_sort`` and prepend a rank column. ``sort_key`` must not be null.

    The rank is one plus the number of rows with a smaller key. Ties are counted first and ranked
    once, so any number of rows may share a key. ``df`` is read more than once, so materialize it
    first if it is expensive to compute.
    """
    counts = df.groupBy(sort_key.alias("_sort_key")).count()
    cumulative = with_running_total(counts, ["_sort_key"], "count", "_upto")
    ranks = cumulative.select(
        "_sort_key", (col("_upto") - col("count") + 1).alias(rank_col)
    )
    ranked = salted_join(
        _add_sort_key_and_salt(df, sort_key), Join(ranks, ["_sort_key"], unique=True)
    )
    return _range_sort(ranked.select(rank_col, *df.columns, "_spread"), rank_col)


def _add_sort_key_and_salt(df: DataFrame, sort_key: Column) -> DataFrame:
    return df.withColumns({"_sort_key": sort_key, "_spread": salt_hash(df)})


def _range_sort(salted_df: DataFrame, sort_col: str) -> DataFrame:
    return (
        salted_df.repartitionByRange(sort_col, "_spread")
        .drop("_spread")
        .sortWithinPartitions(sort_col)
    )
