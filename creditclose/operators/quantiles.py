"""Exact quantiles of low-cardinality columns, such as scores and percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when


def describe_by_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and each ``p<percentile>`` per group.

    Uses the nearest-rank method: the p-quantile of n non-null values is the one at position
    ceil(p * n). Rows are first counted per distinct value, so the work per group is bounded by
    the cardinality of ``value_col``, not by the size of the group.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("_rows"), count(value_col).alias("_values")
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_upto": F.sum("_values").over(window.orderBy(value_col)),
            "_all": F.sum("_values").over(window),
        }
    )
    quantiles = [
        F.min(
            when(col("_upto") * 100 >= col("_all") * percentile, col(value_col))
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    total = F.sum(col(value_col) * col("_values")).cast("double")
    return cumulative.groupBy(*group_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_values").alias("value_count"),
        try_divide(total, F.sum("_values")).alias("mean"),
        *quantiles,
    )
