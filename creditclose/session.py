"""Spark session setup and tuning for the close jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Fallback skew handling for keys with few but very large rows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Passes and batches generate the same code, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Approximate maximum number of ledger rows to sort per task (about 100 MB in memory).
ROWS_PER_TASK = 500_000
# Approximate compressed file size of ROWS_PER_TASK rows.
BYTES_PER_TASK = 8 * 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def limit_task_size(
    spark: SparkSession, row_count: int = 0
) -> AbstractContextManager[None]:
    """Temporarily size scans and a shuffle of ``row_count`` rows so tasks aggregate in memory."""
    conf = {
        "spark.sql.files.maxPartitionBytes": min(
            max_partition_bytes(spark), BYTES_PER_TASK
        ),
        "spark.sql.shuffle.partitions": estimate_task_count(spark, row_count),
    }
    return overriding(spark, conf)


@contextmanager
def overriding(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Override session config for queries run within the block, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def build_session(
    app_name: str = "creditclose",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned session. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()
