"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditclose.sources.folders import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back.

    This truncates the lineage like a checkpoint, but downstream steps can still prune columns,
    and Spark plans their joins using the actual data size.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark) / "rows").path
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize the DataFrame, or return ``None`` if it is empty, without an extra Spark job.

    A partitioned write creates a partition folder only if there are rows. An ``Observation`` would
    also work, but in Spark 4.1 it prevents the session from sending fitted MLlib models to
    executors.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(df.sparkSession) / "rows"
    with_partition_column = df.withColumn("stored_part", lit(0))
    with _enable_shuffle_cleanup(spark):
        with_partition_column.write.partitionBy("stored_part").parquet(folder.path)
    partition_dir = folder / "stored_part=0"
    return (
        spark.read.schema(df.schema).parquet(partition_dir.path)
        if partition_dir.exists()
        else None
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize the DataFrame and register it as a temp view, replacing any existing one."""
    materialized_df = materialize(df)
    materialized_df.createOrReplaceTempView(name)
    return materialized_df


def unstage(spark: SparkSession, name: str) -> bool:
    """Drop a staged temp view and return whether it existed."""
    return spark.catalog.dropTempView(name)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
