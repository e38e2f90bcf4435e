"""Run streaming queries that write to output tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from creditclose.operators.conform import empty_dataframe
from creditclose.plans.reviews import read_review_entries
from creditclose.session import (
    BYTES_PER_TASK,
    max_partition_bytes,
    shuffle_partitions,
    limit_task_size,
)
from creditclose.sources.folders import Folder
from creditclose.sources.inputs import Inputs
from creditclose.sources.schemas import REVIEW_TABLES
from creditclose.sources.tables import Table

# State is never evicted, so keep it on disk in RocksDB unless the session overrides this.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger options for a stream.

    Attributes:
        bytes_per_batch: Soft limit on the bytes read per input per batch, in whole files. A backlog
            is processed in batches of this size, so an interruption loses at most one batch of
            work. Defaults to one scan task's bytes per shuffle partition, so it scales with the
            cluster.
        files_per_batch: Limit batches by file count instead of bytes.
        every: Keep running with this processing-time trigger interval, such as ``"5 minutes"``.
            By default the job stops when it has caught up, and resumes on its next run.
    """

    bytes_per_batch: int | None = None
    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def read_input_stream(
    inputs: Inputs,
    name: str,
    stream_options: StreamOptions,
    *,
    small_batches: bool = False,
) -> DataFrame:
    """Read an input table as a stream.

    A stream has a fixed number of state partitions. With ``small_batches``, the default batch size
    is capped so that each task can sort its rows in memory.
    """
    # By default Spark ignores new files that are over a week older than the newest one.
    reader_options = {"maxFileAge": "36500d"}
    if stream_options.files_per_batch is None:
        batch_bytes = stream_options.bytes_per_batch or _default_batch_bytes(
            inputs.spark, small_batches
        )
        reader_options["maxBytesPerTrigger"] = str(batch_bytes)
    else:
        reader_options["maxFilesPerTrigger"] = str(stream_options.files_per_batch)
    return inputs.stream(name, **reader_options)


def _default_batch_bytes(spark: SparkSession, small_batches: bool) -> int:
    task_bytes = (
        min(max_partition_bytes(spark), BYTES_PER_TASK)
        if small_batches
        else max_partition_bytes(spark)
    )
    return task_bytes * shuffle_partitions(spark)


def read_review_stream(
    inputs: Inputs, stream_options: StreamOptions, *month_ends: date
) -> DataFrame:
    """Read the three review lists as a single stream of entries."""
    streams = {
        name: read_input_stream(inputs, name, stream_options) for name in REVIEW_TABLES
    }
    return read_review_entries(inputs.replacing(**streams), *month_ends)


def aggregate_running_totals(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running aggregates per key, with ``is_new`` set in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side first. ``current_timestamp`` is fixed per batch, even on replay, so a
    group is new if and only if its minimum and maximum timestamps are equal.
    """
    is_new = (F.min("_seen_at") == F.max("_seen_at")).alias("is_new")
    return (
        stream.withColumn("_seen_at", current_timestamp())
        .groupBy(*keys)
        .agg(is_new, *aggregates)
    )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to the table.

    Writers must record the batch ID in the commit metadata by passing ``batch=batch_id``.
    """
    return "batch" not in table.notes or table.notes["batch"] < batch_id


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    stream_options: StreamOptions,
    *,
    stateful: bool = False,
) -> None:
    """Pass each batch's new or updated rows to ``process_batch`` until the query terminates.

    The last batch can be replayed after a restart, so ``process_batch`` must check
    ``is_batch_pending``. If no batch runs, it is called with an empty one so that its tables are
    still created. Batches are cached only for ``stateful`` streams; otherwise each action re-reads
    the source files.
    """
    spark, has_run = stream.sparkSession, False

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_run
        has_run = True
        if stateful:
            # Force evaluation to commit the batch's state, even if ``process_batch`` skips it.
            batch_df.persist().count()
        try:
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": stream_options.every}
        if stream_options.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    # A file source plans each batch's scan in this session, not in the stream's cloned session.
    with limit_task_size(spark) if stateful else nullcontext():
        with _with_default_conf(spark, STATE_CONF):
            query = writer.start(checkpointLocation=checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not has_run:
        process_batch(empty_dataframe(spark, stream.schema), _BEFORE_FIRST_BATCH)


@contextmanager
def _with_default_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream copies the config at startup."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
