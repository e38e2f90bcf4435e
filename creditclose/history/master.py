"""The loan master: each loan's current state, upserted from the ledger's monthly loads."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    trunc,
    when,
)

from creditclose.functions.aggregates import (
    fingerprint,
    highest,
    latest_first,
    row_hash,
)
from creditclose.functions.text import normalize_columns
from creditclose.operators.conform import union_by_name
from creditclose.operators.joins import balanced_aggregate, estimated_bytes
from creditclose.operators.lookup import first_per_key
from creditclose.plans.ledger import is_valid_loan_month, version_precedence
from creditclose.plans.scope import LOAN_PARTITION_KEYS, LOAN_KEY_COLUMNS
from creditclose.session import BYTES_PER_TASK, overriding, shuffle_partitions
from creditclose.sources.casting import InputError
from creditclose.sources.folders import Folder, PathLike, resolve_output_folder
from creditclose.sources.inputs import InputData, Inputs
from creditclose.sources.tables import Table

log = logging.getLogger(__name__)

CURRENT_STATE_COLUMNS = (
    "formatted_id",
    "category",
    "orig_balance",
    "curr_fico",
    "loan_status",
)
MAX_BUCKETS = 256
# A single task merges each bucket until bucket size exceeds this multiple of BYTES_PER_TASK.
MAX_TASKS_PER_BUCKET = 4

_LATEST_VALUE_COLUMNS = ("last_key", "loaded_at", *CURRENT_STATE_COLUMNS)
_STORED_COLUMNS = (
    *LOAN_PARTITION_KEYS,
    "bucket",
    *_LATEST_VALUE_COLUMNS,
    "first_key",
    "rows_seen",
)
# Bucket for rows without a valid loan key or month-end.
_REJECTED_BUCKET = -1

# Fingerprints of the ledger rows, keyed by load and then by bucket.
LoadFingerprints = dict[str, dict[str, str]]
# Reads the loan states in the given buckets.
StateReader = Callable[[Sequence[str]], DataFrame]


def loan_master_upsert(
    spark: SparkSession, data: InputData, *, output: PathLike | None = None
) -> DataFrame:
    """Incrementally upsert the ledger's loads into ``loan_master`` and return the table.

    A load is all rows ingested in one calendar month. Its summary and row fingerprints are stored
    in ``loan_master_loads``. Late-arriving rows never overwrite a newer month. On a rerun,
    unchanged loads are skipped, changed loads replace their previous contribution, and loads no
    longer in the ledger are retained. Only buckets with affected loans are rewritten. Use
    ``read_rejected_rows`` to get the rows without a valid loan key or month-end.
    """
    folder = resolve_output_folder(spark, output)
    loads = _get_loads_table(folder)
    master = Table(folder / "loan_master", ["bucket"])
    _ingest_loads(Inputs(spark, data)["loans"], loads)

    ingested = loads.notes["contents"]
    applied = master.notes.get("contents", {})
    changed_loads = {
        load: ingested[load] for load in applied if applied[load] != ingested[load]
    }
    if changed_loads:
        _reprocess_changed_loads(master, loads, changed_loads)
    for load in sorted(ingested.keys() - applied.keys()):
        merge_load(master, loads, load)
    if not master.exists:
        master.replace(loads.read().select(*_STORED_COLUMNS))
    return master.read().select(
        *LOAN_KEY_COLUMNS, "first_key", "last_key", "rows_seen", *CURRENT_STATE_COLUMNS
    )


def read_rejected_rows(folder: Folder) -> DataFrame:
    """Return the distinct rejected ledger rows, with their occurrence count in ``rows_seen``."""
    rejected_df = (
        _get_loads_table(folder).read().filter(col("bucket") == _REJECTED_BUCKET)
    )
    return rejected_df.select("rejected.*", "rows_seen")


def merge_load(master: Table, loads: Table, load: str) -> None:
    """Upsert one load into the master: insert new loans and update existing ones."""
    fingerprints = loads.notes["contents"][load]

    def read_states(buckets: Sequence[str]) -> DataFrame:
        updates_df = _read_load_states(loads, [load], buckets)
        return (
            updates_df.unionByName(master.read([name] for name in buckets))
            if master.exists
            else updates_df
        )

    _write_buckets(
        master, read_states, loads.notes["buckets"], fingerprints, {load: fingerprints}
    )


def _reprocess_changed_loads(
    master: Table, loads: Table, changed_loads: LoadFingerprints
) -> None:
    """Rebuild the buckets affected by changes to applied loads, using the stored load summaries."""
    applied = master.notes["contents"]
    affected_buckets = {
        bucket
        for load in changed_loads
        for bucket, _ in changed_loads[load].items() ^ applied[load].items()
    }
    _write_buckets(
        master,
        partial(_read_load_states, loads, applied),
        loads.notes["buckets"],
        affected_buckets,
        changed_loads,
    )


def _get_loads_table(folder: Folder) -> Table:
    return Table(folder / "loan_master_loads", ["load"])


def _read_load_states(
    loads: Table, names: Iterable[str], buckets: Iterable[str]
) -> DataFrame:
    bucket_filter = col("bucket").isin(set(map(int, buckets)) - {_REJECTED_BUCKET})
    return (
        loads.read([name] for name in names)
        .filter(bucket_filter)
        .select(*_STORED_COLUMNS)
    )


def _write_buckets(
    master: Table,
    states: StateReader,
    buckets: int,
    affected_buckets: Iterable[str],
    merged_loads: LoadFingerprints,
) -> None:
    """Merge and overwrite the affected buckets, avoiding a shuffle if each fits in one task."""
    spark = master.root.spark
    bucket_ids = sorted(affected_buckets)
    num_tasks = math.ceil(estimated_bytes(states(bucket_ids)) / BYTES_PER_TASK)
    if num_tasks > buckets * MAX_TASKS_PER_BUCKET:
        # Bucketing uses the same hash as the shuffle, so when the partition count is a multiple
        # of the bucket count, each task writes to a single bucket.
        state_dfs = [
            states(bucket_ids).repartition(
                math.ceil(num_tasks / buckets) * buckets, *LOAN_PARTITION_KEYS
            )
        ]
    else:
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = (
            min(max(num_tasks, num_cores), len(bucket_ids)) if num_tasks > 1 else 1
        )
        state_dfs = [
            states(bucket_ids[offset::num_tasks]).coalesce(1)
            for offset in range(num_tasks)
        ]
    merged_df = union_by_name(map(_merge_states, state_dfs))
    fingerprints = master.notes.get("contents", {}) | merged_loads
    # Without this override, Spark runs a union of single-partition DataFrames as one task.
    with overriding(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        master.replace_partitions(
            [[bucket] for bucket in bucket_ids], merged_df, contents=fingerprints
        )
    log.info("merged the loads of %s", ", ".join(merged_loads))


def _merge_states(states: DataFrame) -> DataFrame:
    return first_per_key(
        states,
        [*LOAN_PARTITION_KEYS, "bucket"],
        [highest("last_key"), latest_first("loaded_at")],
        _LATEST_VALUE_COLUMNS,
        first_key=F.min("first_key"),
        rows_seen=F.sum("rows_seen"),
    )


def _ingest_loads(loans: DataFrame, loads: Table) -> None:
    """Summarise new and changed loads. Reruns first detect them with a scan that shuffles no ledger rows."""
    spark = loans.sparkSession
    stored_fingerprints = loads.notes.get("contents", {})
    num_buckets = loads.notes.get("buckets") or min(
        shuffle_partitions(spark), MAX_BUCKETS
    )
    is_valid = coalesce(is_valid_loan_month(), lit(False))
    df = loans.withColumns(
        {
            "load": trunc(col("loaded_at").cast("date"), "month").cast("string"),
            "digest": row_hash(loans.columns),
            "rejected": when(~is_valid, struct(*loans.columns)),
        }
    ).withColumns(normalize_columns(*LOAN_KEY_COLUMNS, "category", "loan_status"))
    bucket = when(
        is_valid, pmod(F.hash(*LOAN_PARTITION_KEYS), lit(num_buckets))
    ).otherwise(_REJECTED_BUCKET)
    df = df.withColumn("bucket", bucket)

    if stored_fingerprints:
        pending_loads = [
            load
            for load, current in _fingerprint_loads(df).items()
            if stored_fingerprints.get(load) != current
        ]
        if not pending_loads:
            return
        df = df.filter(reduce(or_, map(_build_load_filter, pending_loads)))
    staged = loads.write(
        balanced_aggregate(
            df, LOAN_PARTITION_KEYS, _summarise_loads, multiple_of=num_buckets
        )
    )
    new_fingerprints = _fingerprint_loads(loads.scan(staged))
    loads.publish(
        staged,
        [[load] for load in new_fingerprints],
        contents=stored_fingerprints | new_fingerprints,
        buckets=num_buckets,
    )


def _summarise_loads(rows: DataFrame) -> DataFrame:
    """Reduce each load to the latest state per loan, plus its distinct rejected rows."""
    return first_per_key(
        rows.withColumnRenamed("date_key", "last_key"),
        [*LOAN_PARTITION_KEYS, "load", "bucket", "rejected"],
        [highest("last_key"), *version_precedence(CURRENT_STATE_COLUMNS)],
        _LATEST_VALUE_COLUMNS,
        first_key=F.min("last_key"),
        rows_seen=count("*"),
        digest=F.sum("digest"),
    )


def _fingerprint_loads(rows: DataFrame) -> LoadFingerprints:
    fingerprints: LoadFingerprints = defaultdict(dict)
    for load, bucket, value in (
        rows.groupBy("load", "bucket").agg(fingerprint("digest")).collect()
    ):
        if load is None:
            raise InputError("loans: rows without loaded_at belong to no load")
        fingerprints[load][str(bucket)] = value
    return dict(fingerprints)


def _build_load_filter(load: str) -> Column:
    """Build a range filter on the raw ``loaded_at`` column to allow Parquet predicate pushdown."""
    start = lit(load).cast("timestamp_ntz")
    return (col("loaded_at") >= start) & (
        col("loaded_at") < start + expr("INTERVAL 1 MONTH")
    )
