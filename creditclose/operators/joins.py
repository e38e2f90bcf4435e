"""Skew-resistant equi-joins that salt hot keys on either side.

A table that is small enough to broadcast is joined directly: there is no shuffle, so key skew
does not matter. For the others, a single job samples the join keys of all sides. The rows of each
hot key are then split into salt buckets, and the other side's rows for that key are replicated to
every bucket. When a hot key in one table fans out left rows, their keys in later joins are
treated as hot too. The sample is also used to estimate the tasks needed to sort in memory.
Sampling only affects partitioning; the result is the same as that of a plain join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_, mul, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from creditclose.operators.conform import quoted
from creditclose.session import (
    BYTES_PER_TASK,
    ROWS_PER_TASK,
    shuffle_partitions,
    estimate_task_count,
)
from creditclose.sources.staging import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# Salt buckets are hashed to tasks, so they are sized smaller than a task to even out collisions.
SLICES_PER_TASK = 4
# Spark estimates table size from compressed files; a hash table is at least this much larger.
DECOMPRESSION_FACTOR = 8

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


@dataclass(frozen=True)
class Join:
    """Specification of a join against the left DataFrame. Null keys never match.

    Attributes:
        rows: The right-side table.
        on: Join keys with the same names and types on both sides, highest cardinality first.
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        unique: Whether the table has at most one row per key, so its keys need no sampling.
        probe: A cheaper DataFrame to sample, whose distinct rows represent the table's rows.
        also_on: Additional columns that must be equal but are not used for partitioning; see
            ``colocate_by_first_key``.
        then: Columns to compute right after this join, so that later shuffles can carry them
            instead of the columns they are derived from.
    """

    rows: DataFrame
    on: Sequence[str]
    how: str = "left"
    unique: bool = False
    probe: DataFrame | None = None
    also_on: Sequence[str] = ()
    then: Mapping[str, Column] = field(default_factory=dict)


def colocate_by_first_key(join: Join) -> Join:
    """Rewrite a left or inner join to partition by its first key only.

    Adjacent rows that differ only in the remaining keys then stay together and compress far
    better. Each left row is compared with every right row that shares its first key, so the join
    is returned unchanged if any value of that key has very many rows.
    """
    first_key, *other_keys = join.on
    if fits_broadcast(join.rows):
        return join
    counts = (
        _sample_keys(join.rows, join.probe)
        .dropna(subset=first_key)
        .groupBy(first_key)
        .count()
    )
    if not counts.filter(col("count") >= MIN_SAMPLED_ROWS).isEmpty():
        return join
    return replace(join, on=[first_key], also_on=other_keys)


def copartition_joins(
    left: DataFrame,
    joins: Sequence[Join],
    partition_col: str,
    predictions: Mapping[str, Column],
) -> list[Join]:
    """Rewrite single-key left or inner joins to share one shuffle by ``partition_col``.

    ``partition_col`` is a column of ``left`` that is non-null wherever a join key is, and
    ``predictions`` predicts its value from each key. A right row is assigned the predicted value
    and replicated for every other value that a left row with its key has. A wrong prediction thus
    costs an extra row but never loses a match, and the joins are valid for any subset of ``left``.
    A join is returned unchanged if its table is broadcast or is skewed on ``partition_col``.
    """
    rewrite_flags = [
        join.on[0] in predictions and not fits_broadcast(join.rows) for join in joins
    ]
    keys = [join.on[0] for join, rewrite in zip(joins, rewrite_flags) if rewrite]
    if not keys:
        return list(joins)
    is_mismatch = {key: ~equal_null(partition_col, predictions[key]) for key in keys}
    mismatched_df = left.filter(reduce(or_, is_mismatch.values()))
    mismatched_keys = materialize(
        mismatched_df.select(partition_col, *is_mismatch).distinct()
    )

    def copartition(join: Join) -> Join:
        (key,) = join.on
        replica_keys = (
            mismatched_keys.filter(is_mismatch[key])
            .select(partition_col, key)
            .distinct()
        )
        replicas = materialize(
            salted_join(replica_keys, Join(join.rows, [key], "inner"))
        )
        right = join.rows.withColumn(partition_col, predictions[key]).unionByName(
            replicas
        )
        colocated = colocate_by_first_key(
            Join(right, [partition_col, key], join.how, then=join.then)
        )
        return colocated if colocated.also_on else join

    return [
        copartition(join) if rewrite else join
        for join, rewrite in zip(joins, rewrite_flags)
    ]


def salted_join(
    left: DataFrame,
    *joins: Join,
    spread_by: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply the joins in order, salting hot keys. All join keys must be columns of ``left``.

    Consecutive joins on the same key share one shuffle of the left side. ``spread_by`` names the
    columns hashed into the salt; the default is all columns, which prevents column pruning.
    Sampling reads ``left`` a second time, so materialize it first if it is expensive to compute.

    ``derived`` adds join keys computed from other columns of ``left``. Each is evaluated just
    before its join, so that it is not carried through the earlier shuffles.
    """
    pending_keys = dict(derived or {})
    left = left.withColumns(pending_keys) if pending_keys else left
    joins = [_prepare_join(left, join) for join in joins]
    shuffle_joins = {
        index: join for index, join in enumerate(joins) if not fits_broadcast(join.rows)
    }
    left_hot_keys, right_hot_keys, num_tasks = _find_hot_keys(left, shuffle_joins)
    small_left = left if shuffle_joins and fits_broadcast(left) else None

    result, applied_salts = left, {}
    if any(left_hot_keys.values()):
        result = left.withColumn(
            "_scatter",
            _compact_salt_hash(left, spread_by, shuffle_joins, left_hot_keys),
        )
    for index, join in enumerate(joins):
        if needed_keys := {
            n: pending_keys.pop(n)
            for n in (*join.on, *join.also_on)
            if n in pending_keys
        }:
            result = result.withColumns(needed_keys)
        if index not in shuffle_joins:
            result = result.join(join.rows, [*join.on, *join.also_on], join.how)
        else:
            hot_keys = left_hot_keys[index]
            if hot_keys and applied_salts.get(join.on) != hot_keys:
                salt = _assign_salt(col("_scatter"), join.on, hot_keys)
                result = result.withColumn(_salt_column_name(join.on), salt)
            result = _join_on_salted_keys(
                result, join, hot_keys, right_hot_keys.get(index), small_left, num_tasks
            )
            applied_salts = (
                {} if right_hot_keys.get(index) else applied_salts | {join.on: hot_keys}
            )
        if join.then:
            result = result.withColumns(dict(join.then))

    added_cols = [
        n
        for join in joins
        for n in join.rows.columns
        if n not in (*join.on, *join.also_on)
    ]
    added_cols += [
        name for join in joins for name in join.then if name not in left.columns
    ]
    return result.select(*left.columns, *added_cols)


def balanced_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    multiple_of: int = 1,
) -> DataFrame:
    """Apply ``aggregate_fn``, which must group by at least ``keys``, in tasks of bounded size.

    When most groups have only a row or two, map-side aggregation sorts entire scans for no
    benefit. Only hot keys are therefore pre-aggregated; the other rows are repartitioned into as
    many tasks as they need, rounded up to ``multiple_of``. Sampling reads ``df`` a second time.
    """
    if estimated_bytes(df) <= BYTES_PER_TASK:
        return aggregate_fn(df)
    sample = _sample_keys(df).select(lit(0), xxhash64(*keys)).toDF("side", "key")
    hot_keys, num_tasks = _find_frequent_keys(sample)
    num_tasks = math.ceil(num_tasks / multiple_of) * multiple_of
    if not hot_keys[0]:
        return aggregate_fn(df.repartition(num_tasks, *keys))
    is_hot = _salt_bucket_count(keys, hot_keys[0]) > 1
    non_hot_result = aggregate_fn(df.filter(~is_hot).repartition(num_tasks, *keys))
    return non_hot_result.unionByName(aggregate_fn(df.filter(is_hot)))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, once unpacked, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimated_bytes(df) * DECOMPRESSION_FACTOR <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for a scan is the share of file bytes that it reads."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def salt_hash(df: DataFrame, columns: Sequence[str] = ()) -> Column:
    """Hash the columns (all by default) with the row's location, so duplicates are spread too.

    Unlike a random salt, it does not depend on the order in which rows reach a task, so a task
    that is retried after executor loss sends every row to the same partition as before.
    """
    return xxhash64(spark_partition_id(), file_row_index(df), *(columns or df.columns))


def file_row_index(df: DataFrame) -> Column:
    """Return the row's index in its Parquet file, or 0 if it is not read directly from one."""
    try:
        metadata = df.metadataColumn("_metadata")
        metadata_fields = df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return lit(0)
    return metadata["row_index"] if "row_index" in metadata_fields else lit(0)


def _prepare_join(left: DataFrame, join: Join) -> Join:
    """Validate a join, and reduce the right side of a semi or anti join to its distinct keys."""
    if join.how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"unsupported join type {join.how!r}")
    on = tuple(join.on)
    left_types = dict(left.dtypes)
    right_types = dict(join.rows.dtypes)
    for name in on:
        if name not in left_types or left_types[name] != right_types.get(name):
            raise ValueError(f"join key {name} must have the same type on both sides")
    if join.how in ("semi", "anti"):
        keys_df = join.rows.select(*on)
        keys_df = keys_df if join.unique else keys_df.distinct()
        return Join(keys_df, on, join.how, unique=True, then=join.then)
    return replace(join, on=on)


def _compact_salt_hash(
    left: DataFrame,
    columns: Sequence[str],
    joins: Mapping[int, Join],
    hot_keys: Mapping[int, HotKeys],
) -> Column:
    """Reduce ``salt_hash`` to the range of the salt buckets, as a full hash does not compress."""
    is_hot = reduce(
        or_,
        (
            _salt_bucket_count(joins[i].on, keys) > 1
            for i, keys in hot_keys.items()
            if keys
        ),
    )
    max_buckets = max(
        num_buckets for keys in hot_keys.values() for num_buckets in keys.values()
    )
    return when(is_hot, pmod(salt_hash(left, columns), lit(max_buckets))).otherwise(0)


def _join_on_salted_keys(
    left: DataFrame,
    join: Join,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys | None,
    small_left: DataFrame | None,
    num_tasks: int,
) -> DataFrame:
    """Apply one shuffle join to left rows that have already been salted."""
    right, on = join.rows, list(join.on)
    if right_hot_keys:
        right = right.withColumn("_match", salt_hash(right))
        right = right.withColumn(
            "_table_slice", _assign_salt(col("_match"), join.on, right_hot_keys)
        )
        left = left.withColumn("_table_slice", _explode_salts(join.on, right_hot_keys))
        on.append("_table_slice")
    if small_left is not None and join.how != "inner":
        # Spark cannot broadcast the preserved side of a join, but its keys can prefilter the right.
        right = right.join(
            small_left.select(*join.on).distinct(), list(join.on), "semi"
        )
    if left_hot_keys:
        right = right.withColumn(
            _salt_column_name(join.on), _explode_salts(join.on, left_hot_keys)
        )
        on.append(_salt_column_name(join.on))

    if small_left is None:
        if num_tasks > shuffle_partitions(left.sparkSession):
            left, right = (
                side.repartition(num_tasks, *map(quoted, on)) for side in (left, right)
            )
        # Without the hint, Spark would still broadcast a table that compresses well.
        right = right.hint("merge")
    joined = _join_on(left, right, on, join)
    if not right_hot_keys:
        return joined
    # A hot key is known to exist on the right, so a replica in an empty bucket is not a real miss.
    joined = joined.filter(
        isnotnull("_match") | (_salt_bucket_count(join.on, right_hot_keys) == 1)
    )
    if "_scatter" in left.columns:
        joined = joined.withColumn("_scatter", xxhash64("_scatter", "_match"))
    return joined.drop("_table_slice", "_match")


def _join_on(left: DataFrame, right: DataFrame, on: list[str], join: Join) -> DataFrame:
    if not join.also_on:
        return left.join(right, on, join.how)
    right_aliases = {
        name: f"_table_{index}" for index, name in enumerate([*on, *join.also_on])
    }
    conditions = []
    for name, alias in right_aliases.items():
        left_col = col(quoted(name))
        right_col = col(alias)
        # Spark would add any plain equality to the shuffle keys.
        conditions.append(
            left_col == right_col
            if name in on
            else (left_col >= right_col) & (left_col <= right_col)
        )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), join.how
    )
    return joined.drop(*right_aliases.values())


def _salt_column_name(on: Sequence[str]) -> str:
    return "_slice_of_" + "_".join(on)


def _salt_bucket_count(on: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return the salt bucket count for the row's key, using one set lookup per distinct count."""
    hashes_by_count = defaultdict(list)
    for key_hash, count in sorted(hot_keys.items()):
        hashes_by_count[count].append(f"{key_hash}L")
    hash_expr = f"xxhash64({', '.join(map(quoted, on))})"
    cases = (
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _assign_salt(row_hash: Column, on: Sequence[str], hot_keys: HotKeys) -> Column:
    """Assign the row to one of its key's salt buckets."""
    num_buckets = _salt_bucket_count(on, hot_keys)
    return when(num_buckets > 1, pmod(row_hash, num_buckets).cast("int")).otherwise(0)


def _explode_salts(on: Sequence[str], hot_keys: HotKeys) -> Column:
    """Generate one output row for each salt bucket of the row's key."""
    return explode(sequence(lit(0), _salt_bucket_count(on, hot_keys) - 1))


def _find_hot_keys(
    left: DataFrame, joins: Mapping[int, Join]
) -> tuple[dict[int, HotKeys], dict[int, HotKeys], int]:
    """Return the left-side and right-side hot keys by join index, and the task count."""
    if not joins:
        return {}, {}, 0
    left_keys = list(dict.fromkeys(join.on for join in joins.values()))
    right_indices = [
        index for index, join in joins.items() if not (join.unique or join.also_on)
    ]

    hashes = array(*(xxhash64(*on) for on in left_keys))
    samples = [_sample_keys(left).select(posexplode(hashes))]
    for side, index in enumerate(right_indices, start=len(left_keys)):
        join = joins[index]
        non_null_df = _sample_keys(join.rows, join.probe).filter(
            reduce(and_, map(isnotnull, join.on))
        )
        samples.append(non_null_df.select(lit(side), xxhash64(*join.on)))

    hot_keys, num_tasks = _find_frequent_keys(
        reduce(DataFrame.union, samples).toDF("side", "key")
    )
    left_hot_keys = {
        index: dict(hot_keys[left_keys.index(join.on)]) for index, join in joins.items()
    }
    right_hot_keys = {
        index: hot_keys[side]
        for side, index in enumerate(right_indices, start=len(left_keys))
    }
    for index, key, num_buckets in _find_fanout_hot_keys(
        left, joins, right_hot_keys, num_tasks
    ):
        left_hot_keys[index][key] = max(
            _round_up_to_power_of_two(num_buckets), left_hot_keys[index].get(key, 1)
        )
    return left_hot_keys, right_hot_keys, num_tasks


def _find_fanout_hot_keys(
    left: DataFrame,
    joins: Mapping[int, Join],
    right_hot_keys: Mapping[int, HotKeys],
    num_tasks: int,
) -> list[tuple[int, int, float]]:
    """Return the join index, key hash and bucket count of keys made hot by earlier joins' fan-out.

    A left row that matches a right-side hot key fans out into enough rows to fill all of that
    key's buckets. A single such row causes skew, so all left rows are scanned rather than sampled.
    """
    loads = []
    for index, join in joins.items():
        fanouts = [
            _salt_bucket_count(joins[i].on, keys)
            for i, keys in right_hot_keys.items()
            if keys and i < index
        ]
        if fanouts:
            load = struct(
                lit(index), xxhash64(*join.on), reduce(mul, fanouts, lit(1.0))
            )
            loads.append(load.cast("struct<side: int, key: long, load: double>"))
    if not loads:
        return []
    max_buckets = num_tasks * SLICES_PER_TASK
    fanout_df = left.select(inline(array(*loads))).filter(col("load") > 1)
    total_load = least(F.sum("load"), lit(max_buckets)).alias("count")
    return _collect_top_counts(
        fanout_df.groupBy("side", "key").agg(total_load), max_buckets
    )


def _sample_keys(df: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    if probe is None:
        return df.sample(SAMPLE_FRACTION, seed=0)
    return probe.sample(SAMPLE_FRACTION, seed=0).distinct()


def _find_frequent_keys(sample: DataFrame) -> tuple[dict[int, dict[int, int]], int]:
    """Return each side's hot keys with their bucket counts, and the largest side's task count."""
    spark = sample.sparkSession
    counts_df = sample.groupingSets([["side", "key"], ["side"]], "side", "key").count()
    # A hot key fills more than one bucket, so a side has fewer hot keys than buckets.
    counts = _collect_top_counts(
        counts_df.filter(col("count") >= MIN_SAMPLED_ROWS),
        shuffle_partitions(spark) * SLICES_PER_TASK + 1,
        and_above=ROWS_PER_TASK * SAMPLE_FRACTION / SLICES_PER_TASK,
    )
    totals = {side: count for side, key, count in counts if key is None}
    num_tasks = estimate_task_count(
        spark, max(totals.values(), default=0) / SAMPLE_FRACTION
    )
    max_buckets = num_tasks * SLICES_PER_TASK

    hot_keys: dict[int, dict[int, int]] = defaultdict(dict)
    for side, key, count in counts:
        # Capping the buckets at the sampled row count keeps replication proportional to the output.
        num_buckets = min(count, count / totals[side] * max_buckets)
        if key is not None and num_buckets > 1:
            hot_keys[side][key] = _round_up_to_power_of_two(num_buckets)
    return hot_keys, num_tasks


def _collect_top_counts(
    counts: DataFrame, limit: int, and_above: float = math.inf
) -> list[tuple]:
    """Collect ``side``, ``key`` and ``count`` for the largest counts of each side."""
    window = Window.partitionBy("side").orderBy(desc("count"), asc_nulls_first("key"))
    ranked = counts.withColumn("place", row_number().over(window))
    is_large = (col("place") <= limit) | (col("count") > and_above)
    return ranked.filter(is_large).drop("place").collect()


def _round_up_to_power_of_two(num_buckets: float) -> int:
    """Round up to a power of two, so that there are only a few distinct bucket counts."""
    return 2 ** math.ceil(math.log2(num_buckets))
