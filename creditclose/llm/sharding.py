"""Partition a corpus into shards of equal byte size using a k-d tree over document metadata."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asinh,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    least,
    length,
    lit,
    nanvl,
    nullifzero,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    timestamp_diff,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from creditclose.llm.cuts import KEY_LIMIT, find_weighted_cuts
from creditclose.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    array_literal,
    doc_key_expressions,
    temp_column_name,
    text_bytes,
)
from creditclose.operators.conform import project, quoted
from creditclose.operators.joins import Join, salted_join, file_row_index
from creditclose.session import shuffle_partitions
from creditclose.sources.staging import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8
# Duplicate texts are colocated unless their total size exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.1
# Bit width of each half of a sort key: the coordinate and its tiebreaker hash.
_KEY_BITS = 31


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign each document to a shard, given either a shard count or a target size in bytes.

    The tree is built level by level. Each node is split at the exact byte-weighted median of the
    dimension with the widest range relative to the whole corpus. A node with an odd number of
    shards is split in proportion to its children's shard counts instead. Numeric and temporal
    columns are ordered by value and other columns by hash, with nulls first. Ties are broken by
    a hash, so heavily skewed values are split like any other.

    Duplicate texts are colocated in one shard, using their minimum coordinate in each dimension,
    unless their total size exceeds ``MAX_GROUP_SHARE`` of a shard. In that case they are assigned
    individually, by id and Parquet row index. Null texts are treated as empty. Duplicate rows each
    get their own slot. If there are fewer documents than shards, some shards are left empty.

    Returns:
        All input rows with ``size`` (the text's UTF-8 length plus ``RECORD_OVERHEAD``), the
        checksum ``text_crc32``, ``shard``, and ``slot`` (the row's position within its shard,
        numbered consecutively from 0 in hash order).
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("give either shards or target_bytes, as a positive number")
    point_col = temp_column_name()
    group_point_col = temp_column_name()
    axes = [f"x{i}" for i in range(len(dimensions))]
    size = length(text_bytes()).cast("long") + RECORD_OVERHEAD
    point = struct(
        xxhash64(doc_key_expressions()["row_hash"], file_row_index(docs)).alias("tie"),
        *(
            _dimension_coordinate(docs, name).alias(axis)
            for axis, name in zip(axes, dimensions, strict=True)
        ),
    )
    columns = doc_key_expressions() | {
        "text_hash": xxhash64(text_bytes()),
        "size": size,
        point_col: point,
    }
    points = materialize(project(docs, **columns))

    total_bytes = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    groups = _colocate_duplicate_groups(
        points, point_col, MAX_GROUP_SHARE * total_bytes / shards
    ).toDF("text_hash", group_point_col)
    points = materialize(salted_join(points, Join(groups, ["text_hash"], unique=True)))
    shard = _grow_tree(
        points, _SplitTree(coalesce(group_point_col, point_col), axes, shards)
    ).shard()

    rows = docs.withColumns(
        {point_col: point, "size": size, "text_crc32": crc32(text_bytes())}
    )
    rows = join_on_doc_key(
        rows,
        points.select(*DOC_KEY_COLUMNS, group_point_col)
        .dropna(subset=group_point_col)
        .distinct(),
    )
    rows, points = (df.withColumn("shard", shard) for df in (rows, points))
    return _assign_slots(rows, points, col(point_col)["tie"], shards).drop(
        point_col, group_point_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, under ``shard=N`` in a new directory."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _dimension_coordinate(docs: DataFrame, name: str) -> Column:
    """Map a column to a ``_KEY_BITS``-bit integer, log-scaling numbers to compress long tails."""
    value = col(quoted(name))
    data_type = docs.select(value).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        coordinate = timestamp_diff("MINUTE", epoch, value.cast("timestamp_ntz")).cast(
            "double"
        )
    elif isinstance(data_type, NumericType):
        coordinate = nanvl(asinh(value.cast("double")), lit(-math.inf)) * 2**24
    else:
        coordinate = shiftright(xxhash64(value), 64 - _KEY_BITS).cast("double")
    midpoint = 2.0 ** (_KEY_BITS - 1)
    clamped = greatest(lit(1.0), least(coordinate + midpoint, lit(2 * midpoint - 1)))
    return when(value.isNotNull(), clamped.cast("long")).otherwise(0)


def _colocate_duplicate_groups(
    points: DataFrame, point_col: str, max_bytes: float
) -> DataFrame:
    """Return one shared point for each group of duplicate texts small enough to colocate."""
    fields = points.schema[point_col].dataType.names
    min_point = struct(*(F.min(col(point_col)[name]).alias(name) for name in fields))
    should_colocate = (count("*") > 1) & (F.sum("size") <= max_bytes)
    groups = points.groupBy("text_hash").agg(
        min_point.alias("corner"), should_colocate.alias("stays")
    )
    return materialize(groups.filter("stays").drop("stays"))


class _SplitTree:
    """An incrementally built k-d tree. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, point: Column, axes: Sequence[str], shards: int) -> None:
        self.coordinates = [point[name] for name in axes]
        self.tie = shiftrightunsigned(point["tie"], 64 - _KEY_BITS)
        self.depth = 0
        self.full_depth = (shards - 1).bit_length()
        first_leaf = 2**self.full_depth
        self.axis = [0] * first_leaf
        self.cut = [KEY_LIMIT] * first_leaf
        # Shard count per subtree. A node with a single shard passes it to its left child.
        self.leaves = [0, shards]
        for node in range(1, first_leaf):
            self.leaves += [(self.leaves[node] + 1) // 2, self.leaves[node] // 2]

    def key(self, node: Column) -> Column:
        """Return the point's sort key along the node's split axis."""
        coordinate = array(*self.coordinates)[array_literal(self.axis, "int")[node]]
        return shiftleft(coordinate, _KEY_BITS) + self.tie

    def node(self) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return 2 * node + (
                self.key(node) >= array_literal(self.cut, "long")[node]
            ).cast("int")

        return aggregate(array_repeat(lit(0), self.depth), lit(1), descend)

    def shard(self) -> Column:
        shard_ids = accumulate(self.leaves[2**self.depth :], initial=0)
        return array_literal(shard_ids, "int")[self.node() - 2**self.depth]


def _grow_tree(points: DataFrame, tree: _SplitTree) -> _SplitTree:
    """Build the tree level by level, splitting all nodes of a level in the same passes.

    Only a few aggregates per node are collected to the driver.
    """
    extents = [zeroifnull(F.max(x) - F.min(nullifzero(x))) for x in tree.coordinates]
    root_widths = None
    while tree.depth < tree.full_depth:
        assigned = points.withColumn("group", tree.node())
        target_weights = {}
        for node, size, *widths in (
            assigned.groupBy("group").agg(F.sum("size"), *extents).collect()
        ):
            root_widths = root_widths or widths
            if tree.leaves[node] > 1:
                tree.axis[node] = max(
                    range(len(widths)), key=lambda i: widths[i] / (root_widths[i] or 1)
                )
                target_weights[node] = size * tree.leaves[2 * node] / tree.leaves[node]

        keyed = project(assigned, "group", key=tree.key(col("group")), weight="size")
        for node, cut in find_weighted_cuts(keyed, target_weights).items():
            tree.cut[node] = cut.key
        tree.depth += 1
    return tree


def _assign_slots(
    rows: DataFrame, points: DataFrame, tiebreaker: Column, shards: int
) -> DataFrame:
    """Number each shard's rows in hash blocks, so that no task has to sort an entire shard.

    ``points`` has the same shards and tiebreakers as ``rows`` but is cheaper to count.
    """
    block_col = temp_column_name()
    offset_col = temp_column_name()
    block_id = pmod(
        tiebreaker, lit(math.ceil(16 * shuffle_partitions(rows.sparkSession) / shards))
    )
    counts = points.groupBy("shard", block_id.alias(block_col)).count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col)) - col(
        "count"
    )
    block_offsets = broadcast(
        counts.select("shard", block_col, offset.alias(offset_col))
    )

    index_in_block = (
        row_number().over(Window.partitionBy("shard", block_col).orderBy(tiebreaker))
        - 1
    )
    joined = rows.withColumn(block_col, block_id).join(
        block_offsets, ["shard", block_col]
    )
    return joined.withColumn("slot", col(offset_col) + index_in_block).drop(
        block_col, offset_col
    )
