"""Approximate nearest neighbour search by cosine similarity, using windows on several Hilbert curves.

Based on Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves"
(ICDE 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from creditclose.llm.arrays import index_within_runs, concat_ranges, run_start_mask
from creditclose.llm.hilbert import HilbertCurves
from creditclose.operators.conform import project
from creditclose.operators.joins import Join, salted_join
from creditclose.operators.ranking import with_running_total
from creditclose.sources.staging import materialize

# Number of consecutive vectors on a curve that a task buffers while streaming their queries.
BLOCK_SIZE = 2048
# Batch sizes for comparing queries against a block and for scoring the shortlisted pairs.
QUERY_PORTION, PAIR_PORTION = 256, 4096


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: HilbertCurves = HilbertCurves(),
    recall: float = 0.97,
    calibration_queries: int = 256,
    min_window: int = 128,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. Vectors are sorted along each curve by
    range partitioning. Candidates come from the window around the query's key on each curve, and
    are merged and ranked by exact cosine similarity, with ties broken by the smaller id. Query
    vectors are deduplicated before the search, so a heavily duplicated vector does not cause skew.

    The window size is calibrated on the data: a hash-based sample of at most
    ``calibration_queries`` queries is searched by brute force, and the smallest window that reaches
    the target ``recall`` on it is used. It spans at least ``min_window`` and ``k`` on either side.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate rows count once, and an id with several
    vectors gets its highest score. Other columns are ignored.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id``, ``score``, and the ``window`` that was used.
    """
    valid_queries = _prepare_queries(queries)
    points = _build_points(vectors, valid_queries, k)
    width = _get_embedding_dim(points)
    index = materialize(
        points.join(_compute_curve_positions(points, curves, width), "point")
    )
    calibrated_window = _calibrate_window(
        index, _sample_queries(valid_queries, calibration_queries), width, k, recall
    )
    window = max(min_window, k + 1, calibrated_window)

    # Fetch one extra match, because self-matches are only filtered out afterwards.
    matches = _select_top_k(
        _window_matches(index, width, k + 1, window), "point", k + 1
    )
    return _select_top_k(
        _join_matches_to_queries(matches, valid_queries), "query_id", k
    ).withColumn("window", lit(window))


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, max_queries: int
) -> DataFrame:
    """Return exact neighbours for at most ``max_queries`` hash-sampled queries, to measure recall."""
    valid_queries = _prepare_queries(queries)
    points = _build_points(vectors, valid_queries, k)
    return _brute_force_search(
        points,
        _sample_queries(valid_queries, max_queries),
        _get_embedding_dim(points),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return (
        df.filter(is_valid).select(col("vec_id").cast("long"), "embedding").distinct()
    )


def _digest(*columns: str) -> Column:
    return unhex(md5(struct(*columns).cast("string")))


def _prepare_queries(queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``embedding`` and ``point``, a hash key shared by identical query vectors."""
    valid_queries = _filter_valid_vectors(queries)
    return materialize(
        project(
            valid_queries, "embedding", query_id="vec_id", point=_digest("embedding")
        )
    )


def _sample_queries(queries: DataFrame, max_queries: int) -> DataFrame:
    return queries.orderBy(_digest("query_id", "embedding")).limit(max_queries)


def _build_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union the corpus vectors with the distinct query vectors, keyed by ``point``.

    Identical vectors have identical scores, so only their ``k + 1`` smallest ids are kept: no
    other id can appear in the result. Spark also applies this limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    corpus = (
        _filter_valid_vectors(vectors)
        .withColumn("place", row_number)
        .filter(col("place") <= k + 1)
    )
    corpus = project(
        corpus, "vec_id", "embedding", point=_digest("vec_id", "embedding")
    )
    query_points = queries.select("embedding", "point").distinct()
    points = corpus.unionByName(query_points, allowMissingColumns=True)
    return materialize(points.withColumn("is_query", isnull("vec_id")))


def _get_embedding_dim(points: DataFrame) -> int:
    return points.agg(F.max(size("embedding"))).first()[0] or 1


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors as rows, scaling each by a power of two so that squaring cannot overflow."""
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), width))
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * width, sizes)
    ] = embeddings.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class _VectorBatch:
    """A batch of embeddings, with their identifiers from the ``key`` column stored in ``names``."""

    def __init__(self, batch: pa.RecordBatch, key: str, width: int) -> None:
        self.key, self.names = key, batch[key]
        self.values = _to_scaled_matrix(batch["embedding"], width)
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.units = self.values / self.norms[:, None]


def _top_matches(
    queries: _VectorBatch, candidates: _VectorBatch, mask: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` candidates for each query, among the pairs allowed by ``mask``.

    Rounding in a matrix product varies with position, so it is only used to build a shortlist.
    Scores are then recomputed pairwise, which gives identical vectors exactly equal scores.
    """
    ids = candidates.names.to_numpy()
    approx_scores = np.where(mask, queries.units @ candidates.units.T, -np.inf)
    k = min(k + len(ids) - len(np.unique(ids)), len(ids))
    cutoff = np.partition(approx_scores, -k, axis=1)[:, [-k]] - 1e-12
    query_idx, candidate_idx = np.nonzero(mask & (approx_scores >= cutoff))

    dot_products = np.empty(len(query_idx))
    for start in range(0, len(query_idx), PAIR_PORTION):
        chunk = slice(start, start + PAIR_PORTION)
        dot_products[chunk] = (
            queries.values[query_idx[chunk]] * candidates.values[candidate_idx[chunk]]
        ).sum(axis=1)
    scores = dot_products / (queries.norms[query_idx] * candidates.norms[candidate_idx])
    order = np.lexsort((ids[candidate_idx], -scores, query_idx))
    top_k = order[index_within_runs(query_idx[order]) < k]
    pairs = {
        queries.key: queries.names.take(query_idx[top_k]),
        "vec_id": ids[candidate_idx[top_k]],
    }
    return pa.record_batch(pairs | {"score": scores[top_k]})


def _select_top_k(matches: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` distinct ids for each value of ``key``, with their ``rank``."""
    deduplicated = matches.groupBy(key, "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy(key).orderBy(desc("score"), "vec_id"))
    return deduplicated.select(key, rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _join_matches_to_queries(found: DataFrame, queries: DataFrame) -> DataFrame:
    """Join the matches back to the queries on ``point`` and drop self-matches."""
    matches_by_point = found.groupBy("point").agg(
        collect_list(struct("vec_id", "score")).alias("found")
    )
    join_spec = Join(materialize(matches_by_point), ["point"], "inner", unique=True)
    joined = salted_join(queries.drop("embedding"), join_spec)
    return joined.select("query_id", inline("found")).filter("vec_id != query_id")


def _compute_curve_positions(
    points: DataFrame, curves: HilbertCurves, width: int
) -> DataFrame:
    """Compute ``positions``: the running count of corpus vectors (not queries) along each curve."""

    def compute_keys(embeddings: pa.Array) -> pa.Array:
        values = _to_scaled_matrix(embeddings, width)
        keys = curves.keys(values / np.linalg.norm(values, axis=1, keepdims=True))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * curves.count, keys.ravel()
        )

    keyed = points.withColumn(
        "keys", arrow_udf(compute_keys, "array<long>")("embedding")
    )
    corpus_flag = (~col("is_query")).cast("long").alias("counted")
    keyed = materialize(
        keyed.select("point", corpus_flag, posexplode("keys").alias("curve", "key"))
    )
    ranked = with_running_total(keyed, ["curve", "key", "point"], "counted", "total")

    curve_offset = col("curve") * lit(points.filter(~col("is_query")).count()).cast(
        "long"
    )
    curve_position = struct("curve", (col("total") - curve_offset).alias("position"))
    positions = sort_array(collect_list(curve_position))["position"]
    return ranked.groupBy("point").agg(positions.alias("positions"))


def _brute_force_search(
    points: DataFrame, sampled_queries: DataFrame, width: int, k: int
) -> DataFrame:
    arrow_batches = sampled_queries.toArrow().combine_chunks().to_batches(QUERY_PORTION)
    query_batches = [_VectorBatch(batch, "query_id", width) for batch in arrow_batches]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in (
            _VectorBatch(batch, "vec_id", width) for batch in batches if len(batch)
        ):
            for queries in query_batches:
                not_self = (
                    queries.names.to_numpy()[:, None] != candidates.names.to_numpy()
                )
                yield _top_matches(queries, candidates, not_self, k)

    corpus = points.filter(~col("is_query")).select("vec_id", "embedding")
    matches = corpus.mapInArrow(
        scan_partition, "query_id long, vec_id long, score double"
    )
    return _select_top_k(matches, "query_id", k)


def _calibrate_window(
    index: DataFrame, sampled_queries: DataFrame, width: int, k: int, recall: float
) -> int:
    """Return the ``recall`` quantile of query-to-true-neighbour distances, minimised over curves."""
    ground_truth = _brute_force_search(index, sampled_queries, width, k)
    indexed_queries = index.join(broadcast(sampled_queries.drop("embedding")), "point")
    query_positions = project(indexed_queries, "query_id", own="positions")
    corpus = index.filter(~col("is_query")).select("vec_id", "positions")
    pairs = corpus.join(
        broadcast(query_positions.join(broadcast(ground_truth), "query_id")), "vec_id"
    )
    distance = array_min(zip_with("own", "positions", lambda x, y: F.abs(x - y)))
    distances = [
        row[-1]
        for row in pairs.groupBy("query_id", "vec_id").agg(F.min(distance)).collect()
    ]
    return int(np.quantile(distances, recall, method="higher")) if distances else 0


def _window_matches(index: DataFrame, width: int, k: int, window: int) -> DataFrame:
    """Partition vectors by curve and block, and search each query in the blocks its window overlaps."""
    position = col("position")
    radius = when(col("is_query"), window).otherwise(0)
    first_block, last_block = (
        floor(greatest(position + offset, lit(0)) / BLOCK_SIZE)
        for offset in (-radius, radius)
    )
    exploded = index.select("*", posexplode("positions").alias("curve", "position"))
    block_assignments = exploded.select(
        "curve",
        explode(sequence(first_block, last_block)).alias("block"),
        when(col("is_query"), col("point")).alias("point"),
        *("is_query", "position", "vec_id", "embedding"),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_vectors, block_queries in _iter_blocks_with_queries(batches):
            candidates = _VectorBatch(block_vectors, "vec_id", width)
            for start in range(0, len(block_queries), QUERY_PORTION):
                query_batch = block_queries.slice(start, QUERY_PORTION)
                distances = np.abs(
                    query_batch["position"].to_numpy()[:, None]
                    - block_vectors["position"].to_numpy()
                )
                yield _top_matches(
                    _VectorBatch(query_batch, "point", width),
                    candidates,
                    distances <= window,
                    k,
                )

    blocks = block_assignments.repartition("curve", "block").sortWithinPartitions(
        "curve", "block", "is_query"
    )
    return blocks.mapInArrow(
        search_partition, "point binary, vec_id long, score double"
    )


def _iter_blocks_with_queries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Buffer each block's vectors, which must sort first, and yield them with each of its query batches."""
    current_block, buffer = None, []
    for batch in batches:
        run_starts = [
            run_start_mask(np.asarray(batch[name]))
            for name in ("curve", "block", "is_query")
        ]
        for start, stop in pairwise(
            [*np.flatnonzero(np.any(run_starts, axis=0)), len(batch)]
        ):
            rows = batch.slice(start, stop - start)
            if current_block != (
                block_key := (rows["curve"][0].as_py(), rows["block"][0].as_py())
            ):
                current_block, buffer = block_key, []
            if not rows["is_query"][0].as_py():
                buffer.append(rows)
            elif buffer:
                yield pa.concat_batches(buffer), rows
