"""Test Hilbert curve properties, and nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from creditclose.llm import neighbours
from creditclose.llm.hilbert import hilbert_keys
from creditclose.llm.neighbours import find_exact_neighbours, find_nearest_neighbours


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("clustering", "widest"), [(0, 600), (3, 30)], ids=["noise", "clusters"]
)
def test_recall_generalizes_beyond_calibration_queries(spark, clustering, widest):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 32))
    points += clustering * rng.normal(size=(200, 32)).repeat(20, axis=0)
    points[rng.choice(4000, 1300)] = points[0]
    vectors = table(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 10 = 0")
    rows = find_nearest_neighbours(
        vectors, queries, calibration_queries=80, min_window=1
    ).collect()

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = set()
    for query_id in range(0, 4000, 10):
        nearest = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id) for vec_id in nearest[nearest != query_id][:5]
        }
    assert len(rows) == len(ground_truth) and rows[0].window < widest
    assert len(
        {(row.query_id, row.vec_id) for row in rows} & ground_truth
    ) >= 0.9 * len(ground_truth)
    for row in rows:
        assert row.score == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )
    exact_pairs = (
        find_exact_neighbours(vectors, queries, 5, 30)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(exact_pairs) == 150 and set(exact_pairs) <= ground_truth


def test_duplicate_queries_are_searched_once_and_return_results_per_id(
    spark, no_broadcasts, monkeypatch
):
    query_counts = []
    original_window_matches = neighbours._window_matches

    def spy_window_matches(index, *args):
        query_counts.append(index.filter("is_query").count())
        return original_window_matches(index, *args)

    monkeypatch.setattr(neighbours, "_window_matches", spy_window_matches)
    rows = [(n, [1.0, 0.0]) for n in range(3000)] + [(-1, [0.0, 1.0]), (-2, [0.0, 1.0])]
    vectors = table(spark, rows)
    result_df = find_nearest_neighbours(vectors, vectors, k=2).select(
        "query_id", "rank", "vec_id"
    )

    nearest = {n: [0, 1] for n in range(3000)} | {
        0: [1, 2],
        1: [0, 2],
        -1: [-2, 0],
        -2: [-1, 0],
    }
    expected = [
        (query_id, *match)
        for query_id, vec_ids in nearest.items()
        for match in enumerate(vec_ids, 1)
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    assert query_counts == [2]


def test_handles_edge_case_vectors_ties_and_column_collisions(spark):
    rows = [(0, [1.0, 0]), (0, [1.0, 0]), (7, [2.0, 0]), (3, [1e300]), (4, [0, 1e-300])]
    rows += [(5, [-1, 0]), (5, [1.0, 1]), (None, [1.0, 0]), (10, None), (11, [0.0, 0])]
    rows += [(12, [1, None]), (13, []), (14, [math.nan, 1]), (15, [1, -math.inf])]
    vectors = table(spark, rows).withColumns(
        {x: lit("mine") for x in ("score", "point", "rank")}
    )
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    ).drop("window")
    cos_45 = pytest.approx(math.sqrt(0.5))
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 1),
        (0, 2, 7, 1),
        (0, 3, 5, cos_45),
        (0, 4, 4, 0),
    ]


def test_handles_empty_input(spark):
    assert find_nearest_neighbours(table(spark, []), table(spark, [])).collect() == []
