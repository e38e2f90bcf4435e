"""Tests that shards are balanced by size, clustered by metadata and have contiguous slots."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditclose.llm.queries import shard_layout
from creditclose.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
)


def group_contiguous_shards(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_shard_sizes_are_balanced_with_skewed_source_and_duplicate_rows(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = [f"{n} " + "x" * rng.randrange(300) for n in range(3000)]
    texts += texts[:300]
    rows = [
        (n, text, rng.choice("aab"), rng.choice("sssstuv"))
        for n, text in enumerate(texts)
    ]
    rows += [(-1, "y" * 150, "a", "s")] * 1600
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    sharded_rows = shard_layout(spark, tmp_path).collect()
    shards = group_contiguous_shards(sharded_rows)
    sizes = [sum(row.size for row in shards[shard]) for shard in range(24)]
    assert len(sharded_rows) == len(rows) and max(sizes) < 1.05 * min(sizes)
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded_rows}
    assert all(shard_by_doc_id[n] == shard_by_doc_id[3000 + n] for n in range(300))


def test_shards_are_clustered_at_target_size_and_written_as_one_file_each(
    spark, tmp_path
):
    grid_df = make_documents(spark, [(n, f"{n:04}") for n in range(400)]).selectExpr(
        "*", "date_add('2020-01-01', int(doc_id % 20)) AS day", "doc_id div 20 AS score"
    )
    sharded_df = assign_shards(grid_df, ["day", "score"], target_bytes=100 * 12)
    shards = group_contiguous_shards(sharded_df.collect())
    quadrants = [
        {(row.day.day > 10, row.score >= 10) for row in rows}
        for rows in shards.values()
    ]
    assert list(map(len, quadrants)) == [1, 1, 1, 1]

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(100))
    ] * 4


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = assign_shards(
        make_edge_case_documents(spark, "Shard", "slot", "size"), shards=3
    ).collect()
    assert_edge_case_rows_preserved(rows)
    assert set(group_contiguous_shards(rows)) <= {0, 1, 2}
    for row in rows:
        text = (row.text or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))


def test_handles_empty_input_and_single_shard(spark):
    assert (
        assign_shards(make_documents(spark, []), shards=4).select("shard").collect()
        == []
    )
    single_shard_df = assign_shards(make_documents(spark, [(1, "a")]), target_bytes=99)
    assert single_shard_df.select("shard", "slot").collect() == [(0, 0)]
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, []))
