"""Test that table writes are atomic and never delete or overwrite existing files."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from creditclose.sources.folders import resolve_output_folder, create_scratch_folder
from creditclose.sources.tables import Table
from tests.building import make_dataframe
from tests.comparing import as_multiset

ROWS = [(1, "007"), (2, "007"), (3, "a/b"), (4, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, list(values), id="int", part="string")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Table(resolve_output_folder(spark, tmp_path), ["part"])


@pytest.fixture
def table(reopen, rows):
    seeded_table = reopen()
    seeded_table.replace(rows(*ROWS), note="first")
    return seeded_table


def test_partition_values_and_metadata_round_trip(table, reopen):
    assert as_multiset(reopen().read()) == Counter(ROWS)
    assert as_multiset(reopen().read([["a/b"], [None]])) == Counter(ROWS[2:])
    assert reopen().notes == {"note": "first"}


def test_failed_write_leaves_table_unchanged(table, reopen):
    raise_on_last_row = when(col("id") > 3, raise_error("stopped")).otherwise(0)
    failing_df = table.read().withColumn("id", raise_on_last_row)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, note="second")
    assert (as_multiset(reopen().read()), reopen().notes) == (
        Counter(ROWS),
        {"note": "first"},
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(table, rows):
    unchanged_files = set(table.read([["a/b"], [None]]).inputFiles())
    table.upsert(rows((1, None), (9, None)).select("id"), rows((1, "new"), (9, "a/b")))
    assert as_multiset(table.read()) == Counter([*ROWS[1:], (1, "new"), (9, "a/b")])
    assert unchanged_files < set(table.read().inputFiles())


def test_replace_preserves_existing_files(table, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    paths_before = set(tmp_path.rglob("*"))
    snapshot_df = table.read()
    assert table.replace(rows()).dtypes == [("id", "int"), ("part", "string")]
    assert paths_before < set(tmp_path.rglob("*"))
    assert as_multiset(snapshot_df) == Counter(ROWS)
    assert all(Path(folder).is_dir() for folder in table.unused_folders())


def test_loads_latest_manifest_version(table, reopen, rows):
    for i in range(11):
        table.append(rows(), note=i)
    assert (reopen().version, reopen().notes) == (12, {"note": 10})


def test_rejects_conflicting_concurrent_write(table, reopen, rows):
    reopen().append(rows((5, "x")))
    with pytest.raises(FileExistsError):
        table.append(rows((6, "x")))
    assert as_multiset(reopen().read()) == Counter([*ROWS, (5, "x")])


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="cannot be added"):
        table.append(rows((5, "x")).withColumn("extra", lit(1)))


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark).path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
