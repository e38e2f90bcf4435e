"""Test that streaming results match batch regardless of arrival order, micro-batching or restarts."""

import os
import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from creditclose.catalog import JOB_GROUPS
from creditclose.sources.folders import resolve_output_folder
from creditclose.sources.tables import MAX_FOLDERS, ManifestStore, Table
from creditclose.streaming.reviews import (
    stream_consolidate_reviews,
    stream_review_backfill,
)
from creditclose.streaming.sheets import stream_sheet_intake
from tests.building import (
    make_loan,
    review,
    make_review_tables,
    make_sheet,
    write_tables,
)
from tests.comparing import as_multiset

STREAMS = JOB_GROUPS["Streams"]


@contextmanager
def stopped_at_commit(*, after: bool):
    """Inject a failure before or after the next micro-batch's first commit and assert the query fails."""
    original_commit = ManifestStore._commit

    def failing_commit(self, folders, schema, notes):
        if after or "batch" not in notes:
            original_commit(self, folders, schema, notes)
        if "batch" in notes:
            raise RuntimeError("stopped")

    with patch.object(ManifestStore, "_commit", failing_commit):
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def test_compaction_limits_folders_per_partition(spark, tmp_path):
    table = Table(resolve_output_folder(spark, tmp_path), ["part"])
    for batch_id in range(2 * MAX_FOLDERS + 3):
        table.append(
            spark.range(0, 2, 1, 1).selectExpr(f"{batch_id} AS n", "id AS part"),
            batch=batch_id,
        )
        files = table.read([[1]]).inputFiles()
        assert len({file.rpartition("/")[0] for file in files}) <= MAX_FOLDERS
    assert as_multiset(table.read()) == Counter(
        (n, part) for n in range(batch_id + 1) for part in (0, 1)
    )
    assert table.notes["batch"] == batch_id


def test_progress_counts_rows_accounts_and_incomplete_reviews_by_day(rows_of):
    complete_reviews = [
        review("ML", account_id, 0, 0, 0) for account_id in ("a", "A ", None)
    ]
    next_day_review = review("ML", "a", 80, 700, loaded_at=datetime(2018, 1, 3))
    assert rows_of("stream_review_progress", *complete_reviews, next_day_review) == [
        ("ML", "123117", date(2018, 1, 2), 3, 1, 1),
        ("ML", "123117", date(2018, 1, 3), 1, 1, 1),
    ]


def test_ingests_files_with_old_modification_times(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(data_dir, **make_review_tables(review("ML", "1")))
    stream_consolidate_reviews(spark, data_dir, output=output_dir)
    existing_files = set(data_dir.glob("*/*"))
    write_tables(data_dir, **make_review_tables(review("ML", "2"), review("ML", "1 ")))
    for file in set(data_dir.glob("*/*")) - existing_files:
        os.utime(file, (1, 1))
    reviews_df = stream_consolidate_reviews(spark, data_dir, output=output_dir)
    assert sorted(row.account_id for row in reviews_df.collect()) == ["1", "2"]


def test_newer_review_replaces_backfilled_values_and_rewrites_only_its_bucket(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", loans=[make_loan(str(n), str(n)) for n in range(40)]
    )

    def run_backfill(*reviews):
        write_tables(data_dir, **make_review_tables(*reviews))
        result_df = stream_review_backfill(spark, data_dir, output=tmp_path / "out")
        included_df = result_df.filter("included = 'Y'").select(
            "orig_ltv", "orig_fico", "curr_fico"
        )
        return list(as_multiset(included_df)), set(result_df.inputFiles())

    values, files_before = run_backfill(review("ML", "7", 80, 600, 500))
    assert values == [(80, 600, 700)]
    values, files_after = run_backfill(
        review("IL", "7", None, 610, loaded_at=datetime(2018, 2, 1))
    )
    assert values == [(None, 610, 700)]
    assert len(files_before - files_after) == 1 < len(files_before)


def test_resubmitted_sheets_are_deduplicated_across_restarts(spark, tmp_path):
    content = (
        "Account #,Original LTV Used,Original FICO,Current FICO,CHECKED\n007,,,,\nbad"
    )
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(
        data_dir, review_sheets=[make_sheet(5, content), make_sheet(6, content)]
    )
    with stopped_at_commit(after=True):
        stream_sheet_intake(spark, data_dir, output=output_dir)
    write_tables(data_dir, review_sheets=[make_sheet(2, content)])

    (receipt,) = stream_sheet_intake(spark, data_dir, output=output_dir).collect()
    assert (receipt.sheet_id, receipt.copies, receipt.accepted_lines) == (2, 3, 1)
    intake_dir = resolve_output_folder(spark, output_dir) / "sheet_intake"
    assert as_multiset(
        Table(intake_dir / "reviews").read().select("account_id")
    ) == Counter([("007",)])
    assert as_multiset(
        Table(intake_dir / "quarantine").read().select("reason")
    ) == Counter([("cells",)])
