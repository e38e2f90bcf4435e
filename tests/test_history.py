"""Tests for month-over-month history jobs and loan master upserts."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from creditclose import Inputs
from creditclose.history import master, migration, movements, renumbering, timelines
from creditclose.sources.folders import resolve_output_folder
from tests.building import make_loan, write_tables
from tests.comparing import assert_matches_sql, as_multiset


@pytest.fixture(scope="module")
def two_loans(tmp_path_factory):
    """Write two loans: A skips October and is renumbered; B is restated as closed in December."""
    loans = [
        make_loan("A", "01-10000001", date_key=20170831, curr_fico=600),
        make_loan("A", "01-10000001", date_key=20170930, curr_fico=700),
        make_loan("A", "01-10000001", date_key=20171130, curr_fico=None),
        make_loan(
            "a ", "01-10000002", date_key=20171231, curr_fico=9999, orig_balance=1500
        ),
        make_loan("B", date_key=20171130),
        make_loan("B"),
        make_loan("B", loan_status="CLOSED", loaded_at=datetime(2018, 2, 1)),
    ]
    data_dir = tmp_path_factory.mktemp("two_loans")
    return write_tables(data_dir, loans=loans, origination=[("10000001", 650)])


def test_gap_or_attribute_change_closes_validity_interval(spark, two_loans):
    history_df = timelines.loan_attribute_history(spark, two_loans).filter(
        "account_id = 'A'"
    )
    assert as_multiset(
        history_df.select("from_key", "month_count", "is_current")
    ) == Counter([(20170831, 2, False), (20171130, 1, False), (20171231, 1, True)])
    assert timelines.ledger_gaps(spark, two_loans).collect() == [
        ("ML", "A", 20170930, 20171130, 1)
    ]


def test_scores_are_forward_filled_across_missing_month(spark, two_loans):
    assert as_multiset(timelines.carry_forward_scores(spark, two_loans)) == Counter(
        [
            (20171130, "ML", "A", 700, 20170930, 2),
            (20171231, "ML", "A", 700, 20170930, 3),
        ]
    )


def test_renumbered_loan_loses_origination_score(spark, two_loans):
    (change,) = renumbering.renumbering_effects(spark, two_loans).collect()
    assert (change.old_orig_fico, change.new_orig_fico, change.values_differ) == (
        650,
        None,
        True,
    )


def test_roll_forward_uses_restated_rows(spark, two_loans):
    december_df = movements.book_roll_forward(spark, two_loans).filter(
        "date_key = 20171231"
    )
    assert december_df.first()[2:] == (2, 0, 1, 1, 2000, 0, 1000, 500, 1500)


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_lowest_values(
    rows_of,
):
    loans = [
        make_loan("new", curr_fico=500),
        make_loan("NEW ", curr_fico=None, loaded_at=datetime(2018, 2, 1)),
        *(make_loan("score", curr_fico=score) for score in (None, 650, 640)),
        make_loan("status", "1", loan_status="open"),
        make_loan("status", "2", loan_status="closed"),
        make_loan("id", "a", lien_position=1),
        make_loan("id", "B", lien_position=2),
        make_loan("mid-month", date_key=20171215),
        make_loan(None),
    ]
    rows = rows_of("latest_loan_months", loans=loans)
    assert [(*row[2:4], *row[6:8], row[9], row[11]) for row in rows] == [
        ("ID", "B", 700, 2, "OPEN", 2),
        ("NEW", None, None, 1, "OPEN", 2),
        ("SCORE", None, 640, 1, "OPEN", 3),
        ("STATUS", "2", 700, 1, "CLOSED", 2),
    ]


def test_change_detection_ignores_current_score(rows_of):
    november = [
        make_loan(account_id, "1", date_key=20171130)
        for account_id in ("SAME", "GONE", "MOVED")
    ]
    december = [
        make_loan("SAME", "1", curr_fico=1),
        make_loan("NEW", "1"),
        make_loan("MOVED", lien_position=2),
    ]
    actual = rows_of(
        "month_over_month_changes", loans=november + december, origination=[("1", 650)]
    )
    assert actual == [
        ("ML", "GONE", "dropped", None, 650, None, None, None),
        ("ML", "MOVED", "changed", "lien_position,orig_fico", 650, None, None, None),
        ("ML", "NEW", "added", None, None, 650, None, None),
    ]


def test_score_band_migration_counts_transitions_and_exits(rows_of):
    november = [
        make_loan(account_id, date_key=20171130, curr_fico=680) for account_id in "ABCD"
    ]
    december = [
        make_loan("A", curr_fico=679),
        make_loan("B", curr_fico=0),
        make_loan("C", loan_status="CLOSED"),
    ]
    assert rows_of("score_band_migration", loans=november + december) == [
        (20171130, "680-739", "620-679", 1, 0.25),
        (20171130, "680-739", "gone", 2, 0.5),
        (20171130, "680-739", "unknown", 1, 0.25),
    ]


def test_projection_preserves_total_loan_count(spark, awkward_data):
    projection_df = migration.score_band_projection(spark, awkward_data, months=3)
    totals = [
        total
        for _, total in projection_df.groupBy("months_ahead")
        .sum("expected_loans")
        .collect()
    ]
    assert totals[0] > 0 and totals == pytest.approx([totals[0]] * 4)


def test_upsert_handles_out_of_order_partial_and_replayed_loads(
    spark, awkward_data, tmp_path
):
    loans_df = Inputs(spark, awkward_data)["loans"]
    loaded_at = col("loaded_at").cast("string")
    is_ml_source = col("source_code") == "ML"
    for batch_filter in (
        loaded_at >= "2018-02",
        loaded_at < "2018-01-10",
        is_ml_source,
        lit(True),
        lit(True),
    ):
        files_before = set(tmp_path.rglob("*"))
        master_df = master.loan_master_upsert(
            spark, {"loans": loans_df.filter(batch_filter)}, output=tmp_path
        )

    assert set(tmp_path.rglob("*")) == files_before
    assert_matches_sql(master_df, "loan_master_upsert", awkward_data)
    rejected_df = master.read_rejected_rows(resolve_output_folder(spark, tmp_path))
    merged_count, rejected_count = (
        df.agg(F.sum("rows_seen")).first()[0] for df in (master_df, rejected_df)
    )
    assert rejected_count == loans_df.count() - merged_count > 0


def test_corrected_row_rewrites_only_its_bucket(spark, tmp_path):
    def run_upsert(dir_name: str, score: int):
        loans = [make_loan(str(n)) for n in range(40)] + [
            make_loan("A", curr_fico=score)
        ]
        data = write_tables(tmp_path / dir_name, loans=loans)
        return master.loan_master_upsert(spark, data, output=tmp_path / "out")

    files_before = set(run_upsert("first", 500).inputFiles())
    updated_df = run_upsert("second", 800)
    assert updated_df.filter("account_id = 'A'").select(
        "curr_fico", "rows_seen"
    ).collect() == [(800, 1)]
    assert (
        len(files_before - set(updated_df.inputFiles())) == 1 < len(files_before)
        and updated_df.count() == 41
    )


def test_upsert_resumes_after_failure(spark, awkward_data, tmp_path, monkeypatch):
    original_merge_load = master.merge_load

    def fail_after_second_merge(table, *args):
        original_merge_load(table, *args)
        if table.version == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(master, "merge_load", fail_after_second_merge)
        master.loan_master_upsert(spark, awkward_data, output=tmp_path)
    master_df = master.loan_master_upsert(spark, awkward_data, output=tmp_path)
    assert_matches_sql(master_df, "loan_master_upsert", awkward_data)
