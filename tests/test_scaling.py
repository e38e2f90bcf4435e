"""Test that broadcast, shuffle and per-task data volumes stay proportionate to the job input."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from creditclose.catalog import JOBS
from creditclose.history import master
from creditclose.operators import joins
from creditclose.operators.edits import find_single_edit_pairs
from creditclose.operators.joins import Join, salted_join, colocate_by_first_key
from creditclose.session import BYTES_PER_TASK
from creditclose.sources.staging import materialize
from creditclose.sources.tables import Table
from tests.building import make_loan, write_tables
from tests.comparing import assert_matches_sql, as_multiset, explain_plan


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each shuffle in a plan that has not been executed."""
    return re.findall(r"Exchange \w+\((\w+)", plan)


def has_multiple_lookup_keys(plan: str) -> bool:
    """Return whether any plan node carries both the customer and collateral lookup keys."""
    assert "customer_key" in plan and "collateral_key" in plan
    return any(
        "customer_key" in node and "collateral_key" in node
        for node in plan.splitlines()
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame written to a table during the test."""
    plans, original_write = [], Table.write

    def write_spy(table, df):
        plans.append(explain_plan(df))
        return original_write(table, df)

    monkeypatch.setattr(Table, "write", write_spy)
    return plans


def test_single_edit_join_does_not_broadcast_exploded_inputs(spark):
    ids_df = materialize(spark.range(10, 20).selectExpr("CAST(id AS STRING)"))
    pairs_df = find_single_edit_pairs(ids_df, ids_df)
    assert len(pairs_df.collect()) == 90
    assert "Broadcast" not in explain_plan(pairs_df)


def test_highly_compressed_table_is_not_broadcast(spark, set_conf):
    lookup_df = materialize(
        spark.range(0, 50_000, 1, 1).selectExpr("id", "repeat('x', 99) AS text")
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1m")
    joined_df = salted_join(spark.range(50_000), Join(lookup_df, ["id"]))
    assert joined_df.toArrow().num_rows == 50_000
    assert "Broadcast" not in explain_plan(joined_df)
    assert joins.estimated_bytes(lookup_df) < 2**20


def test_history_joins_lookups_in_one_shuffle(spark, awkward_data, no_broadcasts):
    df = JOBS["project_snapshot"](spark, awkward_data)
    plan = explain_plan(df)
    assert (
        plan.count("LeftOuter") == 2
        and get_shuffle_keys(plan).count("formatted_id") == 2
    )
    assert not re.search("Exchange .*date_key", plan)
    assert_matches_sql(df, "project_snapshot", awkward_data)


def test_colocate_keeps_full_join_key_when_first_key_is_skewed(spark, no_broadcasts):
    df = spark.range(10_000).selectExpr("0 AS k", "id")
    assert colocate_by_first_key(Join(df, ["k", "id"])).on == ["k", "id"]
    assert colocate_by_first_key(Join(df, ["id", "k"])).on == ["id"]


def test_join_partition_count_scales_with_row_count(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("creditclose.session.ROWS_PER_TASK", 2_000)
    joined_df = salted_join(spark.range(40_000), Join(spark.range(9), ["id"]))
    assert joined_df.rdd.getNumPartitions() > 15 and joined_df.count() == 40_000


@pytest.mark.parametrize(("crowd", "expected"), [(0, 3), (30, 4)])
def test_copartitioned_joins_preserve_all_matches(
    spark, no_broadcasts, monkeypatch, crowd, expected
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("creditclose.session.ROWS_PER_TASK", 20)
    rows = [(n % 50, n % 100, n % 7) for n in range(150)] + [
        (1, 2, 3),
        (None,) * 3,
    ] * 60
    left_df = spark.createDataFrame(rows, "home int, a int, b int")
    lookup_rows = list(enumerate([*range(1, 90), 2, 2, None, *[3] * crowd]))
    base_joins = [
        Join(spark.createDataFrame(lookup_rows, f"of_{k} int, {k} int"), [k])
        for k in "ab"
    ]
    copartitioned_joins = joins.copartition_joins(
        left_df, base_joins, "home", {key: col(key) % 50 for key in "ab"}
    )
    joined_df = salted_join(left_df, *copartitioned_joins)
    assert len(get_shuffle_keys(explain_plan(joined_df))) == expected
    expected_df = left_df.join(base_joins[0].rows, "a", "left").join(
        base_joins[1].rows, "b", "left"
    )
    assert as_multiset(joined_df) == as_multiset(expected_df.select(*joined_df.columns))


@pytest.mark.parametrize(("tasks", "expected"), [(3, []), (40, ["account_id"])])
def test_upsert_shuffles_only_when_buckets_exceed_task_size(
    spark, awkward_data, written_plans, monkeypatch, tasks, expected
):
    monkeypatch.setattr(master, "estimated_bytes", lambda df: tasks * BYTES_PER_TASK)
    master_df = master.loan_master_upsert(spark, awkward_data)
    _, *merge_plans = written_plans
    assert len(merge_plans) > 1 and all(
        get_shuffle_keys(plan) == expected for plan in merge_plans
    )
    assert_matches_sql(master_df, "loan_master_upsert", awkward_data)


@pytest.mark.parametrize(
    "name",
    [
        "exact_text_differences",
        "late_arrival_impact",
        "month_over_month_changes",
    ],
)
def test_snapshot_comparisons_shuffle_one_lookup_key_at_a_time(
    spark, awkward_data, no_broadcasts, name
):
    assert not has_multiple_lookup_keys(explain_plan(JOBS[name](spark, awkward_data)))


def test_month_over_month_changes_do_not_shuffle_by_date_key(
    spark, awkward_data, no_broadcasts
):
    df = JOBS["month_over_month_changes"](spark, awkward_data)
    assert not re.search("Exchange .*date_key", explain_plan(df))
    assert_matches_sql(df, "month_over_month_changes", awkward_data)


@pytest.mark.parametrize("copies", [0, 500])
def test_deduplication_partition_count_scales_with_version_count(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr("creditclose.session.ROWS_PER_TASK", 50)
    loans = [make_loan(str(n % 500), curr_fico=n) for n in range(1000 - copies)] + [
        make_loan("A")
    ] * copies
    data = write_tables(tmp_path, loans=loans)
    with patch.multiple(joins, BYTES_PER_TASK=0, SAMPLE_FRACTION=1.0):
        latest_df = JOBS["latest_loan_months"](spark, data)
    plan = explain_plan(latest_df)
    assert re.search(r"Exchange hashpartitioning\(account_id.*, 20\)", plan)
    # Duplicates of the hot key are pre-aggregated and then shuffled separately.
    assert len(get_shuffle_keys(plan)) == (2 if copies else 1)
    assert_matches_sql(latest_df, "latest_loan_months", data)
