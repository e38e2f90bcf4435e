"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from creditclose import Inputs, Settings, TextMatch, reconcile
from creditclose.catalog import JOB_GROUPS, JOBS
from tests.comparing import explain_plan

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def find_ledger_scans(df) -> list[str]:
    return [
        node
        for node in explain_plan(df, "formatted").split("\n\n")
        if "/loans.parquet" in node
    ]


def test_reconcile_uses_five_equi_joins_and_one_pruned_ledger_scan(spark, sample_data):
    snapshot_df = reconcile(Inputs(spark, sample_data))
    plan = explain_plan(snapshot_df)
    assert len(re.findall(r"(SortMerge|ShuffledHash)Join.*LeftOuter", plan)) == 5
    # Two shuffles for the ledger, one per lookup, and two to deduplicate and join the reviews.
    assert plan.count("Exchange") == 8
    (scan,) = find_ledger_scans(snapshot_df)
    assert "EqualTo(date_key,20171231)" in scan
    assert "loaded_at" not in scan and "orig_balance" not in scan


def test_exact_matching_pushes_down_string_filters(spark, sample_data):
    settings = Settings(text_match=TextMatch.EXACT)
    (scan,) = find_ledger_scans(reconcile(Inputs(spark, sample_data), settings))
    assert "EqualTo(loan_status,OPEN)" in scan and "In(source_code" in scan


def test_sort_samples_materialized_rows_without_recomputing_joins(spark, example_data):
    assert "Join" not in explain_plan(JOBS["order_snapshot"](spark, example_data))


def test_top_loans_are_limited_before_shuffle(spark, sample_data):
    plan = explain_plan(JOBS["highest_ltv_loans"](spark, sample_data))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_history_scan_prunes_unused_columns(spark, sample_data):
    (scan,) = find_ledger_scans(JOBS["carry_forward_scores"](spark, sample_data))
    assert "formatted_id" not in scan and "category" not in scan


@pytest.mark.parametrize(
    "name",
    [*JOB_GROUPS["Audits"], *JOB_GROUPS["Reports"], *JOB_GROUPS["Feed monitors"]],
)
def test_plans_avoid_cross_joins_python_udfs_and_collect_list(
    spark, example_data, name
):
    plan = explain_plan(JOBS[name](spark, example_data))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|collect_list", plan
    )
