"""Test each step of the close on the worked example against manually calculated values."""

from collections import Counter

import pytest

from creditclose import Inputs
from creditclose.catalog import JOBS
from creditclose.sources.schemas import CLOSE_INPUTS
from tests.comparing import as_multiset

# Step name -> (columns to check, expected rows). Each row starts with its account_id, and every
# output row for those accounts must be listed.
EXPECTED_VALUES = {
    "conform_afs": ("formatted_id source_code", [("A01", "01-10000001", "AFS")]),
    "conform_ml": ("formatted_id orig_ltv", [("01-712345-9", "01-712345-9", 83)] * 2),
    "conform_il": ("orig_ltv check_status", [("01-10000007", 97, "N")]),
    "scan_period_table": ("source_code", [("01-712345-9", "ML")] * 2),
    "union_reviews": (
        "orig_ltv",
        [("01-712345-9", 83), ("01-10000007", 87), ("01-10000007", 97)],
    ),
    "classify_commercial": (
        "is_commercial",
        [("A02", True), ("A05", False), ("A09", False)],
    ),
    "customer_key": (
        "customer_key",
        [("A03", "07123459"), ("A08", "10000004"), ("A09", None)],
    ),
    "loan_key": ("loan_key", [("A03", "01-07123459"), ("A08", "02-10000004")]),
    "collateral_key": ("collateral_key", [("A03", "712345-9"), ("A08", "10000004")]),
    "review_key": ("review_key", [("A01", "A01"), ("A03", "01-712345-9")]),
    "join_origination": (
        "min_fico matched",
        [("A05", None, True), ("A06", None, False)],
    ),
    "join_loan_facts": ("ltv matched", [("A03", 53, True), ("A08", None, False)]),
    "join_employee_facts": ("cltv matched", [("A03", None, False), ("A08", 44, True)]),
    "join_collateral": ("final_ltv matched", [("A01", 71, True), ("A10", None, False)]),
    "join_reviews": (
        "review_source_code",
        [("A07", "ML"), ("A07", "IL"), ("A08", None)],
    ),
    "resolve_orig_fico": ("orig_fico", [("A01", 651), ("A02", 602), ("A05", None)]),
    "employee_override": ("ltv cltv", [("A04", None, 44), ("A05", 55, 65)]),
    "resolve_orig_ltv": (
        "orig_ltv",
        [("A02", None), ("A03", 53), ("A05", 65), ("A06", 46)],
    ),
    "flag_included": (
        "check_status included",
        [("A05", None, "Y"), ("A08", None, "N")],
    ),
    "fill_missing": ("system_curr_fico curr_fico", [("A02", None, 752), ("A05", 0, 0)]),
    "build_snapshot": ("orig_ltv included", [("A04", None, "Y")]),
    "project_snapshot": (
        "date_key orig_ltv",
        [("A04", 20171231, None), ("A11", 20171130, None)],
    ),
    "with_orig_balance": ("orig_balance orig_ltv", [("A04", 1000, 84)]),
    "backfill_from_reviews": (
        "orig_ltv check_status",
        [("A07", 97, "Y"), ("A07", 97, "N")],
    ),
    "refresh_included": (
        "check_status included",
        [("A06", "N", "Y"), ("A08", None, "N")],
    ),
    "refresh_check_status": (
        "check_status",
        [("A05", None), ("A08", "NA"), *[("A07", "N")] * 2],
    ),
}

EXPECTED_ACCOUNTS = {
    "filter_as_of": [*range(1, 11), 12, 13],
    "filter_sources": [*range(1, 12), 13],
    "filter_open": [*range(1, 13)],
    "filter_categories": [*range(1, 5), *range(6, 14)],
    "stage_result": [*range(1, 11)],
    "extract_afs": [1, 2, 9],
    "extract_ml": [3, 4, 7, 7],
    "extract_il": [5, 6],
}


@pytest.fixture(scope="module")
def tables(spark, example_data) -> dict:
    inputs = Inputs(spark, example_data).open()
    return {name: inputs[name] for name in CLOSE_INPUTS}


@pytest.mark.parametrize("step", EXPECTED_VALUES)
def test_step_returns_expected_values(spark, tables, step):
    columns, expected = EXPECTED_VALUES[step]
    df = JOBS[step](spark, tables).select("account_id", *columns.split())
    assert as_multiset(
        df.filter(df.account_id.isin([row[0] for row in expected]))
    ) == Counter(expected)


@pytest.mark.parametrize("step", EXPECTED_ACCOUNTS)
def test_step_returns_expected_accounts(spark, tables, step):
    account_ids = sorted(row.account_id for row in JOBS[step](spark, tables).collect())
    assert account_ids == [f"A{number:02}" for number in EXPECTED_ACCOUNTS[step]]
