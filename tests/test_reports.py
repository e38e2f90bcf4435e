"""Test the reports on small inputs against hand-calculated expected rows."""

from datetime import date, datetime
from decimal import Decimal

from tests.building import make_loan, review

ORIGINATION_DATE = date(2015, 6, 1)


def make_tables_with_values(*loans: tuple) -> dict:
    """Build tables from ``(account, fico, ltv, overrides)``, using the account as every join key."""
    return {
        "loans": [
            make_loan(key, key, **{"category": "home"} | overrides)
            for key, _, _, overrides in loans
        ],
        "origination": [(key, fico) for key, fico, _, _ in loans],
        "loan_facts": [(key, ltv, None) for key, _, ltv, _ in loans],
    }


def test_one_row_per_loan_prefers_most_complete_then_most_conservative_row(rows_of):
    actual = rows_of(
        "one_row_per_loan",
        loans=[
            make_loan("full", "1", category="c", curr_fico=800),
            make_loan("FULL ", "2", category="c", curr_fico=None),
            make_loan("risky", "1", category="c", curr_fico=500),
            make_loan("risky", "2", category="c", curr_fico=800),
            make_loan("tied", "1", category=None, orig_balance=1),
            make_loan("tied", "1", category="b", orig_balance=2),
            make_loan("tied", "1", category="a ", orig_balance=4),
            make_loan("tied", "1", category="A", orig_balance=3),
            make_loan(None, "1"),
        ],
        origination=[("1", 650), ("2", 720), ("2", 710)],
        loan_facts=[("1", 60, None), ("2", 95, None)],
    )
    assert actual == [
        ("ML", "FULL", "C", 1000, 1, ORIGINATION_DATE, 60, 650, 800, "N", 3),
        ("ML", "RISKY", "C", 1000, 1, ORIGINATION_DATE, 95, 710, 800, "N", 3),
        ("ML", "TIED", "A", 3, 1, ORIGINATION_DATE, 60, 650, 700, "N", 4),
    ]


def test_grid_bands_have_inclusive_upper_bounds(rows_of):
    tables = make_tables_with_values(
        ("a", 619, 60, {}),
        ("b", 620, Decimal("60.0001"), {"orig_balance": 3000}),
        ("c", 679, 80, {"orig_balance": None}),
        ("d", 851, 0, {"category": None, "orig_balance": 0}),
    )
    assert rows_of("score_ltv_grid", review("IL", "c"), **tables) == [
        (None, "unknown", "unknown", 1, 0, 0, None),
        ("HOME", "300-619", "0-60", 1, 0, 1000, 0.25),
        ("HOME", "620-679", "60-80", 2, 1, 3000, 0.75),
    ]


def test_rollup_weights_by_balance_and_skips_invalid_values(rows_of):
    tables = make_tables_with_values(
        ("a", 600, 40, {}),
        ("b", 700, 201, {"orig_balance": 3000}),
        ("c", 9999, 90, {"orig_balance": 4000, "source_code": "IL", "category": None}),
        ("d", 800, 80, {"orig_balance": -5}),
    )
    assert rows_of("weighted_credit_rollup", **tables) == [
        ("category", "IL", None, 1, 4000, None, 700, 90),
        ("category", "ML", "HOME", 2, 4000, 675, 700, 40),
        ("source", "IL", None, 1, 4000, None, 700, 90),
        ("source", "ML", None, 2, 4000, 675, 700, 40),
        ("total", None, None, 3, 8000, 675, 700, 80),
    ]


def test_vintage_quantiles_are_not_interpolated(rows_of):
    tables = make_tables_with_values(
        ("a", 600, 50, {}),
        ("b", 700, 70, {}),
        ("c", 0, 1, {}),
        ("d", None, None, {"orig_date": None}),
    )
    assert rows_of("vintage_credit_quality", **tables) == [
        ("ML", None, 1, None, None, None, None),
        ("ML", 2015, 3, 600, 50, 70, 50),
    ]


def test_ltv_ties_are_broken_by_balance_then_account(rows_of):
    tied_loans = [(f"{n:02}", 700, 80, {}) for n in range(30)]
    other_loans = [
        ("x", 700, 80, {"orig_balance": 2000}),
        ("y", 700, 999, {}),
        ("z", 700, None, {}),
    ]
    actual = rows_of(
        "highest_ltv_loans", **make_tables_with_values(*tied_loans, *other_loans)
    )
    expected_accounts = ["Y", "X", *(f"{n:02}" for n in range(23))]
    assert sorted((row[3], row[1]) for row in actual) == list(
        enumerate(expected_accounts, start=1)
    )


def test_coverage_counts_row_with_multiple_reviews_once(rows_of):
    loans = [
        make_loan("A", "1", category="c"),
        make_loan("B", "2", category=None, orig_balance=None),
    ]
    reviews = (
        review("ML", "1"),
        review("IL", "1 "),
        review("ML", "2", period_suffix="113017"),
    )
    assert rows_of("review_coverage_cube", *reviews, loans=loans) == [
        (20171231, "category", None, None, 1, 0, 0, 0),
        (20171231, "category", None, "C", 1, 1, 1000, 1000),
        (20171231, "source", "ML", None, 2, 1, 1000, 1000),
        (20171231, "source_category", "ML", None, 1, 0, 0, 0),
        (20171231, "source_category", "ML", "C", 1, 1, 1000, 1000),
        (20171231, "total", None, None, 2, 1, 1000, 1000),
    ]


def test_sampling_point_on_boundary_selects_earlier_loan(rows_of):
    balances_in_millions = {"A": 4, "B": 6, "C": 1, "D": -9, "E": 25, "F": 3}
    loans = [
        make_loan(account_id, orig_balance=balance * 10**6)
        for account_id, balance in balances_in_millions.items()
    ]
    assert rows_of("monetary_unit_sample", loans=loans) == [
        ("ML", "B", 6 * 10**6, 10 * 10**6, 1),
        ("ML", "E", 25 * 10**6, 36 * 10**6, 2),
    ]


def test_missing_fields_are_filled_from_latest_non_null_prior_review(rows_of):
    actual = rows_of(
        "prior_review_fill",
        review("ML", "1", 50, 610, 500, period_suffix="123116"),
        review("ML", "1", 60, period_suffix="113017"),
        review("IL", "1", 75, period_suffix="113017", loaded_at=datetime(2018, 2, 1)),
        review("ML", "1", 70, period_suffix="113017", loaded_at=datetime(2018, 2, 1)),
        review("ML", "1", 80, 620, period_suffix="013118"),
        review("ML", "1", 90, 630, period_suffix="121517"),
        loans=[make_loan("a", "1")] * 2,
    )
    assert actual == [
        ("ML", "A", "1", "orig_fico", 610, date(2016, 12, 31)),
        ("ML", "A", "1", "orig_ltv", 70, date(2017, 11, 30)),
    ]
