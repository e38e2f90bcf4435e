"""Tests for the audit jobs, using small inputs and hand-computed expected rows."""

from datetime import date, datetime
from decimal import Decimal

from tests.building import LOADED_AT, make_loan, review
from tests.worked_example import CRE

# Loan A fans out over two scores, three ratios and two distinct reviews. The others have no matches.
FANOUT_REVIEWS = review("ML", "1"), review("ML", "1 "), review("IL", "1")
FANOUT_TABLES = {
    "loans": [
        make_loan("A", "1", orig_balance=10),
        make_loan("B", "2", orig_balance=None),
        make_loan("C", None, orig_balance=1),
        make_loan("closed", "1", loan_status="CLOSED"),
        make_loan("card", "1", source_code="CC"),
        make_loan("earlier", "1", date_key=20171130),
    ],
    "origination": [("1", 700)] * 2,
    "loan_facts": [("1", ratio, None) for ratio in (70, 80, None)],
    "collateral": [("1", None, None)],
}


def test_control_totals_track_filtering_and_join_fanout(rows_of):
    assert rows_of("control_totals", *FANOUT_REVIEWS, **FANOUT_TABLES) == [
        (1, "period", 5, 2011),
        (2, "source", 4, 1011),
        (3, "open", 3, 11),
        (4, "origination", 4, 21),
        (5, "loan_facts", 8, 61),
        (6, "employee_facts", 8, 61),
        (7, "collateral", 8, 61),
        (8, "reviews", 14, 121),
        (9, "included", 12, 120),
    ]


def test_multiplied_loans_reports_match_count_per_lookup(rows_of):
    actual = rows_of("multiplied_loans", *FANOUT_REVIEWS, **FANOUT_TABLES)
    assert actual == [("ML", "A", "1", 2, 3, 0, 1, 2, 12)]


def test_match_coverage_counts_open_loans_by_match_outcome(rows_of):
    assert rows_of("lookup_match_coverage", *FANOUT_REVIEWS, **FANOUT_TABLES) == [
        ("ML", "collateral", 3, 1, 1, 1, 0),
        ("ML", "employee_facts", 3, 1, 2, 0, 0),
        ("ML", "loan_facts", 3, 1, 1, 0, 1),
        ("ML", "origination", 3, 1, 1, 0, 1),
        ("ML", "reviews", 3, 1, 1, 0, 1),
    ]


def test_period_is_ready_with_loans_and_all_three_review_lists(rows_of):
    reviews = [review(code, "1") for code in ("AFS", "ML", "ML", "IL")]
    loans = [
        make_loan("A"),
        make_loan("B", date_key=20171130, loan_status="CLOSED"),
        make_loan("C", date_key=-1),
    ]
    mid_month_review = review("IL", "1", period_suffix="121517")
    assert rows_of(
        "review_period_catalog", *reviews, mid_month_review, loans=loans
    ) == [
        ("113017", date(2017, 11, 30), 0, 0, 0, 0, None, False),
        ("121517", None, 0, 0, 1, 0, LOADED_AT, False),
        ("123117", date(2017, 12, 31), 1, 2, 1, 1, LOADED_AT, True),
    ]


def test_provenance_reports_applied_rule_even_when_source_values_are_equal(rows_of):
    actual = rows_of(
        "value_provenance",
        review("IL", "2", 80, 700, 640),
        loans=[
            make_loan("A", "1", category=CRE),
            make_loan("B", "2", curr_fico=None),
            make_loan("C", "3"),
        ],
        origination=[("1", 700), ("2", 0)],
        collateral=[("1", 700, None)],
        loan_facts=[("1", 80, 80), ("2", 80, 80), ("3", 80, 80)],
        employee_facts=[("2", None, 80), ("3", 80, None)],
    )
    assert actual == [
        ("ML", "A", "1", 700, "collateral", None, "missing", 700, "loans", None),
        ("ML", "B", "2", 0, "origination", 80, "review", 640, "review", "IL"),
        ("ML", "C", "3", None, "missing", 80, "employee_ltv", 700, "loans", None),
    ]


def test_completeness_counts_missing_values_by_backfill_outcome(rows_of):
    loans = [make_loan(key, key, category="c") for key in "1234"]
    reviews = review("ML", "2", 80), review("ML", "3")
    assert rows_of(
        "backfill_completeness", *reviews, loans=loans, loan_facts=[("1", 0, 0)]
    ) == [
        ("ML", "C", "curr_fico", 4, 0, 0, 0, 0, 1),
        ("ML", "C", "orig_fico", 4, 4, 0, 2, 2, 0),
        ("ML", "C", "orig_ltv", 4, 3, 1, 1, 1, 0.5),
    ]


def test_exact_matching_misses_case_and_whitespace_variants(rows_of):
    loans = [
        make_loan("A", "a"),
        make_loan("B", "b", loan_status="open "),
        make_loan("C", "c"),
    ]
    rows = rows_of(
        "exact_text_differences", loans=loans, origination=[("A", 650), ("c", 660)]
    )
    actual = [(row[2], row[8], *row[-2:]) for row in rows]
    assert actual == [("A", None, 0, 1), ("A", 650, 1, 0), ("B", None, 1, 0)]


def test_rows_loaded_at_or_after_first_close_are_late_arrivals(rows_of):
    late_load = {"loaded_at": datetime(2018, 1, 10)}
    loans = [make_loan("A", "1"), make_loan("B", "2", **late_load), make_loan("C", "3")]
    reviews = review("ML", "1", **late_load), review("ML", "3")
    rows = rows_of("late_arrival_impact", *reviews, loans=loans)
    actual = [(row[2], *row[-3:]) for row in rows]
    assert actual == [("A", "N", 1, 0), ("A", "Y", 0, 1), ("B", "N", 0, 1)]


def test_crosswalk_keeps_null_and_malformed_ids(rows_of):
    loans = [make_loan("A", "01-712345-9")] * 2
    loans += [make_loan("B", "01-7", source_code="afs "), make_loan("C", None)]
    assert rows_of("loan_key_crosswalk", loans=loans) == [
        (
            "ML",
            "A",
            "01-712345-9",
            "07123459",
            "01-07123459",
            "712345-9",
            "01-712345-9",
        ),
        ("ML", "C", None, None, None, None, None),
        ("afs ", "B", "01-7", "077", "01-077", "01-7", "B"),
    ]


def test_id_is_classified_by_first_matching_format(rows_of):
    ids = [None, "", "00-00000000", "01-712345-9 ", "01-712345-x", "01-71234567", "1"]
    ids += ["01-12345678"] * 2
    assert [
        row[2:]
        for row in rows_of("id_layout_audit", loans=[make_loan("A", x) for x in ids])
    ] == [
        ("missing", 2, 1),
        ("other", 1, 1),
        ("padded", 1, 1),
        ("seven_dashed", 1, 1),
        ("seven_other", 1, 1),
        ("stand_in", 1, 1),
        ("standard", 2, 1),
    ]


def test_key_collision_requires_two_distinct_loans(rows_of):
    colliding = [
        make_loan("A", "01-10000001"),
        make_loan("A", "02-10000001", source_code="IL"),
    ]
    non_colliding = [
        make_loan("B", "01-10000002"),
        make_loan("b ", "02-10000002"),
        make_loan(None, "03-10000002"),
    ]
    scores = [("10000001", 700)] * 2
    actual = rows_of(
        "customer_key_collisions",
        loans=colliding * 2 + non_colliding,
        origination=scores,
    )
    assert actual == [("10000001", 2, 2, 2, 2, 0)]


def test_reused_keys_link_loans_transitively_but_placeholder_id_does_not(rows_of):
    loans = [
        make_loan("C", "01-10000001"),
        make_loan("B", "02-10000001", date_key=20170630),
        make_loan("B", "01-10000002"),
        make_loan("Z", "01-10000002", source_code="IL", loan_status="CLOSED"),
        *(
            make_loan(account_id, key)
            for account_id in "DE"
            for key in ("00-00000000", "short")
        ),
    ]
    assert rows_of("linked_loan_groups", loans=loans) == [
        ("IL", "Z", "IL", "Z", 3),
        ("ML", "B", "IL", "Z", 3),
        ("ML", "C", "IL", "Z", 3),
        ("ML", "D", "ML", "D", 1),
        ("ML", "E", "ML", "E", 1),
    ]


def test_duplicate_lookup_keys_conflict_only_when_values_differ(rows_of):
    scores = [
        ("a", None),
        ("A ", None),
        ("b", 700),
        ("b", None),
        ("c", 1),
        (None, 1),
        (None, 2),
    ]
    assert rows_of("repeated_lookup_keys", origination=scores) == [
        ("origination", "A", 2, 1, 2, False),
        ("origination", "B", 2, 2, 1, True),
    ]


def test_lookup_key_is_unused_when_no_loan_has_that_join_key(rows_of):
    actual = rows_of(
        "unused_lookup_keys",
        loans=[
            make_loan("A", "01-712345-9", date_key=None, source_code="CC"),
            make_loan("B", None),
        ],
        origination=[("07123459", 1), ("7123459", 1), ("7123459 ", 2), (None, 3)],
        collateral=[("712345-9", 1, 1), ("07123459", 1, 1)],
    )
    assert actual == [("collateral", "07123459", 1), ("origination", "7123459", 2)]


def test_collateral_miss_is_reported_only_when_collateral_key_is_unmatched(rows_of):
    loans = [
        make_loan("A", "01-711111-a", category=CRE),
        make_loan("B", "01-722222-2", category=CRE),
    ]
    records = [("0711111A", 700, None), ("07222222", 1, 1), ("722222-2", 2, 2)]
    loans.append(make_loan("not commercial", "01-711111-a"))
    actual = rows_of("collateral_key_misses", loans=loans, collateral=records)
    assert actual == [("ML", "A", "01-711111-a", "0711111a", 700, None)]


def test_classifies_employee_override_effects(rows_of):
    rows = rows_of(
        "employee_override_effects",
        loans=[
            *(make_loan(key, key) for key in "1235"),
            make_loan("4", "4", lien_position=None),
        ],
        employee_facts=[("1", None, 9), ("2", 70, 9), ("3", 70, 9), ("4", 9, None)],
        loan_facts=[("1", 80, 1), ("3", 80, 1), ("5", 80, 1)],
    )
    assert [row[2:] for row in rows] == [
        ("1", "ltv", None, 80, "hides"),
        ("2", "ltv", 70, None, "supplies"),
        ("3", "ltv", 70, 80, "changes"),
        ("4", "cltv", None, None, "same"),
    ]


def test_suggests_corrections_for_ratios_misscaled_by_factor_of_100(rows_of):
    facts = [("1", Decimal("0.8"), 85), ("2", 0, 9000)]
    assert rows_of(
        "misscaled_ratios", loans=[make_loan("A", "1")] * 2, loan_facts=facts
    ) == [
        ("loan_facts", "1", "ltv", Decimal("0.8"), 80, 2),
        ("loan_facts", "2", "cltv", 9000, 90, 0),
    ]


def test_orphan_review_is_classified_by_first_matching_reason(rows_of):
    loans = [
        make_loan("A", "open"),
        make_loan("B", "closed", loan_status="CLOSED"),
        *(make_loan("C", key, source_code="CC") for key in ("closed", "card")),
        *(make_loan("D", key, date_key=None) for key in ("card", "earlier")),
    ]
    accounts = [None, "OPEN ", "closed", "card", "earlier", "nobody"]
    rows = rows_of(
        "orphan_reviews", *(review("IL", key) for key in accounts), loans=loans
    )
    assert [(row[0], row[-1]) for row in rows] == [
        (None, "no_account"),
        ("card", "other_source"),
        ("closed", "not_open"),
        ("earlier", "other_period"),
        ("nobody", "unknown"),
    ]


def test_suggestions_match_only_unknown_accounts_to_open_loans(rows_of):
    loans = [make_loan("A", key) for key in ("213", "1234", "12", "129", "321")]
    loans.append(make_loan("B", "124", loan_status="CLOSED"))
    reviews = review("ML", "123"), review("ML", "124")
    assert rows_of("orphan_review_suggestions", *reviews, loans=loans) == [
        ("123", "12", "delete", 4),
        ("123", "1234", "insert", 4),
        ("123", "129", "replace", 4),
        ("123", "213", "swap", 4),
    ]


def test_flags_matches_with_mismatched_review_list_or_formatted_id(rows_of):
    actual = rows_of(
        "suspect_review_matches",
        review("AFS", "A", formatted_id="9"),
        review("AFS", "A", formatted_id="1 "),
        review("AFS", "A"),
        review("AFS", "2", formatted_id="9", status="N"),
        loans=[make_loan("A", "1", source_code="AFS"), make_loan("B", "2")],
    )
    assert actual == [
        ("AFS", "A", "1", "AFS", "9", "Y", "id_conflict"),
        ("ML", "B", "2", "AFS", "9", "N", "other_list"),
    ]


def test_review_conflicts_treat_null_as_distinct_value(rows_of):
    different_values = review("ML", "a", 70, 600), review("IL", "A ", 85)
    same_values = review("ML", "b", 70), review("ML", "b", 70, status="N")
    assert rows_of(
        "conflicting_reviews", *different_values, *same_values, *[review("ML", "c")] * 2
    ) == [
        ("A", 2, "IL,ML", 15, 0, None, True),
        ("B", 2, "ML", 0, None, None, False),
    ]


def test_review_differences_ignore_null_system_values(rows_of):
    tables = {"loans": [make_loan("a", "1")] * 2, "origination": [("1", 0)]}
    actual = rows_of(
        "review_system_differences", review("ML", "1", 80, 640, 700, "N"), **tables
    )
    assert actual == [("ML", "A", "orig_fico", 0, 640, 640)]
