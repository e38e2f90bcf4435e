"""Test that sketch-based approximate counts stay close to the exact counts."""

import pytest

from creditclose import Inputs
from creditclose.definitions import build_definition_sql
from creditclose.monitors import feeds
from creditclose.sources.schemas import LOOKUP_KEYS
from tests.building import make_loan
from tests.comparing import run_sql

DATA_SETS = ["sample_data", "awkward_data", "empty_data"]


def get_reference_records(data_dir, name: str) -> list[dict]:
    return run_sql(data_dir, build_definition_sql(name)).to_pylist()


def assert_customer_counts(estimates_df, data_dir):
    month_ends = {
        row["date_key"] for row in get_reference_records(data_dir, "month_ends")
    }
    keys_by_group = {}
    for row in get_reference_records(data_dir, "keyed_loans"):
        has_valid_key = row["customer_key_f"] not in (None, "", "00000000")
        if has_valid_key and row["is_reported"] and row["date_key"] in month_ends:
            for source in (row["source_f"], "ALL"):
                keys_by_group.setdefault((row["date_key"], source), set()).add(
                    row["customer_key_f"]
                )

    actual = {(row[0], row[1]): row[2:] for row in estimates_df.collect()}
    assert actual.keys() == keys_by_group.keys()
    for (month, source), month_keys in keys_by_group.items():
        cumulative_keys = set().union(
            *(
                keys_by_group[m, s]
                for m, s in keys_by_group
                if s == source and m <= month
            )
        )
        assert actual[month, source] == pytest.approx(
            (len(month_keys), len(cumulative_keys)), rel=0.03, abs=1
        )


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_distinct_customers(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    assert_customer_counts(feeds.approx_distinct_customers(spark, data_dir), data_dir)


def test_stored_sketches_are_updated_incrementally(spark, sample_data, tmp_path):
    loans_df = Inputs(spark, sample_data)["loans"]
    for batch_df in (
        loans_df.filter("date_key <= 20171031"),
        loans_df.filter("date_key >= 20171031"),
    ):
        estimates_df = feeds.approx_distinct_customers(
            spark, {"loans": batch_df}, output=tmp_path
        )
    assert_customer_counts(estimates_df, sample_data)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_key_overlap(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    loans = get_reference_records(data_dir, "keyed_loans")
    lookup_rows = get_reference_records(data_dir, "lookup_rows")
    actual = {
        row[0]: row[1:] for row in feeds.approx_key_overlap(spark, data_dir).collect()
    }
    assert actual.keys() == LOOKUP_KEYS.keys()
    for name, key in LOOKUP_KEYS.items():
        loan_keys = {row[f"{key}_f"] for row in loans} - {None}
        lookup_keys = {
            row["key_f"] for row in lookup_rows if row["lookup_name"] == name
        } - {None}
        assert actual[name] == (
            len(loan_keys),
            len(lookup_keys),
            len(loan_keys & lookup_keys),
        )


def test_key_overlap_when_cardinality_exceeds_sketch_size(spark, empty_data):
    empty_inputs = Inputs(spark, empty_data)

    def make_key_range_df(table_name: str, key_col: str, start: int, end: int):
        keys_df = spark.range(start, end).selectExpr(f"'no-a' || hex(id) AS {key_col}")
        return keys_df.unionByName(empty_inputs[table_name], allowMissingColumns=True)

    data = {name: empty_inputs[name] for name in LOOKUP_KEYS}
    data["loans"] = make_key_range_df("loans", "formatted_id", 0, 400_000)
    data["loan_facts"] = make_key_range_df("loan_facts", "loan_key", 300_000, 600_000)
    row = (
        feeds.approx_key_overlap(spark, data)
        .filter("lookup_name = 'loan_facts'")
        .first()
    )
    assert row[1:3] == pytest.approx((400_000, 300_000), rel=0.02)
    assert row.shared_keys == pytest.approx(100_000, abs=0.01 * 600_000)


def test_score_quantiles_exclude_invalid_scores(rows_of):
    scores = [*range(601, 621), 0, 9999, None]
    actual = rows_of(
        "approx_score_quantiles", loans=[make_loan("A", curr_fico=x) for x in scores]
    )
    quantiles = {5: 601, 25: 605, 50: 610, 75: 615, 95: 619}
    assert [row[2:] for row in actual] == [
        (pct, 20, score) for pct, score in quantiles.items()
    ]


def test_hot_key_threshold_is_one_in_a_thousand_rows(rows_of):
    loans = [make_loan("A", key) for key in ("a", "A ", "A", "b")] + [
        make_loan("A", None)
    ] * 2996
    key_names = ["collateral_key", "customer_key", "loan_key", "review_key"]
    assert rows_of("approx_hot_keys", loans=loans) == [
        (name, "A", 3) for name in key_names
    ]
