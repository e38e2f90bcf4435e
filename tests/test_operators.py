"""Test the generic operators against brute-force implementations on generated data."""

import math
from collections import Counter
from itertools import accumulate, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from creditclose import TextMatch
from creditclose.operators.components import connected_components
from creditclose.operators.conform import deduplicate
from creditclose.operators.edits import find_single_edit_pairs
from creditclose.operators.quantiles import describe_by_histogram
from creditclose.operators.ranking import sort_with_rank, with_running_total
from creditclose.plans.snapshot import update_from_reviews
from tests.awkward import CLEF
from tests.building import make_dataframe
from tests.comparing import as_multiset

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
small_nullable_ints = st.none() | st.integers(0, 3)


@pytest.fixture
def several_ranges(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


@few_examples
@given(
    *[
        st.lists(
            st.tuples(small_nullable_ints, small_nullable_ints, small_nullable_ints),
            min_size=8,
        )
    ]
    * 2
)
def test_backfill_fills_only_nulls_from_single_source_row(
    spark, target_rows, source_rows
):
    def backfill_row(key, *values):
        candidates = [
            row[1:] for row in source_rows if key is not None and row[0] == key
        ]
        best_match = min(
            candidates, key=lambda x: [(v is None, v) for v in x], default=(None, None)
        )
        return key, *(
            fallback if value is None else value
            for value, fallback in zip(values, best_match)
        )

    schema = {"account_id": "int", "orig_ltv": "int", "orig_fico": "int"}
    constant_cols = {
        "source_code": "AFS",
        "date_key": 20171231,
        "period_suffix": "123117",
    }
    constant_cols |= {"formatted_id": "", "curr_fico": 700, "check_status": "Y"}
    target_df, source_df = (
        make_dataframe(spark, rows, **schema)
        .withColumns({name: lit(value) for name, value in constant_cols.items()})
        .withColumn("account_id", col("account_id").cast("string"))
        for rows in (target_rows, source_rows)
    )
    backfilled_df = update_from_reviews(target_df, source_df)
    actual_df = backfilled_df.select(*(col(name).cast("int") for name in schema))
    assert as_multiset(actual_df) == Counter(backfill_row(*row) for row in target_rows)
    assert as_multiset(
        update_from_reviews(backfilled_df, source_df.repartition(3))
    ) == as_multiset(backfilled_df)


@few_examples
@given(
    st.lists(st.tuples(st.text("aA ", max_size=2), small_nullable_ints), min_size=12)
)
def test_deduplicate_keeps_lexicographically_smallest_variant(spark, rows):
    min_row_by_key = {}
    for text, n in sorted(rows, key=lambda row: row[0]):
        min_row_by_key.setdefault((text.rstrip().upper(), n), (text, n))
    duplicated_df = make_dataframe(spark, rows * 2, text="string", n="int")
    assert as_multiset(
        deduplicate(duplicated_df, ["text"], TextMatch.FOLDED)
    ) == Counter(min_row_by_key.values())
    assert as_multiset(
        deduplicate(duplicated_df, ["text"], TextMatch.EXACT)
    ) == Counter(set(rows))


@few_examples
@given(st.lists(st.integers(-5, 5), max_size=60))
def test_running_totals_and_ranks_span_range_partitions(spark, several_ranges, values):
    df = make_dataframe(spark, list(enumerate(values)), place="int", value="int")
    totals_df = with_running_total(df, ["place"], "value", "total").select(
        "place", "total"
    )
    assert as_multiset(totals_df) == Counter(enumerate(accumulate(values)))
    ranks_df = sort_with_rank(df, col("value"), "rank").select("value", "rank")
    assert as_multiset(ranks_df) == Counter(
        (value, 1 + sum(v < value for v in values)) for value in values
    )


@few_examples
@given(
    st.lists(st.tuples(small_nullable_ints, st.none() | st.integers(0, 9)), min_size=10)
)
def test_quantiles_are_exact(spark, rows):
    stats_df = describe_by_histogram(
        make_dataframe(spark, rows, g="int", v="int"), ["g"], "v", [5, 50, 90]
    )
    for row in stats_df.collect():
        values = sorted(v for g, v in rows if g == row.g and v is not None) or [None]
        expected = [
            values[math.ceil(percent * len(values) / 100) - 1]
            for percent in (5, 50, 90)
        ]
        assert [row.p5, row.p50, row.p90] == expected


def test_single_edit_pairs_match_brute_force_on_short_strings(spark):
    alphabet = f"a {CLEF}"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    expected = set()
    for text, pos, char in product(texts, range(5), alphabet):
        prefix, suffix = text[:pos], text[pos:]
        edits = {"insert": prefix + char + suffix}
        if suffix:
            edits["delete"] = prefix + suffix[1:]
            edits["replace"] = prefix + char + suffix[1:]
            edits["swap"] = prefix + suffix[1:2] + suffix[0] + suffix[2:]
        expected |= {
            (text, edited, kind)
            for kind, edited in edits.items()
            if edited != text and len(edited) < 5
        }

    df = make_dataframe(spark, [(text,) for text in texts], text="string")
    assert as_multiset(find_single_edit_pairs(df, df)) == Counter(expected)


def test_finds_edit_at_end_of_long_string(spark):
    query_df, target_df = (
        make_dataframe(spark, [("ab" * 1000 + suffix,)], text="string")
        for suffix in ("xy", "yx")
    )
    assert [
        row.edit_kind for row in find_single_edit_pairs(query_df, target_df).collect()
    ] == ["swap"]


def test_connected_components_handle_chain_star_and_degenerate_edges(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(2400, n) for n in range(2000, 2800)]
    degenerate = [(5000, 5001), (5001, 5000), (6000, 6000), (7000, None)]
    components_df = connected_components(
        make_dataframe(spark, chain + star + degenerate, a="int", b="int"), "a", "b"
    )

    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(1501)), list(range(2000, 2800)), [5000, 5001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())
