"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql.functions import asc, col, count_distinct, desc, spark_partition_id

from creditclose.operators.joins import Join, salted_join, salt_hash
from creditclose.operators.ranking import sort_with_rank
from creditclose.sources.staging import materialize
from tests.comparing import as_multiset, explain_plan

pytestmark = pytest.mark.usefixtures("no_broadcasts")

ROWS = 60_000


@pytest.fixture(autouse=True)
def many_tasks(set_conf):
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf("spark.sql.adaptive.enabled", False)


def make_keyed_dataframe(spark, size: int, key: str, **values: str):
    columns = [f"{expression} AS {name}" for name, expression in values.items()]
    return spark.range(0, size, 1, 24).selectExpr(
        f"CAST({key} AS STRING) AS k", *columns
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_same_rows(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    assert (
        actual_df.exceptAll(expected_df).union(expected_df.exceptAll(actual_df)).count()
        == 0
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_matches_plain_join_with_hot_and_null_keys_on_both_sides(spark, how):
    left_df = make_keyed_dataframe(
        spark,
        ROWS,
        "CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN NULL ELSE id END",
        a="id % 7",
    )
    # The right side's hot-key rows are identical, so that some of their salt buckets stay empty.
    right_df = make_keyed_dataframe(
        spark,
        ROWS // 2,
        "CASE id % 3 WHEN 1 THEN 6 WHEN 2 THEN NULL ELSE id END",
        b="1",
    )
    assert_same_rows(
        salted_join(left_df, Join(right_df, ["k"], how)),
        left_df.join(right_df, "k", how),
    )


def test_handles_same_hot_key_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr("creditclose.operators.joins.SAMPLE_FRACTION", 1.0)
    left_df, right_df = (
        make_keyed_dataframe(spark, 600, "IF(id % 3 = 0, 0, id)", **{name: "id"})
        for name in "ab"
    )
    joined_df = salted_join(left_df, Join(right_df, ["k"]))
    assert_same_rows(joined_df, left_df.join(right_df, "k", "left"))
    assert max_partition_fraction(joined_df) < 0.1


@pytest.mark.parametrize(
    ("key", "value"),
    [
        ("IF(id % 3 = 0, 0, id)", "id"),
        ("IF(id % 3 = 0, NULL, id)", "id"),
        ("id % 3 * id", "1"),
    ],
    ids=["one key", "null keys", "identical rows"],
)
def test_balances_left_side_skew(spark, key, value):
    left_df = make_keyed_dataframe(spark, ROWS, key, a=value)
    right_df = make_keyed_dataframe(spark, ROWS, "id", b="id")
    assert max_partition_fraction(left_df.join(right_df, "k", "left")) > 0.33
    assert max_partition_fraction(salted_join(left_df, Join(right_df, ["k"]))) < 0.12


def test_balances_duplicate_rows_from_single_file(spark):
    duplicates_df = materialize(
        make_keyed_dataframe(spark, ROWS, "id % 3 * id", a="1").coalesce(1)
    )
    unique_df = make_keyed_dataframe(spark, ROWS, "id", b="id")
    assert (
        max_partition_fraction(salted_join(duplicates_df, Join(unique_df, ["k"]))) < 0.1
    )
    assert (
        max_partition_fraction(salted_join(unique_df, Join(duplicates_df, ["k"]))) < 0.1
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_sort_distributes_duplicate_rows_across_partitions(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    duplicates_df = materialize(
        make_keyed_dataframe(spark, ROWS, "id % 3 * id", a="1").coalesce(1)
    )
    assert max_partition_fraction(sort_with_rank(duplicates_df, col("k"), "rank")) < 0.1


def test_balances_right_side_skew(spark):
    left_df = make_keyed_dataframe(spark, ROWS, "id", a="id")
    right_df = make_keyed_dataframe(spark, ROWS, "id % 3 * id", b="id")
    assert max_partition_fraction(salted_join(left_df, Join(right_df, ["k"]))) < 0.1


def test_salts_each_of_hundreds_of_hot_keys(spark, set_conf, monkeypatch):
    set_conf("spark.sql.shuffle.partitions", 64)
    monkeypatch.setattr("creditclose.operators.joins.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("creditclose.operators.joins.SLICES_PER_TASK", 32)
    left_df = make_keyed_dataframe(spark, ROWS, "id % 300", a="id")
    right_df = make_keyed_dataframe(spark, 300, "id", b="id")
    joined_df = salted_join(left_df, Join(right_df, ["k"])).withColumn(
        "task", spark_partition_id()
    )
    partitions_per_key = [
        count
        for _, count in joined_df.groupBy("k").agg(count_distinct("task")).collect()
    ]
    assert len(partitions_per_key) == 300 and min(partitions_per_key) > 3


@pytest.mark.parametrize("later_key", ["k", "j"])
def test_fanout_from_first_join_is_balanced_in_next_join(spark, later_key):
    left_df = make_keyed_dataframe(spark, ROWS, "id", j="CAST(id + 7 AS STRING)")
    first_df = make_keyed_dataframe(spark, ROWS, "id % 3 * id", b="id")
    second_df = make_keyed_dataframe(spark, ROWS, "id", c="id").withColumnRenamed(
        "k", later_key
    )
    joined_df = salted_join(
        left_df, Join(first_df, ["k"]), Join(second_df, [later_key])
    )
    unsalted_df = left_df.join(first_df, "k", "left").join(second_df, later_key, "left")
    assert_same_rows(joined_df, unsalted_df.select(*joined_df.columns))
    assert max_partition_fraction(joined_df) < 0.1 < max_partition_fraction(unsalted_df)


def test_joins_on_same_key_share_a_shuffle(spark):
    left_df = make_keyed_dataframe(spark, ROWS, "id % 3 * id", a="id")
    joins = [
        Join(make_keyed_dataframe(spark, ROWS, "id", **{name: f"'{name}'"}), ["k"])
        for name in "bc"
    ]
    assert (
        explain_plan(salted_join(left_df, *joins)).count("Exchange hashpartitioning")
        == 3
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same type"):
        salted_join(
            make_keyed_dataframe(spark, 1, "id"), Join(spark.range(1).toDF("k"), ["k"])
        )


def test_small_left_side_prefilters_right_side_with_broadcast_semi_join(
    spark, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10k")
    left_df = make_keyed_dataframe(spark, 9, "NULLIF(id, 5)", a="id")
    right_df = materialize(make_keyed_dataframe(spark, ROWS, "id % 3 * id", b="id"))
    joined_df = salted_join(left_df, Join(right_df, ["k"]))
    assert re.search("BroadcastHashJoin.*LeftSemi", explain_plan(joined_df))
    assert_same_rows(joined_df, left_df.join(right_df, "k", "left"))


def test_salt_is_deterministic_when_task_retry_reorders_rows(spark):
    shuffled_df = make_keyed_dataframe(spark, 1000, "0", a="id").repartition("a")
    first_df, retry_df = (
        shuffled_df.sortWithinPartitions(order) for order in (asc("a"), desc("a"))
    )
    assert as_multiset(first_df.select("a", salt_hash(first_df))) == as_multiset(
        retry_df.select("a", salt_hash(retry_df))
    )
