"""Tests for the join operators: correctness against nested loops and native Spark joins, and skew handling."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import (
    Lookup,
    null_aware_anti_join,
    left_anti_join,
    left_join_lookups,
    join_as_of,
)
from starloom.operators.reshape import column_changes
from starloom.operators.skew import MAX_GROUP_ROWS_SETTING, salted_join
from starloom.operators.versions import rank_versions
from tests.helpers import to_multiset

LEFT_ROWS = [
    *((1, n) for n in range(9)),
    *((None, n) for n in range(5)),
    (2, 0),
    (3, 0),
    *[(4, 0)] * 4,
]
RIGHT_ROWS = [(1, "a"), (1, "b"), (None, "c"), *[(2, "d")] * 3, (2, "e"), (5, "f")]

ROW_COUNT = 48_000


@pytest.fixture
def left(spark):
    return spark.createDataFrame(LEFT_ROWS, "key int, n int")


@pytest.fixture
def right(spark):
    return spark.createDataFrame(RIGHT_ROWS, "key int, label string")


@pytest.fixture
def no_help_from_spark(settings):
    with settings(
        {
            MAX_GROUP_ROWS_SETTING: "500",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        yield


def make_skewed_df(spark, hot_key="-1"):
    return spark.range(0, ROW_COUNT, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "0 AS n"
    )


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash(*df.columns)))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(left, right, cluster_like, how, match_nulls):
    join_condition = (
        left.key.eqNullSafe(right.key) if match_nulls else left.key == right.key
    )
    expected_df = left.join(right, join_condition, how).drop(right.key)
    assert to_multiset(
        salted_join(left, right, ["key"], how, match_nulls=match_nulls)
    ) == to_multiset(expected_df)


def test_lookup_join_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(
    left, right, both_ways
):
    expected = [
        (key, n, label)
        for key, n in LEFT_ROWS
        for label in [
            label
            for right_key, label in RIGHT_ROWS
            if right_key == key and key is not None
        ]
        or [None]
    ]
    assert to_multiset(
        left_join_lookups(left, Lookup(right, F.col("key"), F.col("key"), ["label"]))
    ) == to_multiset(expected)
    assert to_multiset(
        left_join_lookups(left, Lookup(right, F.col("key"), F.col("key"), []))
    ) == to_multiset(row[:2] for row in expected)


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_left_side_hot_key_is_distributed_across_partitions(
    spark, no_help_from_spark, hot_key
):
    lookup = Lookup.presence(
        spark.range(-1, ROW_COUNT), F.col("id"), F.col("key"), "known"
    )
    assert (
        get_max_partition_fraction(
            left_join_lookups(make_skewed_df(spark, hot_key), lookup)
        )
        < 0.12
    )


def test_lookup_side_hot_key_is_distributed_across_partitions(
    spark, no_help_from_spark
):
    lookup = Lookup(make_skewed_df(spark), F.col("key"), F.col("id"), ["n"])
    assert (
        get_max_partition_fraction(
            left_join_lookups(spark.range(-1, ROW_COUNT), lookup)
        )
        < 0.12
    )


def test_hot_key_is_ranked_across_multiple_partitions(spark, no_help_from_spark):
    ranked_df = rank_versions(make_skewed_df(spark), ["key"], ["n"], "place")
    assert get_max_partition_fraction(ranked_df) < 0.12
    assert to_multiset(ranked_df.filter("key = -1").select("place")) == to_multiset(
        zip(range(1, ROW_COUNT // 3 + 1))
    )


@pytest.mark.parametrize(
    ("parents", "not_in", "unmatched"),
    [
        ([1], {2}, {2, None}),
        ([1, None], set(), {2, None}),
        ([], {1, 2, None}, {1, 2, None}),
    ],
)
def test_null_aware_and_left_anti_joins_differ_on_nulls(
    spark, both_ways, parents, not_in, unmatched
):
    child_df = spark.createDataFrame([(1,), (2,), (None,)], "child int")
    parent_df = spark.createDataFrame([(key,) for key in parents], "key int")
    join_args = (child_df, F.col("child"), parent_df, F.col("key"))
    assert {row.child for row in null_aware_anti_join(*join_args).collect()} == not_in
    assert {row.child for row in left_anti_join(*join_args).collect()} == unmatched


@pytest.mark.parametrize("block_size", [3, 100])
def test_as_of_join_selects_latest_effective_version(spark, block_size):
    rng = random.Random(3)
    days = [None, *(date(2024, 1, 1) + timedelta(days=n) for n in range(25))]
    versions = [
        (rng.choice(["a", "a", "b", None]), rng.choice(days[:20]), n) for n in range(50)
    ]
    facts = [(key, day) for key in ("a", "b", "c", None) for day in days]

    def get_effective_version(key, day):
        candidates = [
            (start, n)
            for version_key, start, n in versions
            if key and day and start and version_key == key
        ]
        return max(
            (version for version in candidates if version[0] <= day),
            default=(None, None),
        )[1]

    joined_df = join_as_of(
        spark.createDataFrame(facts, "key string, day date"),
        spark.createDataFrame(versions, "key string, start date, n int"),
        key="key",
        day="day",
        start="start",
        preference=[F.desc("n")],
        block_size=block_size,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*fact, get_effective_version(*fact)) for fact in facts
    )


def test_changes_are_reported_per_column(spark):
    schema = "id int, a string, b int"
    before_df = spark.createDataFrame(
        [(1, "x", 1), (2, "y", None), (3, "z", None)], schema
    )
    after_df = spark.createDataFrame([(1, "x", 1), (2, "y", 5), (4, None, 6)], schema)
    assert to_multiset(
        column_changes(before_df, after_df, "id", ["a", "b"])
    ) == to_multiset(
        [
            (2, "b", "update", None, "5"),
            (3, "a", "delete", "z", None),
            (4, "b", "insert", None, "6"),
        ]
    )
