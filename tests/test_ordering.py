"""Test row numbering, running totals and quantiles against results sorted in plain Python."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from starloom.operators import ordering
from starloom.operators.profiles import exact_median, quantile_cuts
from tests.helpers import to_multiset

_rng = random.Random(5)
ROWS = [
    *(
        (_rng.choice(["hot", "hot", None]), _rng.choice([None, -3, 1, 1, 2, 8]))
        for _ in range(60)
    ),
    *(("a", 4), ("b", None), ("c", 7), ("c", 2)),
]
SORTED_ROWS = sorted(
    ROWS, key=lambda row: [(value is not None, value) for value in row]
)
VALUES_BY_KEY = {
    key: [value for _, value in rows]
    for key, rows in groupby(SORTED_ROWS, key=lambda row: row[0])
}


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, value int")


def test_global_row_numbers_are_consecutive(rows, both_ways):
    numbered_df = ordering.number_rows(rows, ["key", "value"], "n", start=2**40)
    assert to_multiset(numbered_df) == to_multiset(
        (n, *row) for n, row in enumerate(SORTED_ROWS, start=2**40)
    )


def test_global_running_total_matches_cumulative_sum(rows, both_ways):
    totals = accumulate(value or 0 for _, value in SORTED_ROWS)
    expected = [
        (*row, n, total)
        for n, (row, total) in enumerate(zip(SORTED_ROWS, totals), start=1)
    ]
    assert to_multiset(
        ordering.add_global_running_total(rows, ["key", "value"], "value", "n", "total")
    ) == to_multiset(expected)


def test_running_total_resets_for_each_group(rows, both_ways):
    expected = [
        (key, value, total)
        for key, values in VALUES_BY_KEY.items()
        for value, total in zip(values, accumulate(value or 0 for value in values))
    ]
    assert to_multiset(
        ordering.running_total(rows, ["key"], ["value"], "value", "total")
    ) == to_multiset(expected)


def test_lead_value_does_not_cross_group_boundaries(rows, both_ways):
    expected = [
        (key, *pair)
        for key, values in VALUES_BY_KEY.items()
        for pair in zip(values, [*values[1:], None])
    ]
    assert to_multiset(
        ordering.add_lead_value(rows, ["key"], ["value"], "value", "next")
    ) == to_multiset(expected)


def test_exact_median_returns_lower_middle_value(rows, both_ways):
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in VALUES_BY_KEY.items()
    }
    expected = {
        key: values[(len(values) - 1) // 2]
        for key, values in non_null_values.items()
        if values
    }
    assert dict(exact_median(rows, ["key"], "value", "median").collect()) == expected


def test_quantile_cuts_are_exact(spark):
    df = spark.range(1, 11).selectExpr("id", "7L AS same", "bigint(NULL) AS none")
    cuts = quantile_cuts(df, df.columns, parts=4)
    assert cuts == {"id": [3, 5, 8], "same": [7, 7, 7], "none": []}


def test_sort_distributes_identical_rows_across_partitions(spark, cluster_like):
    duplicates_df = spark.range(0, 9000, numPartitions=9).select(
        F.lit("same").alias("text")
    )
    numbered_df = ordering.sort_and_number(duplicates_df, ["text"], "n")
    partition_sizes = numbered_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 4000
    assert [row.n for row in numbered_df.collect()] == list(range(1, 9001))
