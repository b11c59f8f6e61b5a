"""Tests for frequent pairs and itemsets, checked against brute-force subset counts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starloom.operators.baskets import (
    Baskets,
    frequent_pairs,
    frequent_sets,
    tile_pairs,
)
from tests.helpers import to_multiset

_rng = random.Random(11)
BASKET_ITEMS = [
    *(_rng.sample("abcdefghijkl", _rng.choice([1, 2, 2, 3, 5, 8])) for _ in range(30)),
    *[list("abcde")] * 4,
    list("abcdefghijkl"),
]


def compute_expected_itemsets(min_baskets, sizes):
    counts = Counter(
        subset
        for items in BASKET_ITEMS
        for size in sizes
        for subset in combinations(sorted(items), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.fixture
def lines(spark):
    rows = [
        (basket, item) for basket, items in enumerate(BASKET_ITEMS) for item in items
    ]
    return spark.createDataFrame(
        [*rows, *rows[:9], (None, "a"), (99, None)], "basket int, item string"
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 100), (1, 2), (3, 4), (6, 2)]
)
def test_pairs_are_counted_exactly(lines, min_baskets, tile_size):
    baskets = Baskets.of(lines, tile_size)
    expected = compute_expected_itemsets(min_baskets, [2])
    assert baskets.count == len(BASKET_ITEMS)
    assert to_multiset(frequent_pairs(baskets, min_baskets)) == to_multiset(
        (*pair, n) for pair, n in expected.items()
    )


def test_itemsets_of_every_size_are_counted_exactly(lines):
    actual = frequent_sets(Baskets.of(lines, tile_size=4), min_baskets=5).collect()
    expected = compute_expected_itemsets(5, range(2, 13))
    assert max(map(len, expected)) >= 5
    assert to_multiset(
        (tuple(itemset), count) for itemset, count in actual
    ) == to_multiset(expected.items())


def test_large_baskets_are_counted_without_generating_all_pairs(spark):
    # Generating every pair in these two baskets would produce ten billion rows.
    large_df = spark.range(200_000).selectExpr("id % 2 AS basket", "id div 2 AS item")
    small_df = spark.createDataFrame([(7, 10), (7, 20), (7, -1)], large_df.schema)
    assert frequent_pairs(
        Baskets.of(large_df.union(small_df)), min_baskets=3
    ).collect() == [(10, 20, 3)]


def test_three_large_baskets_are_counted_exactly(spark):
    large_df = spark.range(3).selectExpr(
        "id AS basket", "explode(sequence(id * 200, id * 200 + 499)) AS item"
    )
    pairs_df = frequent_pairs(Baskets.of(large_df, tile_size=16), min_baskets=3)
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, 3) for pair in combinations(range(400, 500), 2)
    )


def test_tile_pairs_of_one_basket_are_balanced_across_partitions(spark):
    items_df = spark.range(4000).selectExpr(
        "id div 4000 AS basket", "id AS item", "4000 AS size"
    )
    partition_sizes = dict(
        tile_pairs(items_df, 100).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == 40 * 41 // 2
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 2 * min(
        partition_sizes.values()
    )
