"""Exact item co-occurrence counts for baskets of any size.

A very large basket, such as one from a placeholder order number, is counted in full without being
collected into a single task or exploded into all of its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.ordering import top_n_per_group
from starloom.operators.reshape import union_all
from starloom.operators.skew import (
    materialize_if_needed,
    salted_join,
    repartition_for_fanout,
)
from starloom.sources.scratch import materialize, materialize_with_count

# Maximum basket size that is paired directly. Larger baskets are split into tiles of about this size.
TILE_SIZE = 256

# Cap on deferred baskets per item. Counts stay exact, and the top-N selection stays cheap for hot items.
_MAX_DEFERRED_ITEMS = 500


@dataclass(frozen=True)
class Baskets:
    """Materialized basket contents, with the size statistics needed for counting."""

    items: DataFrame  # distinct (basket, item) rows
    large: DataFrame  # (basket, size) for baskets with more than tile_size items
    count: int
    tile_size: int

    @classmethod
    def of(cls, df: DataFrame, tile_size: int = TILE_SIZE) -> Baskets:
        """Build baskets from (``basket``, ``item``) rows, dropping duplicates and rows with nulls."""
        items_df = materialize(df.select("basket", "item").dropna().distinct())
        observation = Observation()
        sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
        large_df = materialize(
            sizes_df.observe(observation, F.count("*").alias("baskets")).filter(
                f"size > {tile_size}"
            )
        )
        return cls(items_df, large_df, observation.get["baskets"], tile_size)

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.items.groupBy("item").agg(F.count("*").alias("baskets"))


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return pairs (``item_a`` < ``item_b``) whose support count, ``baskets``, is at least ``min_baskets``.

    Large baskets use a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006): two items that share
    ``min_baskets`` baskets still co-occur after each item's ``min_baskets - 1`` largest baskets are
    deferred. Candidate pairs are generated from the remaining rows, and only those candidates are
    looked up in the deferred baskets.
    """
    if baskets.large.isEmpty():
        return _count_pairs(_pairs_in_small_baskets(baskets.items)).filter(
            F.col("baskets") >= min_baskets
        )

    small_baskets_df = salted_join(
        baskets.items, baskets.large, ["basket"], "left_anti"
    )
    large_baskets_df = materialize(
        salted_join(baskets.items, baskets.large, ["basket"])
    )
    max_deferred = min(min_baskets - 1, _MAX_DEFERRED_ITEMS)
    deferred_df = top_n_per_group(
        large_baskets_df, ["item"], [F.desc("size"), "basket"], max_deferred, "_place"
    )
    deferred_df = materialize(deferred_df.select("basket", "item"))
    pairs_df = _pairs_in_small_baskets(small_baskets_df).unionByName(
        _pairs_by_tiles(
            large_baskets_df.join(deferred_df, ["basket", "item"], "left_anti"),
            baskets.tile_size,
        )
    )
    candidates_df = materialize(
        _count_pairs(pairs_df).filter(F.col("baskets") >= min_baskets - max_deferred)
    )
    deferred_pairs_df = union_all(
        salted_join(
            candidates_df,
            deferred_df.withColumnRenamed("item", deferred_col),
            [deferred_col],
        )
        .join(
            large_baskets_df.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        .select("item_a", "item_b", "basket")
        for deferred_col, other_col in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    return (
        candidates_df.unionByName(_count_pairs(deferred_pairs_df.distinct()))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def frequent_sets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return itemsets of two or more items, as sorted ``members``, found in at least ``min_baskets`` baskets.

    Uses Apriori (Agrawal and Srikant, VLDB 1994): itemsets grow by one item per level, and baskets are
    only searched for candidates, never expanded into all subsets. If ``min_baskets`` is a fixed fraction
    of all baskets, the number of frequent items, and so each array's length, does not grow with the
    basket count.
    """
    frequent_items_df = materialize(
        baskets.item_counts().filter(F.col("baskets") >= min_baskets)
    )
    pruned_baskets = replace(
        baskets,
        items=salted_join(baskets.items, frequent_items_df, ["item"], "left_semi"),
    )
    pairs_df = materialize(frequent_pairs(pruned_baskets, min_baskets))
    levels = [pairs_df.selectExpr("array(item_a, item_b) AS members", "baskets")]
    occurrences_df = None
    while True:
        candidates_df, candidate_count = materialize_with_count(
            _next_candidates(levels[-1], pairs_df)
        )
        if candidate_count == 0:
            return union_all(levels)
        if occurrences_df is None:
            occurrences_df = _extend(
                _single_item_occurrences(baskets.items, candidates_df),
                candidates_df,
                length=1,
            )
        occurrences_df = materialize(
            _extend(occurrences_df, candidates_df, length=len(levels) + 1)
        )
        support_df = occurrences_df.groupBy("members").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(
            materialize_if_needed(support_df.filter(F.col("baskets") >= min_baskets))
        )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _pairs_in_small_baskets(items_df: DataFrame) -> DataFrame:
    """Generate pairs by self-join. Each item joins fewer than ``tile_size`` others, so cost is linear in the input."""
    left_df = items_df.selectExpr("basket", "item AS item_a")
    right_df = items_df.selectExpr("basket", "item AS item_b").hint("merge")
    return (
        left_df.join(right_df, "basket")
        .filter("item_a < item_b")
        .select("item_a", "item_b")
    )


def tile_pairs(items_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each basket into tiles and return each unordered pair of its tiles once, including self-pairs.

    Each tile generates its own join keys, so no task has to hold all tiles of a basket.
    """
    n_tiles = F.ceil(F.col("size") / tile_size)
    tiles_df = (
        repartition_for_fanout(
            items_df.withColumn("own", F.pmod(F.xxhash64("item"), n_tiles)),
            "basket",
            "own",
        )
        .groupBy("basket", "own", n_tiles.alias("n_tiles"))
        .agg(F.collect_list("item").alias("tile"))
    )
    left_df = tiles_df.selectExpr(
        "basket",
        "own AS tile_no",
        "explode(sequence(own, n_tiles - 1)) AS other_no",
        "tile",
    )
    right_df = tiles_df.selectExpr(
        "basket",
        "explode(sequence(0L, own)) AS tile_no",
        "own AS other_no",
        "tile AS other",
    )
    join_keys = ["basket", "tile_no", "other_no"]
    return repartition_for_fanout(left_df, *join_keys).join(
        repartition_for_fanout(right_df, *join_keys).hint("merge"), join_keys
    )


def _pairs_by_tiles(items_df: DataFrame, tile_size: int) -> DataFrame:
    return (
        tile_pairs(items_df, tile_size)
        .selectExpr("explode(tile) AS one", "other", "tile_no < other_no AS apart")
        .selectExpr("one", "explode(other) AS two", "apart")
        .filter("apart OR one < two")
        .selectExpr("least(one, two) AS item_a", "greatest(one, two) AS item_b")
    )


def _next_candidates(itemsets_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Generate itemsets one item longer whose prefix, suffix and (first, last) pair are all frequent."""
    prefixes_df = itemsets_df.selectExpr(
        "members[0] AS item_a", "slice(members, 2, size(members) - 1) AS middle"
    )
    suffixes_df = itemsets_df.selectExpr(
        "slice(members, 1, size(members) - 1) AS middle",
        "element_at(members, -1) AS item_b",
    )
    return (
        prefixes_df.join(suffixes_df, "middle")
        .join(pairs_df, ["item_a", "item_b"], "left_semi")
        .selectExpr("concat(array(item_a), middle, array(item_b)) AS members")
    )


def _single_item_occurrences(
    items_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each occurrence of a candidate item in a basket, with the items that sort after it in ``rest``.

    Baskets with the same candidate items are deduplicated and weighted by ``baskets``.
    """
    candidate_items_df = candidates_df.selectExpr("explode(members) AS item").distinct()
    contents_df = (
        salted_join(items_df, candidate_items_df, ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("content"))
        .filter("size(content) > 2")
        .groupBy("content")
        .agg(F.count("*").alias("baskets"))
    )
    return (
        materialize_if_needed(contents_df)
        .selectExpr("*", "posexplode(content) AS (place, item)")
        .selectExpr(
            "array(item) AS members",
            "slice(content, place + 2, size(content)) AS rest",
            "baskets",
        )
    )


def _extend(
    occurrences_df: DataFrame, candidates_df: DataFrame, length: int
) -> DataFrame:
    """Extend occurrences of itemsets of size ``length`` by one item, where the result is a prefix of a candidate."""
    extensions_df = candidates_df.groupBy(
        F.slice("members", 1, length).alias("members")
    ).agg(F.collect_set(F.get("members", length)).alias("next_items"))
    return (
        salted_join(occurrences_df, extensions_df, ["members"])
        .selectExpr("*", "explode(array_intersect(next_items, rest)) AS item")
        .selectExpr(
            "array_append(members, item) AS members",
            "slice(rest, array_position(rest, item) + 1, size(rest)) AS rest",
            "baskets",
        )
    )
