"""Market basket analysis: find products that are frequently ordered together."""

import math

from pyspark.sql import DataFrame

from starloom.functions.text import normalize_code
from starloom.operators.baskets import Baskets, frequent_pairs, frequent_sets
from starloom.operators.skew import find_hot_keys, materialize_if_needed, salted_join
from starloom.plans.layers import Layers
from starloom.reports import measures as m
from starloom.sources.scratch import materialize

MIN_PAIR_BASKETS = 3

# Minimum support for an itemset: one in BASKETS_PER_OCCURRENCE baskets, and at least MIN_SET_BASKETS.
BASKETS_PER_OCCURRENCE = 2000
MIN_SET_BASKETS = 5


def basket_pairs(layers: Layers, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with confidence and lift."""
    baskets = _build_order_baskets(layers)
    item_counts = materialize_if_needed(baskets.item_counts())
    pairs = materialize(frequent_pairs(baskets, min_baskets)).toDF(
        "product_a", "product_b", "baskets_both"
    )
    with_counts_a = salted_join(
        pairs, item_counts.toDF("product_a", "baskets_a"), ["product_a"]
    )
    counts_b = item_counts.toDF("product_b", "baskets_b")
    joined = salted_join(
        with_counts_a,
        counts_b,
        ["product_b"],
        find_hot=lambda: find_hot_keys(pairs, ["product_b"]),
    )
    return joined.selectExpr(
        "*",
        "baskets_both / baskets_a AS confidence",
        f"double(baskets_both) * {baskets.count} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_product_sets(layers: Layers) -> DataFrame:
    """Return all frequent itemsets of two or more products, with their support."""
    baskets = _build_order_baskets(layers)
    min_baskets = max(
        MIN_SET_BASKETS, math.ceil(baskets.count / BASKETS_PER_OCCURRENCE)
    )
    return frequent_sets(baskets, min_baskets).selectExpr(
        "members AS products",
        "size(members) AS set_size",
        "baskets",
        f"baskets / {baskets.count} AS support",
    )


def _build_order_baskets(layers: Layers) -> Baskets:
    lines = m.sales_lines(layers).select(
        normalize_code("order_number"), "product_number"
    )
    return Baskets.of(lines.toDF("basket", "item"))
