"""Rank orders by anomaly score.

Each order feature is binned on a log scale, and the model is the histogram of order counts per
bin (Goldstein and Dengel, "Histogram-based Outlier Score", KI 2012). The method is unsupervised
and can identify the feature that contributes most to an order's score.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.functions.text import normalize_code, normalize_key
from starloom.operators.joins import Lookup, left_join_lookups
from starloom.operators.ordering import number_rows
from starloom.operators.profiles import exact_median, value_counts
from starloom.operators.skew import materialize_if_needed, salted_join
from starloom.parallel import parallel_map
from starloom.plans.layers import Layers
from starloom.reports import measures as m
from starloom.sources.scratch import materialize

# Aggregates over an order's lines. Nulls get their own bin.
FEATURES = {
    "line_count": "count(*)",
    "order_value": "sum(sales_amount)",
    "largest_quantity": "max(quantity)",
    "smallest_quantity": "min(quantity)",
    "price_above_usual": "rint(max(price / usual_price))",
    "price_below_usual": "rint(max(try_divide(usual_price, price)))",
    "days_to_ship": "max(datediff(shipping_date, order_date))",
    "days_to_pay": "max(datediff(due_date, order_date))",
    "order_date_spread": "datediff(max(order_date), min(order_date))",
    "order_age_years": "floor(max(age_days) / 365)",
    "mixed_customers": "int(min(customer_id) != max(customer_id))",
    "unknown_customer": "int(bool_or(compatriots IS NULL))",
    "unknown_product": "CASE count(cost) WHEN count(*) THEN 0 WHEN 0 THEN -1 ELSE 1 END",
    "price_below_cost": "max(if(price > 0 AND price < cost, ceil(cost / price), 0))",
    "category_mix": "bit_count(coalesce(bit_or(category_bit), 1))",
    "rare_country": "min(compatriots)",
    "customer_age": "floor(min(datediff(order_date, birthdate)) / 3652)",
    "no_order_number": "int(bool_and(order_number IS NULL))",
}

# Features that indicate a financial loss are weighted 1.5x.
_FEATURE_WEIGHTS = {"price_below_cost": 1.5, "unknown_product": 1.5}

# Bin indices cover the signed 64-bit range in ascending order; the last bin is reserved for nulls.
_ZERO_BIN = 64
_NULL_BIN = 2 * _ZERO_BIN + 1


def rank_anomalous_orders(layers: Layers) -> DataFrame:
    """Return every order with its ``anomaly_score``, top contributing feature and rank.

    A feature's score is the weighted log ratio of its largest bin count to the count of the order's bin. The
    anomaly score is the L2 norm of the feature scores, so a typical order scores 0 and one extreme feature
    outweighs many mild ones. One missing value can make several features null, so only the highest-scoring
    null feature contributes.

    Lines without an order number are grouped into one order per customer and day.
    """
    orders = materialize(_bin_order_features(layers))
    feature_scores = _fit_bin_scores(orders)
    non_null_terms = (
        F.when(F.col(name) != _NULL_BIN, score**2).otherwise(0)
        for name, score in feature_scores.items()
    )
    null_terms = (
        F.when(F.col(name) == _NULL_BIN, score**2).otherwise(0)
        for name, score in feature_scores.items()
    )
    reason_clauses = " ".join(
        f"WHEN {feature} THEN '{feature}'" for feature in FEATURES
    )
    scored = (
        orders.withColumns(
            feature_scores
            | {"anomaly_score": F.sqrt(sum(non_null_terms, F.greatest(*null_terms)))}
        )
        .withColumn("most", F.greatest(*FEATURES))
        .selectExpr(
            *(column for column in orders.columns if column not in FEATURES),
            "anomaly_score",
            f"CASE most WHEN 0 THEN NULL {reason_clauses} END AS main_reason",
        )
    )
    return number_rows(
        scored,
        [F.desc("anomaly_score"), "order_number", "customer_id", "order_date"],
        "rank_no",
    )


def _bin_order_features(layers: Layers) -> DataFrame:
    lines = m.sales_lines(layers)
    product_number = F.col("product_number")
    customer_id = F.col("customer_id")
    products, customers = parallel_map(
        layers.spark,
        lambda build: materialize(build(layers)),
        [_build_product_lookup, _build_customer_lookup],
    )
    lookups = (
        Lookup(
            products,
            product_number,
            product_number,
            ["usual_price", "cost", "category_bit"],
            is_unique=True,
        ),
        Lookup(
            customers,
            customer_id,
            customer_id,
            ["compatriots", "birthdate"],
            is_unique=True,
        ),
    )
    fallback_key = F.when(
        F.isnull("order_number"), F.struct("customer_id", "order_date")
    ).alias("unnumbered")
    return (
        left_join_lookups(lines, *lookups)
        .withColumn("age_days", F.datediff(day_literal(layers.today), "order_date"))
        .groupBy(normalize_code("order_number").alias("order_number"), fallback_key)
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            m.lines(),
            m.total_revenue(),
            *(
                _bin_index(feature_sql).alias(feature)
                for feature, feature_sql in FEATURES.items()
            ),
        )
        .drop("unnumbered")
    )


def _build_product_lookup(layers: Layers) -> DataFrame:
    """Return the median price per product number, plus the cost and a category bit for current products."""
    median_prices = exact_median(
        m.sales_lines(layers).filter("price > 0"),
        ["product_number"],
        "price",
        "usual_price",
    )
    attributes = layers.product_attributes.groupBy(
        normalize_key("product_number").alias("product_number")
    ).agg(
        F.min("cost").alias("cost"),
        F.expr("shiftleft(1L, hash(min(category))) AS category_bit"),
    )
    return median_prices.join(attributes, "product_number", "full")


def _build_customer_lookup(layers: Layers) -> DataFrame:
    """Return each customer's birth date and the customer count of their country (``compatriots``)."""
    customers = materialize_if_needed(
        layers.customer_attributes.groupBy("customer_id").agg(
            F.min("country").alias("country"), F.max("birthdate").alias("birthdate")
        )
    )
    country_counts = customers.groupBy("country").agg(F.count("*").alias("compatriots"))
    return salted_join(
        customers, materialize_if_needed(country_counts), ["country"], match_nulls=True
    )


def _bin_index(feature_sql: str) -> Column:
    magnitude_sql = f"int(sign({feature_sql}) * floor(log2(1D + abs({feature_sql}))))"
    return F.expr(f"coalesce({_ZERO_BIN} + {magnitude_sql}, {_NULL_BIN})")


def _fit_bin_scores(orders: DataFrame) -> dict[str, Column]:
    """Return an expression per feature that maps its bin index to a score. Collects one count per bin."""
    histograms = {feature: [1] * (_NULL_BIN + 1) for feature in FEATURES}
    for feature, bin_index, count in value_counts(orders, list(FEATURES)).collect():
        histograms[feature][bin_index] = count

    def build_score_expr(feature: str, counts: list[int]) -> Column:
        scores_sql = ", ".join(
            f"{_FEATURE_WEIGHTS.get(feature, 1) * math.log(max(counts) / n)}D"
            for n in counts
        )
        return F.expr(f"array({scores_sql})[{feature}]")

    return {
        feature: build_score_expr(feature, counts)
        for feature, counts in histograms.items()
    }
