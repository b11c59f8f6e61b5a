"""Sketch-based approximations of metrics whose exact values would require shuffling or sorting all sales."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal
from starloom.functions.measures import total
from starloom.functions.text import normalize_code
from starloom.operators.profiles import distinct_estimate, distinct_sketch, merge_group
from starloom.plans.layers import Layers
from starloom.reports import measures as m

ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def monthly_buyer_sketches(layers: Layers) -> DataFrame:
    """Return the count of lines with a customer id and an HLL sketch of those ids per order month."""
    return (
        m.sales_lines(layers)
        .select("customer_id", m.order_month(), merge_group().alias("merge_group"))
        .dropna()
        .groupBy("order_month", "merge_group")
        .agg(m.lines(), distinct_sketch("customer_id").alias("buyers"))
        .groupBy("order_month")
        .agg(F.sum("lines").alias("lines"), F.hll_union_agg("buyers").alias("buyers"))
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall, using only the monthly sketches."""
    periods = sketches.selectExpr(
        "*",
        """stack(3, 'month', order_month, 'year', trunc(order_month, 'year'), 'all', NULL)
           AS (grain, period_start)""",
    )
    return periods.groupBy("grain", "period_start").agg(*_sketch_aggregates())


def buyers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct buyers over an inclusive range of months, each given by its first day."""
    in_range = F.col("order_month").between(
        day_literal(first_month), day_literal(last_month)
    )
    return sketches.filter(in_range).agg(*_sketch_aggregates())


def order_value_quantiles(layers: Layers) -> DataFrame:
    """Estimate order value percentiles per year, assigning each order to the year of its earliest line."""
    order_values = (
        m.sales_lines(layers)
        .groupBy(normalize_code("order_number").alias("order_number"))
        .agg(F.min("order_date").alias("order_date"), m.total_revenue())
        .dropna()
    )
    probabilities = [percentile / 100 for percentile in ORDER_VALUE_PERCENTILES]
    return (
        order_values.groupBy(m.order_year())
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("revenue", probabilities, _PERCENTILE_ACCURACY).alias(
                "order_value"
            ),
        )
        .withColumn("pct", F.lit(list(ORDER_VALUE_PERCENTILES)))
        .selectExpr("order_year", "orders", "inline(arrays_zip(pct, order_value))")
        .select("order_year", "pct", "orders", "order_value")
    )


def _sketch_aggregates():
    return total("lines").alias("lines"), distinct_estimate("buyers").alias(
        "buyers_estimate"
    )
