"""Sales trend reports. Unmatched and undated lines form null groups so totals reconcile with the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.plans.layers import Layers
from starloom.reports import measures as m

# Exactly 52 weeks, so the comparison date falls on the same weekday.
_YEAR_AGO_DAYS = 364


def revenue_by_category_country_year(layers: Layers) -> DataFrame:
    """Return line count, orders, units and revenue per product category, customer country and order year."""
    return (
        layers.sales_with("category", "country")
        .groupBy("category", "country", m.order_year())
        .agg(m.lines(), m.order_count(), m.total_units(), m.total_revenue())
    )


def report_sales_monthly(layers: Layers) -> DataFrame:
    """Return orders, buyers, units and revenue per order month."""
    return (
        layers.sales_with("customer_key")
        .groupBy(m.order_month())
        .agg(m.order_count(), m.buyer_count(), m.total_units(), m.total_revenue())
    )


def daily_sales_trend(layers: Layers) -> DataFrame:
    """Return daily revenue with rolling 7-day and 28-day totals, year-to-date total and prior-year revenue."""
    daily_sales = (
        m.sales_lines(layers)
        .groupBy("order_date")
        .agg(m.lines(), m.total_revenue())
        .dropna()
    )
    # The window is partitioned by year, so copy each day into the next year's partition for lookbacks.
    replicated_df = daily_sales.selectExpr(
        "*", "explode(array(year(order_date), year(order_date) + 1)) AS window_year"
    ).selectExpr(
        "*", "unix_date(order_date) AS day_no", "year(order_date) = window_year AS own"
    )
    year_window = Window.partitionBy("window_year").orderBy("day_no")
    year_ago_window = year_window.rangeBetween(-_YEAR_AGO_DAYS, -_YEAR_AGO_DAYS)
    trend_columns = {
        "revenue_7d": F.sum("revenue").over(year_window.rangeBetween(-6, 0)),
        "revenue_28d": F.sum("revenue").over(year_window.rangeBetween(-27, 0)),
        "revenue_ytd": F.sum(F.expr("if(own, revenue, 0)")).over(year_window),
        "revenue_year_ago": F.sum("revenue").over(year_ago_window),
    }
    return (
        replicated_df.withColumns(trend_columns)
        .filter("own")
        .select(*daily_sales.columns, *trend_columns)
    )


def revenue_bridge(layers: Layers) -> DataFrame:
    """Decompose each month's year-over-year revenue change into five additive effects.

    For a product sold in both months, the volume effect is the change in units at the prior-year price and the
    remainder is the price effect. A product sold in only one of the months counts as gained or lost. Lines
    without a product go to the other effect.
    """
    monthly = (
        m.sales_lines(layers)
        .groupBy(m.order_month(), "product_number")
        .agg(m.total_units(), m.total_revenue())
    )
    stacked_df = monthly.dropna(subset=["order_month"]).selectExpr(
        "product_number",
        """stack(2, order_month, true, units, revenue, 0L, 0L,
                    add_months(order_month, 12), false, 0L, 0L, units, revenue)
           AS (month, is_own, own_units, own_revenue, old_units, old_revenue)""",
    )
    sum_exprs = (
        F.sum(column).alias(column)
        for column in ("own_units", "own_revenue", "old_units", "old_revenue")
    )
    product_totals = stacked_df.groupBy("month", "product_number").agg(
        F.expr("bool_or(is_own) AS has_own"),
        F.expr("bool_or(NOT is_own) AS has_old"),
        *sum_exprs,
    )
    effect_type_sql = """CASE WHEN product_number IS NULL THEN 'other' WHEN own_units > 0 AND old_units > 0 THEN 'price'
              WHEN own_units > 0 THEN 'gained' WHEN old_units > 0 THEN 'lost' ELSE 'other' END"""
    volume_effect_sql = "if(kind = 'price', CAST(own_units - old_units AS decimal(19)) * old_revenue div old_units, 0)"
    effect_exprs = (
        F.expr(
            f"sum(if(kind = '{name}', own_revenue - old_revenue - volume, 0)) AS {name}_effect"
        )
        for name in ("price", "gained", "lost", "other")
    )
    return (
        product_totals.withColumn("kind", F.expr(effect_type_sql))
        .withColumn("volume", F.expr(volume_effect_sql))
        .groupBy(F.col("month").alias("order_month"))
        .agg(
            F.expr("sum(own_revenue) AS revenue"),
            F.expr("sum(old_revenue) AS previous_revenue"),
            F.expr("sum(volume) AS volume_effect"),
            *effect_exprs,
            F.expr("bool_or(has_own) AND bool_or(has_old) AS is_comparable"),
        )
        .filter("is_comparable")
        .drop("is_comparable")
    )


def shipping_lead_times(layers: Layers) -> DataFrame:
    """Summarize the days from order to shipment per country and year.

    Exact percentiles are computed from a lead time histogram, whose size is bounded by the date range.
    """
    # Drop lines without a lead time after aggregating; filtering first would parse the dates twice.
    histogram = (
        layers.sales_with("country")
        .groupBy(
            "country",
            m.order_year(),
            F.datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            F.expr("count_if(shipping_date >= order_date) AS n"),
            F.expr("count_if(shipping_date > due_date) AS overdue"),
        )
        .filter("n > 0")
    )
    window = Window.partitionBy("country", "order_year")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("days")),
            "size": F.sum("n").over(window),
        }
    )
    return cumulative_histogram.groupBy("country", "order_year").agg(
        F.expr("sum(n) AS lines"),
        F.expr("sum(n * days) / sum(n) AS mean_days"),
        F.expr("min(days) FILTER (WHERE reached * 2 >= size) AS median_days"),
        F.expr("min(days) FILTER (WHERE reached * 10 >= size * 9) AS p90_days"),
        F.expr("max(days) AS max_days"),
        F.expr("sum(overdue) AS shipped_after_due"),
    )
