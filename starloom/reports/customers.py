"""Customer behaviour reports.

To limit skew, sales are pre-aggregated per customer, day or month before any join or window. A shared
account with a large share of all lines then contributes no more rows than a customer who buys every day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import age_in_years, day_literal
from starloom.functions.measures import total
from starloom.operators.profiles import quantile_cuts
from starloom.plans.layers import Layers
from starloom.reports import measures as m
from starloom.sources.scratch import materialize

RFM_SCORE_LEVELS = 5
AGE_BAND_YEARS = 10


def report_customers(layers: Layers) -> DataFrame:
    """Return orders, units, revenue and the first and last order date per customer key."""
    totals = (
        layers.sales_with("customer_key")
        .groupBy("customer_key")
        .agg(
            m.order_count(),
            m.total_units(),
            m.total_revenue(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    customers = layers.dim_customers.select(
        "customer_key", "customer_id", "first_name", "last_name", "country"
    )
    return customers.join(totals, "customer_key", "right")


def sales_by_demographics(layers: Layers) -> DataFrame:
    """Return customer count, buyer count and revenue per age band, gender and marital status."""
    customer_revenue = (
        layers.sales_with("customer_key").groupBy("customer_key").agg(m.total_revenue())
    )
    age = age_in_years("birthdate", layers.today)
    return (
        layers.dim_customers.join(customer_revenue, "customer_key", "left")
        .groupBy(
            (age - age % AGE_BAND_YEARS).alias("age_band"), "gender", "marital_status"
        )
        .agg(
            F.count("*").alias("customers"),
            F.count("revenue").alias("buyers"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_buyer", F.try_divide("revenue", "buyers"))
    )


def customer_value(layers: Layers) -> DataFrame:
    """Return recency in days, order count and revenue per known customer, from orders before the load date."""
    today = day_literal(layers.today)
    totals = (
        m.sales_lines(layers)
        .filter(F.col("order_date") < today)
        .groupBy("customer_id")
        .agg(
            F.datediff(today, F.max("order_date")).alias("recency_days"),
            m.order_count(),
            m.total_revenue(),
        )
    )
    return _filter_known_customers(totals, layers)


def customer_rfm(layers: Layers) -> DataFrame:
    """Add RFM scores to ``customer_value``, based on the share of customers ranked strictly lower; 5 is best."""
    customers = materialize(customer_value(layers))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("revenue"),
    }
    cutoffs = quantile_cuts(
        customers.withColumns(metrics), list(metrics), RFM_SCORE_LEVELS
    )
    return customers.withColumns(
        {
            name: _quantile_score(metric, cutoffs[name])
            for name, metric in metrics.items()
        }
    )


def cohort_retention(layers: Layers) -> DataFrame:
    """Return monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    monthly_sales = (
        m.sales_lines(layers)
        .groupBy("customer_id", m.order_month())
        .agg(m.total_revenue())
        .dropna()
    )
    cohort_sales = _filter_known_customers(monthly_sales, layers).withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        F.months_between("order_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    # Every member of a cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        cohort_sales.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def purchase_days(layers: Layers) -> DataFrame:
    """Return the distinct ``order_date`` values for each known customer."""
    order_dates = (
        m.sales_lines(layers).select("customer_id", "order_date").dropna().distinct()
    )
    return _filter_known_customers(order_dates, layers)


def repeat_purchase_gaps(layers: Layers) -> DataFrame:
    """Return the first, median, maximum and mean gap in days between each customer's purchase dates."""
    customer_window = Window.partitionBy("customer_id")
    previous_order_date = F.lag("order_date").over(
        customer_window.orderBy("order_date")
    )
    return (
        purchase_days(layers)
        .withColumn("gap", F.datediff("order_date", previous_order_date))
        .withColumns(
            {
                "gap_no": F.row_number().over(
                    customer_window.orderBy(F.asc_nulls_last("gap"))
                ),
                "gaps": F.count("gap").over(customer_window),
            }
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS purchase_days"),
            F.expr(
                "min_by(gap, order_date) FILTER (WHERE gap IS NOT NULL) AS first_gap_days"
            ),
            F.expr("min(gap) FILTER (WHERE gap_no * 2 >= gaps) AS median_gap_days"),
            F.expr("max(gap) AS max_gap_days"),
            F.expr("avg(gap) AS mean_gap_days"),
        )
    )


def _filter_known_customers(df: DataFrame, layers: Layers) -> DataFrame:
    """Keep rows whose ``customer_id`` exists in the CRM. Expects at most one row per customer and day."""
    # Avoid a semi join: Spark may push it below the aggregation that removes customer key skew.
    return df.join(layers.customer_ids.toDF("customer_id"), "customer_id")


def _quantile_score(metric: Column, cutoffs: list[int]) -> Column:
    return sum(((metric > cutoff).cast("int") for cutoff in cutoffs), F.lit(1))
