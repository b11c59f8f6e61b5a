"""Entry points for running reports on a warehouse or snapshot folder.

The input folder is never modified. Published reports are written to a new sandbox warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.layers import open_layers
from starloom.reports import baskets, customers, estimates, products, sales
from starloom.reports.publish import publish_reports
from starloom.sources.warehouse import Warehouse


def revenue_by_category_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, orders, units and revenue by category, country and year."""
    return sales.revenue_by_category_country_year(open_layers(spark, folder))


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return orders, buyers, units and revenue per order month."""
    return _publish_and_read(spark, folder, "gold.report_sales_monthly")


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue with rolling totals and the revenue on the same weekday a year earlier."""
    return sales.daily_sales_trend(open_layers(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's year-over-year revenue change by volume, price, and products gained or lost."""
    return sales.revenue_bridge(open_layers(spark, folder))


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, median, 90th percentile and maximum shipping lead time per country and year."""
    return sales.shipping_lead_times(open_layers(spark, folder))


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return orders, units, revenue and active period for each customer with purchases."""
    return _publish_and_read(spark, folder, "gold.report_customers")


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyer counts and revenue by age band, gender and marital status."""
    return customers.sales_by_demographics(open_layers(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(open_layers(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retention rate of each monthly cohort of new buyers in every subsequent month."""
    return customers.cohort_retention(open_layers(spark, folder))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the number of days between consecutive purchases for each customer."""
    return customers.repeat_purchase_gaps(open_layers(spark, folder))


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return orders, buyers, units, revenue and margin for each product with sales."""
    return _publish_and_read(spark, folder, "gold.report_products")


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return subtotals at each level of the product hierarchy, with their share of the parent's revenue."""
    return products.category_rollup(open_layers(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue for each category and year."""
    return products.top_products_per_category(open_layers(spark, folder))


def product_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's yearly revenue and year-over-year growth."""
    return products.product_year_over_year(open_layers(spark, folder))


def product_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products by cumulative revenue: the first 80 percent (A), the next 15 (B) and the rest (C)."""
    return products.product_abc(open_layers(spark, folder))


def dormant_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return current products with no sales in the past year, including those never sold."""
    return products.dormant_products(open_layers(spark, folder))


def margin_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the margin of each sales line using the product cost as of its order date."""
    return products.margin_at_order_date(open_layers(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that are bought together, with confidence and lift, for cross-selling."""
    return baskets.basket_pairs(open_layers(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles."""
    return baskets.frequent_product_sets(open_layers(spark, folder))


def approx_buyers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Publish monthly buyer sketches and use them to estimate distinct buyers per month, per year and overall."""
    return estimates.buyers_by_period(
        _publish_and_read(spark, folder, "gold.report_buyer_sketches")
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate quartiles and 90th and 99th percentiles of order value per year."""
    return estimates.order_value_quantiles(open_layers(spark, folder))


def _publish_and_read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    warehouse = Warehouse.sandbox(spark)
    publish_reports(warehouse, open_layers(spark, folder), [name])
    return warehouse.table(name)
