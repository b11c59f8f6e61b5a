"""Shared measures that keep definitions such as order and buyer counts consistent across reports.

Measures are aggregates over sales lines, using business column names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.functions.text import normalize_code, normalize_key
from starloom.plans.layers import Layers
from starloom.plans.star import FACT_COLUMN_MAPPING
from starloom.schemas import SALES


def sales_lines(layers: Layers) -> DataFrame:
    """Return cleansed sales with ``customer_id`` and a normalized ``product_number`` instead of surrogate keys.

    Unlike the fact table, these lines never fan out on duplicate dimension rows.
    """
    return layers.silver(SALES).select(
        *(
            F.expr(f"{source} AS {target}")
            for source, target in FACT_COLUMN_MAPPING.items()
        ),
        F.expr("sls_cust_id AS customer_id"),
        normalize_key("sls_prd_key").alias("product_number"),
    )


def lines() -> Column:
    """Count sales lines, including duplicates."""
    return F.count("*").alias("lines")


def order_key() -> Column:
    """Return the normalized order number used to identify distinct orders."""
    return normalize_code("order_number")


def order_count(is_first_line: Column | None = None) -> Column:
    """Count distinct order numbers, ignoring case.

    If ``is_first_line`` flags exactly one line per order in each group, no task has to hold the distinct values.
    """
    count = (
        F.count_distinct(order_key())
        if is_first_line is None
        else F.count_if(is_first_line & F.isnotnull("order_number"))
    )
    return count.alias("orders")


def buyer_count() -> Column:
    """Count distinct known customers."""
    return F.count_distinct("customer_key").alias("buyers")


def total_units() -> Column:
    """Sum the quantities."""
    return total("quantity").alias("units")


def total_revenue() -> Column:
    """Sum the repaired sales amounts."""
    return total("sales_amount").alias("revenue")


def order_year() -> Column:
    """Return the year of the order date, for grouping."""
    return F.year("order_date").alias("order_year")


def order_month() -> Column:
    """Return the order date truncated to the first day of its month, for grouping."""
    return F.trunc("order_date", "month").alias("order_month")
