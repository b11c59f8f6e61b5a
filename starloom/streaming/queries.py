"""Run each streaming job against a snapshot, writing to a new sandbox warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.parallel import parallel_map
from starloom.plans.layers import open_layers
from starloom.schemas import CUSTOMERS, DIM_CUSTOMERS, DIM_PRODUCTS, SALES, SALES_FEED
from starloom.sources.snapshot import read_table, stream_table
from starloom.sources.warehouse import Warehouse
from starloom.streaming import customers, sales


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both dimensions, then build the fact table by joining the raw sales stream to them."""
    warehouse = Warehouse.sandbox(spark)
    layers = open_layers(spark, folder)
    dimension_loaders = {
        DIM_CUSTOMERS: lambda: layers.dim_customers,
        DIM_PRODUCTS: lambda: layers.dim_products,
    }
    with warehouse.update() as update:
        parallel_map(
            spark,
            lambda name: update.replace(f"gold.{name}", dimension_loaders[name]()),
            dimension_loaders,
        )
    return sales.append_facts(warehouse, stream_table(spark, folder, SALES)).catch_up()


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw customers into a table with the latest cleansed record per customer."""
    warehouse = Warehouse.sandbox(spark)
    customers.keep_customers_current(
        warehouse, stream_table(spark, folder, CUSTOMERS)
    ).catch_up()
    return customers.read_streamed_customers(warehouse)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw sales into daily totals. Late-arriving records update the totals for their order date."""
    raw_sales = stream_table(spark, folder, SALES)
    return sales.total_daily_sales(Warehouse.sandbox(spark), raw_sales).catch_up()


def stream_dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales feed into a deduplicated table."""
    feed = stream_table(spark, folder, SALES_FEED)
    return sales.deduplicate_sales(Warehouse.sandbox(spark), feed).catch_up()


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sales feed and count invalid dates, late records and other data quality issues per extract."""
    feed = stream_table(spark, folder, SALES_FEED)
    customers_df = read_table(spark, folder, CUSTOMERS)
    return sales.monitor_quality(
        Warehouse.sandbox(spark), feed, customers_df
    ).catch_up()
