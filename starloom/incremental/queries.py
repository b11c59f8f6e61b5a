"""Dry runs that merge a snapshot's feeds into its tables, each in a new sandbox warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental import customers, daily, keys, products, sales
from starloom.loads.jobs import load_layers
from starloom.loads.queries import create_sandbox_from_snapshot
from starloom.loads.silver import load_if_missing
from starloom.operators.joins import Lookup, left_join_lookups
from starloom.plans.silver import cleanse_sales
from starloom.plans.star import dimension_lookup
from starloom.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    EXTRACT_DATE,
    LOAD_TIMESTAMP,
    PRODUCT_FEED,
    SALES,
    SALES_FEED,
)
from starloom.sources.snapshot import DEFAULT_SNAPSHOT_TIME, read_table
from starloom.sources.warehouse import Warehouse


def merge_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all daily customer extracts and return the silver customers with each row's extract date."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    feed = read_table(spark, folder, CUSTOMER_FEED)
    customers.merge_customer_feed(warehouse, feed, DEFAULT_SNAPSHOT_TIME)
    return warehouse.table(customers.TABLE, EXTRACT_DATE).drop(LOAD_TIMESTAMP)


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column-level changes that the daily extracts make to the silver customers."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    load_if_missing(warehouse, CUSTOMERS, DEFAULT_SNAPSHOT_TIME)
    before_df = warehouse.table(customers.TABLE)
    feed = read_table(spark, folder, CUSTOMER_FEED)
    customers.merge_customer_feed(warehouse, feed, DEFAULT_SNAPSHOT_TIME)
    return customers.diff_customers(before_df, warehouse.table(customers.TABLE))


def merge_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product history after merging new, backdated and corrected versions."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    feed = read_table(spark, folder, PRODUCT_FEED)
    products.merge_product_feed(warehouse, feed, DEFAULT_SNAPSHOT_TIME)
    return warehouse.table(products.TABLE).drop(LOAD_TIMESTAMP)


def merge_sales_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver sales after merging new, late-arriving and restated orders."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    sales.merge_sales_feed(
        warehouse, read_table(spark, folder, SALES_FEED), DEFAULT_SNAPSHOT_TIME
    )
    return warehouse.table(sales.TABLE, EXTRACT_DATE)


def warehouse_apply_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema, apply all three daily feeds and return the fact table joined to its dimensions."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    load_layers(warehouse, ["silver", "gold"], as_of=DEFAULT_SNAPSHOT_TIME)
    feeds = {name: read_table(spark, folder, name) for name in daily.MERGE_FUNCTIONS}
    daily.apply_feeds(warehouse, feeds, DEFAULT_SNAPSHOT_TIME)

    def build_lookup(dimension: str, join_key: str, *columns: str) -> Lookup:
        return dimension_lookup(warehouse.view(dimension), join_key, *columns)

    return left_join_lookups(
        warehouse.view("gold.fact_sales"),
        build_lookup(
            "gold.dim_products", "product_key", "product_id", "product_number", "cost"
        ),
        build_lookup(
            "gold.dim_customers", "customer_key", "customer_id", "last_name", "country"
        ),
        spread_by="order_number",
    )


def refresh_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly summary after the sales merge, flagging the months that were recomputed."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    sales.refresh_monthly_summary(warehouse)
    before_df = warehouse.table(sales.MONTHLY_SUMMARY)
    sales.merge_sales_feed(
        warehouse, read_table(spark, folder, SALES_FEED), DEFAULT_SNAPSHOT_TIME
    )
    refreshed_months = sales.refresh_monthly_summary(warehouse)
    return sales.describe_refresh(
        before_df, warehouse.table(sales.MONTHLY_SUMMARY), refreshed_months
    )


def stable_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign stable keys to the initial customers, then to those in the extracts, and return the key map."""
    warehouse = Warehouse.sandbox(spark)
    keys.assign_customer_keys(warehouse, read_table(spark, folder, CUSTOMERS))
    keys.assign_customer_keys(warehouse, read_table(spark, folder, CUSTOMER_FEED))
    return warehouse.table(keys.KEY_MAP)


def late_customer_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late-arriving customers and whether the daily extracts resolved them."""
    warehouse = Warehouse.sandbox(spark)
    keys.assign_customer_keys(warehouse, read_table(spark, folder, CUSTOMERS))
    keys.store_keyed_sales(warehouse, cleanse_sales(read_table(spark, folder, SALES)))
    keys.assign_customer_keys(warehouse, read_table(spark, folder, CUSTOMER_FEED))
    keys.resolve_late_arriving_customers(warehouse)
    return keys.summarize_late_arriving_customers(warehouse.table(keys.KEYED_SALES))
