"""Stable customer surrogate keys and handling of late-arriving customers.

The star schema's surrogate keys are derived from sort order and change between loads. This key map is
append-only, so external systems can safely reference its keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.ordering import number_rows
from starloom.operators.skew import salted_join
from starloom.schemas import DATE, EXTRACT_DATE, LONG, build_schema
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Update, Warehouse

KEY_MAP = "silver.customer_keys"
KEYED_SALES = "silver.keyed_sales"

_KEY_MAP_SCHEMA = build_schema(customer_id=LONG, customer_key=LONG, first_seen=DATE)


def assign_customer_keys(warehouse: Warehouse, customers_df: DataFrame) -> None:
    """Assign sequential keys to new IDs in the raw ``customers_df``, ordered by first extract date and ID.

    Rows from a full load have no extract date, so their ``first_seen`` is null.
    """
    extract_date = (
        EXTRACT_DATE if EXTRACT_DATE in customers_df.columns else F.expr("date(NULL)")
    )
    ids_df = (
        customers_df.filter("cst_id IS NOT NULL")
        .groupBy(F.col("cst_id").alias("customer_id"))
        .agg(F.min(extract_date).alias("first_seen"))
    )
    with warehouse.update() as txn:
        txn.create_if_missing(KEY_MAP, TableFiles(_KEY_MAP_SCHEMA))
        key_map_df = txn.table(KEY_MAP)
        new_ids_df = ids_df.join(key_map_df, "customer_id", "left_anti")
        new_keys_df = number_rows(
            new_ids_df,
            ["first_seen", "customer_id"],
            "customer_key",
            key_map_df.count() + 1,
        )
        txn.append(KEY_MAP, new_keys_df.select(*_KEY_MAP_SCHEMA.names))


def store_keyed_sales(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Write cleansed sales with their customer keys. Lines with unmatched customer IDs go to a separate partition."""
    with warehouse.update() as txn:
        keyed_sales_df = _join_customer_keys(txn, sales_df).withColumn(
            "resolved_on", F.expr("date(NULL)")
        )
        txn.replace(KEYED_SALES, keyed_sales_df, partition_by="status")


def resolve_late_arriving_customers(warehouse: Warehouse) -> None:
    """Backfill the keys of late-arriving customers into sales lines. Reads only the ``waiting`` partition."""
    with warehouse.update() as txn:
        keyed_sales_df = txn.table(KEYED_SALES)
        unresolved_df = keyed_sales_df.filter("status = 'waiting'").drop(
            "customer_key", "resolved_on", "status"
        )
        txn.replace_partitions(
            KEYED_SALES, ["waiting"], _join_customer_keys(txn, unresolved_df)
        )


def summarize_late_arriving_customers(keyed_sales_df: DataFrame) -> DataFrame:
    """Return the line count and revenue for each late-arriving customer, whether resolved or not."""
    return (
        keyed_sales_df.filter("status = 'waiting' OR resolved_on IS NOT NULL")
        .groupBy(
            F.col("sls_cust_id").alias("customer_id"), "customer_key", "resolved_on"
        )
        .agg(F.count("*").alias("lines"), total("sls_sales").alias("revenue"))
    )


def _join_customer_keys(txn: Update, sales_df: DataFrame) -> DataFrame:
    key_map_df = txn.table(KEY_MAP).withColumnRenamed("customer_id", "sls_cust_id")
    return salted_join(sales_df, key_map_df, ["sls_cust_id"], "left").selectExpr(
        *sales_df.columns,
        "customer_key",
        "first_seen AS resolved_on",
        "if(customer_key IS NULL AND sls_cust_id IS NOT NULL, 'waiting', 'settled') AS status",
    )
