"""Merge daily customer extracts into the silver customer table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental import upsert
from starloom.loads.silver import load_if_missing
from starloom.operators.cleanse import add_load_timestamp, conform_schema
from starloom.operators.reshape import column_changes
from starloom.operators.versions import keep_latest
from starloom.plans import stored
from starloom.plans.layers import record_load_time
from starloom.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    EXTRACT_DATE,
    FEED_SCHEMAS,
    RAW_SCHEMAS,
)
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Update, Warehouse

TABLE = f"silver.{CUSTOMERS}"


def merge_customer_feed(warehouse: Warehouse, feed: DataFrame, as_of: datetime) -> None:
    """Upsert customers, replacing changed rows in full. Rows with a null ID are dropped.

    Keeps the record with the latest create date, breaking ties by extract date. Stale late-arriving
    rows therefore have no effect, and extracts can be applied in any order or batching.
    """
    load_if_missing(warehouse, CUSTOMERS, as_of)
    with warehouse.update() as txn:
        upsert_customers(txn, conform_schema(feed, FEED_SCHEMAS[CUSTOMER_FEED]), as_of)


def upsert_customers(txn: Update, feed: DataFrame, as_of: datetime) -> None:
    """Upsert customers within an existing transaction. See ``merge_customer_feed`` for the merge rules."""
    incoming_df = add_load_timestamp(feed.filter("cst_id IS NOT NULL"), as_of)
    id_blocks = [
        block
        for (block,) in incoming_df.select(stored.id_block("cst_id"))
        .distinct()
        .collect()
    ]
    matched_df = materialize(
        txn.table(TABLE, id_blocks).join(
            incoming_df.select("cst_id").distinct(), "cst_id", "left_semi"
        )
    )
    candidates_df = stored.unpack_source_rows(matched_df).unionByName(incoming_df)
    latest_df = materialize(
        keep_latest(candidates_df, ["cst_id"], ["cst_create_date", EXTRACT_DATE])
    )
    upsert.replace_rows_by_key(
        txn,
        TABLE,
        F.col("cst_id"),
        latest_df.select("cst_id"),
        stored.to_stored_customers(latest_df),
        matched_df,
    )
    record_load_time(txn, CUSTOMERS, as_of)


def diff_customers(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the column-level changes between two versions of the silver customer table."""
    key_column, *value_columns = RAW_SCHEMAS[CUSTOMERS].names
    return column_changes(before_df, after_df, key_column, value_columns)
