"""Upsert a stream of raw customer records into the cleansed customer table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental import upsert
from starloom.incremental.customers import TABLE, upsert_customers
from starloom.plans import stored
from starloom.schemas import (
    CUSTOMERS,
    INT,
    LOAD_TIMESTAMP,
    LONG,
    RAW_SCHEMAS,
    build_schema,
)
from starloom.sources.scratch import materialize
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Update, Warehouse
from starloom.streaming.sink import StreamJob

ARRIVALS = "silver.customer_arrivals"

_ARRIVALS_LAYOUT = TableFiles(
    build_schema(cst_id=LONG, rows_seen=LONG, **{stored.ID_BLOCK: INT}),
    partition_by=stored.ID_BLOCK,
    sort_by="cst_id",
    hidden=(stored.ID_BLOCK,),
)


def keep_customers_current(warehouse: Warehouse, raw_customers: DataFrame) -> StreamJob:
    """Upsert each customer's latest record into the cleansed table, and track record counts in ``ARRIVALS``.

    The latest record is selected with ``min`` over a struct, so arrival order is irrelevant, hot keys are partially
    aggregated before the shuffle, and state is one row per customer. Newer records in the table are not overwritten.
    """
    key, *value_columns = RAW_SCHEMAS[CUSTOMERS].names
    sort_key = F.expr(f"coalesce(-unix_date(cst_create_date), {2**31 - 1}) AS age")
    latest_df = (
        raw_customers.dropna(subset=[key])
        .groupBy(key)
        .agg(
            F.min(F.struct(sort_key, *value_columns)).alias("latest"),
            F.count("*").alias("rows_seen"),
        )
        .select(key, *(f"latest.{column}" for column in value_columns), "rows_seen")
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        changes_df = materialize(batch_df)
        update.create_if_missing(TABLE, stored.SILVER_LAYOUTS[CUSTOMERS])
        upsert_customers(
            update,
            stored.with_null_extract_date(changes_df.drop("rows_seen")),
            datetime.now(),
        )
        counts_df = changes_df.select(
            key, "rows_seen", stored.id_block(key).alias(stored.ID_BLOCK)
        )
        upsert.replace_rows_by_key(
            update, ARRIVALS, F.col(key), changes_df.select(key), counts_df
        )

    return StreamJob(
        warehouse,
        ARRIVALS,
        _ARRIVALS_LAYOUT,
        latest_df,
        process_batch,
        "update",
        TABLE,
        is_repeatable=True,
    )


def read_streamed_customers(warehouse: Warehouse) -> DataFrame:
    """Return the cleansed record and ``rows_seen`` count for each customer the stream has processed."""
    return (
        warehouse.table(TABLE)
        .drop(LOAD_TIMESTAMP)
        .join(warehouse.table(ARRIVALS), "cst_id")
    )
