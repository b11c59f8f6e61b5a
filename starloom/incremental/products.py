"""Merge daily product extracts into the silver product version history."""

from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.text import normalize_key
from starloom.incremental import upsert
from starloom.loads.silver import load_if_missing
from starloom.operators.cleanse import add_load_timestamp, conform_schema
from starloom.operators.skew import materialize_if_needed, salted_join
from starloom.operators.versions import keep_latest
from starloom.plans.layers import record_load_time
from starloom.plans.stored import SOURCE_ROW, to_stored_products, unpack_source_rows
from starloom.schemas import EXTRACT_DATE, FEED_SCHEMAS, PRODUCT_FEED, PRODUCTS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse

TABLE = f"silver.{PRODUCTS}"

_VALID_ROW_CONDITION = "prd_id IS NOT NULL AND prd_key IS NOT NULL"


def merge_product_feed(warehouse: Warehouse, feed: DataFrame, as_of: datetime) -> None:
    """Upsert product versions by ``prd_id``, keeping the latest extract, and recompute end dates.

    Only the histories of affected product keys are rebuilt. Feed rows with a null ID or key
    are quarantined.
    """
    load_if_missing(warehouse, PRODUCTS, as_of)
    feed = conform_schema(feed, FEED_SCHEMAS[PRODUCT_FEED])
    incoming_df = add_load_timestamp(feed.filter(_VALID_ROW_CONDITION), as_of)
    incoming_ids = incoming_df.select("prd_id").distinct()
    with warehouse.update() as txn:
        existing_df = unpack_source_rows(txn.table(TABLE))
        candidates_df = salted_join(
            existing_df, incoming_ids, ["prd_id"], "left_semi"
        ).unionByName(incoming_df)
        affected_keys = materialize(
            candidates_df.select(normalize_key("prd_key").alias("history")).distinct()
        )
        keyed_df = existing_df.withColumn("history", normalize_key("prd_key"))
        affected_df = materialize_if_needed(
            salted_join(
                keyed_df, affected_keys, ["history"], "left_semi", match_nulls=True
            )
        )
        retained_df = salted_join(
            affected_df.drop("history"), incoming_ids, ["prd_id"], "left_anti"
        )
        versions_df = materialize_if_needed(
            keep_latest(candidates_df, ["prd_id"], [EXTRACT_DATE]).unionByName(
                retained_df
            )
        )

        merge_key = normalize_key(f"{SOURCE_ROW}.prd_key")
        upsert.replace_rows_by_key(
            txn, TABLE, merge_key, affected_keys, to_stored_products(versions_df)
        )
        upsert.quarantine_feed_rows(
            txn, PRODUCT_FEED, feed.filter(f"NOT ({_VALID_ROW_CONDITION})")
        )
        record_load_time(txn, PRODUCTS, as_of)
