"""Merge daily sales extracts into the silver sales table and incrementally maintain a monthly summary.

Sales are partitioned by order month and sorted by order number. Feeds mostly restate recent orders, so a merge
typically scans and rewrites only a few partitions regardless of table size. Orders of any age can still be merged.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental import upsert
from starloom.loads.silver import load_if_missing
from starloom.operators.cleanse import conform_schema
from starloom.operators.ranges import build_range_filter
from starloom.operators.skew import salted_join
from starloom.plans.layers import record_load_time
from starloom.plans.star import FACT_COLUMN_MAPPING
from starloom.plans.stored import MONTH, ORDER_KEY, to_stored_sales
from starloom.reports import measures as m
from starloom.schemas import EXTRACT_DATE, FEED_SCHEMAS, SALES, SALES_FEED
from starloom.sources.scratch import materialize, short_lived_results
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Warehouse

TABLE = f"silver.{SALES}"
MONTHLY_SUMMARY = "gold.report_monthly_totals"

# Tracks the sales directories used to compute each month of the summary.
_SUMMARY_WATERMARK_KEY = f"summarised/{MONTHLY_SUMMARY}"


def merge_sales_feed(warehouse: Warehouse, feed: DataFrame, as_of: datetime) -> None:
    """Upsert each order in the feed, replacing all of its lines with those from its latest extract.

    An order is left unchanged if its stored lines come from the same or a later extract. Lines
    with a null order number are quarantined.
    """
    load_if_missing(warehouse, SALES, as_of)
    feed = conform_schema(feed, FEED_SCHEMAS[SALES_FEED])
    incoming_df = to_stored_sales(feed.filter("sls_ord_num IS NOT NULL"))
    with warehouse.update() as txn, short_lived_results():
        feed_orders = materialize(_get_latest_extract_dates(incoming_df))
        candidate_orders = _get_latest_extract_dates(
            txn.table(TABLE).filter(build_range_filter(feed_orders, ORDER_KEY)), MONTH
        )
        # One row per order and month means there are no hot keys, so skip the skew detection scan.
        stored_orders = materialize(
            salted_join(
                candidate_orders,
                feed_orders,
                [ORDER_KEY],
                "left_semi",
                find_hot=lambda: None,
            )
        )
        is_merged = (feed_orders[ORDER_KEY] == stored_orders[ORDER_KEY]) & (
            feed_orders[EXTRACT_DATE] <= stored_orders[EXTRACT_DATE]
        )
        upsert_orders = materialize(
            feed_orders.join(stored_orders, is_merged, "left_anti")
        )

        upsert_lines = salted_join(
            incoming_df, upsert_orders, [ORDER_KEY, EXTRACT_DATE], "left_semi"
        )
        # Most orders in a feed are new, so the restated ones are usually few enough for a broadcast join.
        restated_orders = materialize(
            stored_orders.join(upsert_orders, ORDER_KEY, "left_semi")
        )
        upsert.replace_rows_by_key(
            txn,
            TABLE,
            F.col(ORDER_KEY),
            restated_orders.select(ORDER_KEY).distinct(),
            upsert_lines,
            restated_orders,
        )
        upsert.quarantine_feed_rows(txn, SALES_FEED, feed.filter("sls_ord_num IS NULL"))
        record_load_time(txn, SALES, as_of)


def refresh_monthly_summary(warehouse: Warehouse) -> set[str | None]:
    """Recompute line count, order count and revenue for months whose sales changed since the last refresh.

    Reads only those partitions. Returns each refreshed month's start date as a string (``None`` for undated lines).
    """
    load_if_missing(warehouse, SALES, datetime.now())
    with warehouse.update() as txn:
        current_dirs = txn.state.files(TABLE).partitions()
        processed_dirs = dict(txn.state.marks.get(_SUMMARY_WATERMARK_KEY, []))
        stale_months = {
            month
            for month in {*current_dirs, *processed_dirs}
            if current_dirs.get(month) != processed_dirs.get(month)
        }
        is_stale = upsert.build_partition_filter(MONTH, stale_months)
        sales_df = txn.table(TABLE, stale_months).withColumnsRenamed(
            FACT_COLUMN_MAPPING
        )
        recomputed_df = sales_df.groupBy(MONTH).agg(
            m.lines(), m.order_count(), m.total_revenue()
        )
        txn.create_if_missing(MONTHLY_SUMMARY, TableFiles(recomputed_df.schema))
        if stale_months:
            unchanged_df = txn.table(MONTHLY_SUMMARY).filter(~is_stale)
            txn.replace(MONTHLY_SUMMARY, unchanged_df.unionByName(recomputed_df))
            txn.mark(_SUMMARY_WATERMARK_KEY, list(current_dirs.items()))
    return stale_months


def describe_refresh(
    before_df: DataFrame, after_df: DataFrame, refreshed_months: set[str | None]
) -> DataFrame:
    """Return the refreshed summary with each month's revenue delta. Months with no remaining sales have zero totals."""
    current_df = after_df.selectExpr(
        MONTH, "lines", "orders", "revenue", "revenue AS revenue_change"
    )
    reversal_df = before_df.selectExpr(MONTH, "0", "0", "0", "-revenue")
    return (
        current_df.union(reversal_df)
        .groupBy(MONTH)
        .agg(*(F.sum(measure).alias(measure) for measure in current_df.columns[1:]))
        .withColumn("refreshed", upsert.build_partition_filter(MONTH, refreshed_months))
    )


def _get_latest_extract_dates(
    sales_df: DataFrame, *extra_group_columns: str
) -> DataFrame:
    return sales_df.groupBy(ORDER_KEY, *extra_group_columns).agg(
        F.max(EXTRACT_DATE).alias(EXTRACT_DATE)
    )
