"""Daily incremental update of an already loaded warehouse."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.incremental.customers import merge_customer_feed
from starloom.incremental.products import merge_product_feed
from starloom.incremental.sales import merge_sales_feed
from starloom.loads.jobs import load_gold
from starloom.parallel import parallel_map
from starloom.schemas import CUSTOMER_FEED, PRODUCT_FEED, SALES_FEED
from starloom.sources.warehouse import Warehouse

MERGE_FUNCTIONS = {
    CUSTOMER_FEED: merge_customer_feed,
    PRODUCT_FEED: merge_product_feed,
    SALES_FEED: merge_sales_feed,
}


def apply_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], as_of: datetime | None = None
) -> None:
    """Merge any of the three feeds, keyed by name, into the silver tables and rebuild the star schema.

    The previous star schema stays intact and is marked stale until the new one is published, even if the
    job is interrupted. Merges are idempotent, so rerunning an interrupted update completes it.
    """
    as_of = as_of or datetime.now()
    parallel_map(
        warehouse.spark,
        lambda name: MERGE_FUNCTIONS[name](warehouse, feeds[name], as_of),
        feeds,
    )
    load_gold(warehouse)
