"""Validate cleansed sales lines and quarantine those that are still invalid after repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import is_out_of_order
from starloom.functions.measures import has_invalid_measures
from starloom.functions.text import normalize_key
from starloom.operators.joins import Lookup, left_join_lookups
from starloom.operators.sizing import bounded_tasks
from starloom.plans.layers import Layers
from starloom.plans.silver import SALES_MEASURES
from starloom.quality.raw_checks import SALES_DATE_ORDER
from starloom.schemas import PRODUCTS, SALES, SILVER_SCHEMAS
from starloom.sources.warehouse import Warehouse

ACCEPTED_SALES = "silver.accepted_sales"
QUARANTINED_SALES = "quarantine.cleansed_sales"


def screen_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the rules a cleansed line violates, or an empty string."""
    lines = left_join_lookups(
        sales,
        Lookup.presence(
            products,
            normalize_key("prd_key"),
            normalize_key("sls_prd_key"),
            "has_product",
        ),
        Lookup.presence(
            customers, F.col("cst_id"), F.col("sls_cust_id"), "has_customer"
        ),
    )
    rules = {
        "no_order_number": F.expr("sls_ord_num IS NULL OR sls_ord_num = ''"),
        "no_order_date": F.isnull("sls_order_dt"),
        "date_order": is_out_of_order(*SALES_DATE_ORDER),
        "bad_measures": has_invalid_measures(*SALES_MEASURES),
        "unknown_product": F.isnull("has_product"),
        "unknown_customer": F.isnull("has_customer"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return lines.select(*sales.columns, reasons.alias("reasons"))


def quarantine_sales(warehouse: Warehouse, layers: Layers) -> None:
    """Overwrite the accepted and quarantined sales tables in one transaction, with one pass over the lines."""
    flagged_sales = screen_sales(
        layers.silver(SALES), layers.silver(PRODUCTS), layers.customer_ids
    )
    with bounded_tasks(flagged_sales), warehouse.update() as txn:
        txn.split(
            flagged_sales,
            is_good=F.col("reasons") == "",
            good=(ACCEPTED_SALES, SILVER_SCHEMAS[SALES].names),
            bad=(QUARANTINED_SALES, flagged_sales.columns),
        )
