"""Flat Parquet exports for tools outside the warehouse.

Each export is written to a new directory, which replaces the previous export once it is complete.
"""

from starloom.operators.ordering import sort_and_number
from starloom.operators.sizing import bounded_tasks
from starloom.plans.layers import Layers
from starloom.reports.measures import order_year
from starloom.schemas import SALES
from starloom.sources.warehouse import Warehouse

SORTED_SALES = "export.sales_sorted"
WIDE_SALES = "export.sales_wide"

_SORT_COLUMNS = ("sls_order_dt", "sls_ord_num")
_WIDE_ATTRIBUTES = (
    "product_number",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
    "customer_id",
    "country",
    "gender",
    "birthdate",
)


def export_sales_sorted(warehouse: Warehouse, layers: Layers) -> None:
    """Export silver sales sorted by order date and number. File names and rows are in ``line_key`` order."""
    sales_df = layers.silver(SALES)
    sort_columns = [
        *_SORT_COLUMNS,
        *(column for column in sales_df.columns if column not in _SORT_COLUMNS),
    ]
    with warehouse.update() as update:
        update.replace(
            SORTED_SALES, sort_and_number(sales_df, sort_columns, "line_key")
        )


def export_sales_wide(warehouse: Warehouse, layers: Layers) -> None:
    """Export the fact table denormalized with product and customer attributes, partitioned by order year."""
    wide_df = layers.sales_with(*_WIDE_ATTRIBUTES).select(
        order_year(),
        "order_number",
        "order_date",
        *_WIDE_ATTRIBUTES,
        "sales_amount",
        "quantity",
        "price"
    )
    with bounded_tasks(wide_df), warehouse.update() as update:
        update.replace(WIDE_SALES, wide_df, partition_by="order_year")
