"""Build the gold star schema from the silver tables.

The star schema is materialized so that analysts' queries do not repeat its sorts and joins. New dimensions
are staged until the fact table has been built from them; then all three are published in one commit.
"""

from functools import partial

from pyspark.sql import DataFrame

from starloom import schemas
from starloom.loads.steps import PENDING_LAYER, RowCounts, Step, rebuild_and_count
from starloom.operators.sizing import bounded_tasks
from starloom.plans import star
from starloom.plans.layers import StoredLayers
from starloom.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_SCHEMAS
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Update

_DIMENSION_BUILDERS = {
    DIM_CUSTOMERS: lambda layers: star.dim_customers(layers.customer_attributes),
    DIM_PRODUCTS: lambda layers: star.dim_products(layers.product_attributes),
}

_SOURCE_TABLES = {
    DIM_CUSTOMERS: (schemas.CUSTOMERS, schemas.DEMOGRAPHICS, schemas.LOCATIONS),
    DIM_PRODUCTS: (schemas.PRODUCTS, schemas.CATEGORIES),
    FACT_SALES: (schemas.SALES,),
}


def gold_phases() -> list[list[Step]]:
    """Return the gold load phases: the two dimension steps, then the fact step."""
    dimension_steps = [
        Step(f"gold.{name}", partial(_load_dimension, name))
        for name in _DIMENSION_BUILDERS
    ]
    return [dimension_steps, [Step(f"gold.{FACT_SALES}", _load_fact)]]


def _load_dimension(name: str, update: Update) -> RowCounts:
    return _write_table(
        update,
        PENDING_LAYER,
        name,
        _DIMENSION_BUILDERS[name](StoredLayers(update.spark, update.state)),
    )


def _load_fact(update: Update) -> RowCounts:
    for name in _DIMENSION_BUILDERS:
        update.adopt(f"gold.{name}", update.state.files(f"{PENDING_LAYER}.{name}"))
    sales_df = StoredLayers(update.spark, update.state).silver(schemas.SALES)
    fact_df = star.fact_sales(
        sales_df,
        update.table(f"gold.{DIM_PRODUCTS}"),
        update.table(f"gold.{DIM_CUSTOMERS}"),
    )
    return _write_table(update, "gold", FACT_SALES, fact_df)


def _write_table(update: Update, layer: str, table: str, df: DataFrame) -> RowCounts:
    with bounded_tasks(df):
        rows_written = rebuild_and_count(
            update, f"{layer}.{table}", df, TableFiles(GOLD_SCHEMAS[table])
        )
    update.record_sources(
        f"{layer}.{table}", (f"silver.{source}" for source in _SOURCE_TABLES[table])
    )
    return RowCounts(rows_written)
