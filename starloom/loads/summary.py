"""Control totals for stored tables, used to reconcile a load against its expected output."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_int_date
from starloom.functions.measures import total
from starloom.functions.text import UNKNOWN
from starloom.loads.log import read_log
from starloom.operators.profiles import count_null_cells
from starloom.operators.reshape import union_labelled
from starloom.plans.layers import StoredLayers
from starloom.plans.star import FACT_COLUMN_MAPPING
from starloom.reports import measures as m
from starloom.schemas import SALES, SOURCE_TABLES, TEXT
from starloom.sources.warehouse import Warehouse

Measures = Callable[[DataFrame], Sequence[Column]]


def basic_totals(table: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and null value count."""
    return [
        F.count("*").alias("row_count"),
        count_null_cells(table).alias("null_values"),
    ]


def cleansing_totals(table: DataFrame) -> list[Column]:
    """Return ``basic_totals`` plus the count of text values marked as unknown."""
    unknown_counts = (
        f"count_if(`{field.name}` = '{UNKNOWN}')"
        for field in table.schema
        if field.dataType == TEXT
    )
    return [*basic_totals(table), F.expr(" + ".join(unknown_counts)).alias("na_values")]


def key_totals(table: DataFrame) -> list[Column]:
    """Return ``basic_totals`` plus the distinct count of each surrogate key (null if the column is absent)."""
    distinct_counts = (
        F.expr(
            f"count(DISTINCT {key})" if key in table.columns else "bigint(NULL)"
        ).alias(f"{key}s")
        for key in ("customer_key", "product_key")
    )
    return [*basic_totals(table), *distinct_counts]


def control_totals(
    read_table: Callable[[str], DataFrame],
    table_names: Iterable[str],
    measures: Measures = basic_totals,
) -> DataFrame:
    """Return one row of ``measures`` per ``table_name``."""
    tables = {name: read_table(name) for name in table_names}
    return union_labelled(
        {name: df.agg(*measures(df)) for name, df in tables.items()}, "table_name"
    )


def load_summary(
    warehouse: Warehouse, load_id: str, layer: str, measures: Measures = basic_totals
) -> DataFrame:
    """Join a load's log entries for each bronze or silver table with that table's current control totals."""
    log_df = read_log(warehouse).filter(
        (F.col("load_id") == load_id) & (F.col("layer") == layer)
    )
    totals_df = control_totals(
        lambda table: warehouse.table(f"{layer}.{table}"), SOURCE_TABLES, measures
    )
    return log_df.join(totals_df, "table_name")


def monthly_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Return each layer's line counts and amounts, and the fact table's distinct key counts, by order month."""
    layers = StoredLayers(warehouse.spark, warehouse.state())
    raw_df = layers.raw(SALES).select(
        parse_int_date("sls_order_dt").alias("order_date")
    )
    silver_df = layers.silver(SALES).withColumnsRenamed(FACT_COLUMN_MAPPING)
    key_counts = (
        F.count_distinct(key).alias(f"{key}s")
        for key in ("customer_key", "product_key")
    )
    line_count = m.lines()
    amount = m.total_revenue()
    month = m.order_month()
    layer_totals = [
        raw_df.groupBy(month).agg(line_count.alias("raw_lines")),
        silver_df.groupBy(month).agg(
            line_count.alias("silver_lines"), amount.alias("silver_amount")
        ),
        layers.fact_sales.groupBy(month).agg(
            line_count.alias("fact_lines"), amount.alias("fact_amount"), *key_counts
        ),
    ]
    metrics = "raw_lines silver_lines fact_lines silver_amount fact_amount customer_keys product_keys".split()
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layer_totals,
    )
    return combined_df.groupBy("order_month").agg(
        *(total(metric).alias(metric) for metric in metrics)
    )
