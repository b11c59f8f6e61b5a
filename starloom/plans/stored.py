"""Storage layouts for the silver tables, designed for incremental updates from feeds and streams.

The three CRM tables are partitioned and include metadata columns that are hidden from readers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import normalize_code
from starloom.operators.cleanse import add_load_timestamp, conform_schema
from starloom.plans.silver import (
    cleanse_products,
    cleanse_sales,
    customer_rules,
    latest_customers,
    build_silver_table,
)
from starloom.schemas import (
    CUSTOMERS,
    DATE,
    EXTRACT_DATE,
    INT,
    LOAD_TIMESTAMP,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    SILVER_SCHEMAS,
    TEXT,
    build_schema,
)
from starloom.sources.tables import TableFiles

# Struct column holding the original raw row, because ties between versions are broken on raw values.
SOURCE_ROW = "dwh_source"

# Normalized order number. Files are sorted by it so that order lookups benefit from data skipping.
ORDER_KEY = "dwh_order"

MONTH = "order_month"

ID_BLOCK = "dwh_id_block"
IDS_PER_BLOCK = 2**22
MAX_ID_BLOCKS = 4096


def _mergeable_layout(
    table: str, partition_by: str, sort_by: str, **metadata_columns
) -> TableFiles:
    hidden_columns = {EXTRACT_DATE: DATE, **metadata_columns}
    schema = build_schema(*SILVER_SCHEMAS[table], **hidden_columns)
    return TableFiles(
        schema, partition_by=partition_by, sort_by=sort_by, hidden=tuple(hidden_columns)
    )


# The initial, empty layout of each silver table.
SILVER_LAYOUTS = {
    table: TableFiles(schema) for table, schema in SILVER_SCHEMAS.items()
} | {
    CUSTOMERS: _mergeable_layout(
        CUSTOMERS,
        ID_BLOCK,
        "cst_id",
        **{SOURCE_ROW: RAW_SCHEMAS[CUSTOMERS], ID_BLOCK: INT},
    ),
    PRODUCTS: _mergeable_layout(
        PRODUCTS,
        ID_BLOCK,
        "prd_id",
        **{SOURCE_ROW: RAW_SCHEMAS[PRODUCTS], ID_BLOCK: INT},
    ),
    SALES: _mergeable_layout(SALES, MONTH, ORDER_KEY, **{ORDER_KEY: TEXT, MONTH: DATE}),
}


def build_initial_rows(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Cleanse a full raw table and convert it to its storage schema."""
    with_metadata = add_load_timestamp(with_null_extract_date(raw), as_of)
    if table == CUSTOMERS:
        return to_stored_customers(latest_customers(with_metadata))
    if table == PRODUCTS:
        return to_stored_products(with_metadata)
    return (
        to_stored_sales(with_metadata)
        if table == SALES
        else build_silver_table(table, raw, as_of)
    )


def to_stored_customers(latest_records: DataFrame) -> DataFrame:
    """Cleanse raw customers into the storage schema. Requires extract date and load timestamp columns."""
    rules = {**customer_rules(), ID_BLOCK: id_block("cst_id")}
    return conform_schema(
        _with_source_row(latest_records, CUSTOMERS).withColumns(rules),
        SILVER_LAYOUTS[CUSTOMERS].schema,
    )


def to_stored_products(histories: DataFrame) -> DataFrame:
    """Cleanse complete raw product histories into the storage schema. Requires extract date and load timestamp columns."""
    cleansed = cleanse_products(_with_source_row(histories, PRODUCTS))
    return conform_schema(
        cleansed.withColumn(ID_BLOCK, id_block("prd_id")),
        SILVER_LAYOUTS[PRODUCTS].schema,
    )


def to_stored_sales(raw: DataFrame) -> DataFrame:
    """Cleanse raw sales lines into the storage schema. Requires an extract date column."""
    layout_columns = {
        ORDER_KEY: normalize_code("sls_ord_num"),
        MONTH: F.trunc("sls_order_dt", "month"),
    }
    return conform_schema(
        cleanse_sales(raw).withColumns(layout_columns), SILVER_LAYOUTS[SALES].schema
    )


def unpack_source_rows(stored: DataFrame) -> DataFrame:
    """Return the original raw rows of stored customers or products, with extract date and load timestamp."""
    return stored.select(f"{SOURCE_ROW}.*", EXTRACT_DATE, LOAD_TIMESTAMP)


def with_null_extract_date(raw: DataFrame) -> DataFrame:
    """Add a null extract date to rows that did not come from a daily extract."""
    return raw.withColumn(EXTRACT_DATE, F.expr("date(NULL)"))


def id_block(id_column: str) -> Column:
    """Return a partition value that co-locates adjacent IDs, since new and active IDs tend to cluster."""
    return F.expr(f"int(pmod(`{id_column}` div {IDS_PER_BLOCK}, {MAX_ID_BLOCKS}))")


def _with_source_row(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn(SOURCE_ROW, F.struct(*RAW_SCHEMAS[table].names))
