"""Ingest already-typed Parquet tables, enforcing the same limits as for CSV extracts."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.errors import WarehouseError
from starloom.operators.cleanse import conform_schema
from starloom.parallel import parallel_map
from starloom.schemas import (
    FEED_SCHEMAS,
    INT,
    LONG,
    MAX_TEXT_LENGTH,
    RAW_SCHEMAS,
    TEXT,
    build_schema,
)
from starloom.sources.warehouse import Warehouse

INGEST_SCHEMAS = {**RAW_SCHEMAS, **FEED_SCHEMAS}

REPORT_SCHEMA = build_schema(
    table_name=TEXT,
    column_name=TEXT,
    max_length=INT,
    too_long=LONG,
    status=TEXT,
    rows_stored=LONG,
)


class TablesRejectedError(WarehouseError):
    """Raised when tables fail validation. ``report`` is what ``ingest_tables`` would have returned."""

    def __init__(self, tables: list[str], report: DataFrame):
        super().__init__(
            "TEXT_TOO_LONG",
            f"Text of over {MAX_TEXT_LENGTH} characters in {', '.join(tables)}.",
        )
        self.report = report


def ingest_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write raw tables and feeds, keyed by name, unchanged to ``bronze.<name>``, collecting metrics on write.

    A table with text over the length limit is rejected entirely and keeps its existing rows. The other tables
    are still written, and ``TablesRejectedError`` is raised at the end. The report has one row per table and
    text column.
    """
    conformed = {
        name: conform_schema(df, INGEST_SCHEMAS[name]) for name, df in tables.items()
    }
    results = parallel_map(
        warehouse.spark,
        lambda name: _ingest_table(warehouse, name, conformed[name]),
        conformed,
    )
    report_rows = [
        dict(zip(REPORT_SCHEMA.names, row)) for result in results for row in result
    ]
    report = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(report_rows, to_arrow_schema(REPORT_SCHEMA))
    )
    if rejected_tables := sorted(
        {row["table_name"] for row in report_rows if row["too_long"]}
    ):
        raise TablesRejectedError(rejected_tables, report)
    return report


def _ingest_table(warehouse: Warehouse, name: str, df: DataFrame) -> list[tuple]:
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    observation = Observation()
    length_exprs = (
        f"array(max(length({col})), count_if(length({col}) > {MAX_TEXT_LENGTH})) AS {col}"
        for col in text_columns
    )
    with warehouse.update() as update:
        update.replace(
            f"bronze.{name}",
            df.observe(
                observation, F.count("*").alias("rows"), *map(F.expr, length_exprs)
            ),
        )
        metrics = observation.get
        outcome = ("accepted", metrics["rows"])
        if any(too_long for _, too_long in map(metrics.get, text_columns)):
            outcome = ("refused", 0)
            update.discard()
    return [(name, col, *metrics[col], *outcome) for col in text_columns]
