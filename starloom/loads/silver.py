"""Build each cleansed silver table from its corresponding bronze table."""

import operator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import DataRejectedError, WarehouseError
from starloom.functions.dates import is_impossible_int_date
from starloom.functions.measures import implied_amount
from starloom.loads.steps import RowCounts, Step, rebuild_and_count
from starloom.operators.sizing import bounded_tasks, task_count
from starloom.plans.layers import record_load_time
from starloom.plans.silver import SALES_DATES
from starloom.plans.stored import SILVER_LAYOUTS, build_initial_rows
from starloom.schemas import CUSTOMERS, EXTRACT_DATE, SALES, SOURCE_TABLES
from starloom.sources.warehouse import Update, Warehouse

# Repartition sales by month if the output files would otherwise average fewer rows than this.
MIN_LINES_PER_FILE = 10_000


def silver_steps(as_of: datetime, strict: bool) -> list[Step]:
    """Build one step per silver table. If ``strict``, any row from ``find_fatal_sales_rows`` fails the sales step."""
    return [
        Step(f"silver.{table}", partial(_load_table, table, as_of, strict))
        for table in SOURCE_TABLES
    ]


def load_if_missing(warehouse: Warehouse, table: str, as_of: datetime) -> None:
    """Build a silver table from the bronze layer if it does not exist. An existing table is left unchanged."""
    with warehouse.update() as update:
        existing = update.state.tables.get(f"silver.{table}")
        if existing is None:
            _write_table(update, table, update.table(f"bronze.{table}"), as_of)
        elif existing.hidden != SILVER_LAYOUTS[table].hidden:
            raise WarehouseError(
                "SCHEMA_MISMATCH",
                f"silver.{table} cannot be merged into until it is loaded again.",
            )


def find_fatal_sales_rows(raw: DataFrame) -> DataFrame:
    """Return raw sales rows with an invalid date or an amount that overflows a 32-bit integer."""
    overflows_int32 = ~implied_amount("sls_quantity", "sls_price").between(
        -(2**31), 2**31 - 1
    )
    return raw.filter(
        reduce(operator.or_, map(is_impossible_int_date, SALES_DATES), overflows_int32)
    )


def _load_table(table: str, as_of: datetime, strict: bool, update: Update) -> RowCounts:
    raw = update.table(f"bronze.{table}")
    if (
        strict
        and table == SALES
        and (fatal_count := find_fatal_sales_rows(raw).count())
    ):
        message = (
            f"{fatal_count} sales lines have an impossible date or an oversized amount."
        )
        raise DataRejectedError("FATAL_SALES_LINES", message, rows_rejected=fatal_count)
    rows_discarded = _count_merged_rows(update, f"silver.{table}")
    rows_written = _write_table(update, table, raw, as_of)
    record_load_time(update, table, as_of)
    # Cleansing only drops customer rows. The other tables map one-to-one from bronze to silver.
    rows_read = raw.count() if table == CUSTOMERS else rows_written
    return RowCounts(
        rows_read=rows_read, rows_written=rows_written, rows_discarded=rows_discarded
    )


def _write_table(update: Update, table: str, raw: DataFrame, as_of: datetime) -> int:
    layout = SILVER_LAYOUTS[table]
    with bounded_tasks(raw):
        silver_df = build_initial_rows(table, raw, as_of)
        skip_shuffle = (
            table == SALES
            and task_count(raw) > 1
            and _meets_min_file_size(silver_df, layout.partition_by)
        )
        return rebuild_and_count(
            update, f"silver.{table}", silver_df, layout, gather=not skip_shuffle
        )


def _meets_min_file_size(rows: DataFrame, partition_by: str) -> bool:
    """Check whether files are large enough on average if each task writes one file per partition value it holds."""
    file_counts_df = rows.groupBy(F.spark_partition_id(), partition_by).count()
    return (file_counts_df.agg(F.avg("count")).first()[0] or 0) >= MIN_LINES_PER_FILE


def _count_merged_rows(update: Update, name: str) -> int:
    """Count the rows merged from daily feeds. They are not in the bronze layer, so a full load discards them."""
    files = update.state.files(name)
    if not files.revision or EXTRACT_DATE not in files.schema.names:
        return 0
    return update.table(name).dropna(subset=[EXTRACT_DATE]).count()
