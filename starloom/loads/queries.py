"""Trial loads of a snapshot directory. Each runs a job in a new sandbox and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import LoadFailed, WarehouseError
from starloom.loads import admission, exports, jobs, summary
from starloom.loads.bronze import register_snapshot
from starloom.loads.log import read_log
from starloom.plans.layers import open_layers
from starloom.schemas import GOLD_SCHEMAS, SALES
from starloom.sources.snapshot import DEFAULT_SNAPSHOT_TIME, read_table
from starloom.sources.warehouse import Update, Warehouse

_DERIVED_LAYERS = ("silver", "gold")
_INJECTED_FAILURE_CODE = "STOPPED_BY_DRILL"


def create_sandbox_from_snapshot(spark: SparkSession, folder: str) -> Warehouse:
    """Create a sandbox warehouse that uses the snapshot in ``folder`` as its bronze layer."""
    warehouse = Warehouse.sandbox(spark)
    register_snapshot(warehouse, folder)
    return warehouse


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the typed tables and feeds, and return length metrics and table status per text column."""
    tables = {
        name: read_table(spark, folder, name) for name in admission.INGEST_SCHEMAS
    }
    try:
        return admission.ingest_tables(Warehouse.sandbox(spark), tables)
    except admission.TablesRejectedError as error:
        return error.report


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver layer and return rows read, rows written, and null and n/a counts per table."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    load_id = jobs.load_silver(warehouse, DEFAULT_SNAPSHOT_TIME)
    return summary.load_summary(
        warehouse, load_id, "silver", summary.cleansing_totals
    ).select(
        "table_name",
        "step_no",
        "status",
        "rows_read",
        "rows_written",
        "null_values",
        "na_values",
    )


def load_silver_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver layer in strict mode and report whether each table loaded, failed or was skipped."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    try:
        load_id = jobs.load_silver(warehouse, DEFAULT_SNAPSHOT_TIME, strict=True)
    except LoadFailed as error:
        if not error.is_due_to_data:
            raise
        load_id = error.load_id
    return summary.load_summary(warehouse, load_id, "silver").selectExpr(
        "table_name",
        "step_no",
        "status",
        "coalesce(rows_rejected, 0) AS fatal_rows",
        "row_count",
    )


def load_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver and gold, and return row, null and distinct key counts for each published gold view."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    jobs.load_layers(warehouse, _DERIVED_LAYERS, as_of=DEFAULT_SNAPSHOT_TIME)
    totals_df = summary.control_totals(
        lambda view: warehouse.view(f"gold.{view}"), GOLD_SCHEMAS, summary.key_totals
    )
    return totals_df.withColumnRenamed("table_name", "view_name")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver and gold, and return the log of row counts and durations per table and for the whole run."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    jobs.load_layers(warehouse, _DERIVED_LAYERS, as_of=DEFAULT_SNAPSHOT_TIME)
    return read_log(warehouse)


def warehouse_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Inject a failure at the silver sales step, resume the load, and report which run built each table."""
    warehouse = create_sandbox_from_snapshot(spark, folder)
    try:
        jobs.load_layers(
            warehouse,
            _DERIVED_LAYERS,
            as_of=DEFAULT_SNAPSHOT_TIME,
            gate=_inject_sales_failure,
        )
    except LoadFailed as error:
        if error.code != _INJECTED_FAILURE_CODE:
            raise

    reopened = Warehouse(spark, str(warehouse.root), warehouse.catalog_prefix)
    jobs.resume_load(reopened)
    table_names = [
        f"{layer}.{table}"
        for layer in _DERIVED_LAYERS
        for table in jobs.LAYER_SCHEMAS[layer]
    ]
    return (
        read_log(reopened)
        .filter("status = 'loaded'")
        .selectExpr("concat(layer, '.', table_name) AS table_name", "step_no", "run_no")
        .join(summary.control_totals(reopened.table, table_names), "table_name")
    )


def export_sales_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Export all silver sales, globally sorted with consecutive line numbers, and read them back."""
    warehouse = Warehouse.sandbox(spark)
    exports.export_sales_sorted(warehouse, open_layers(spark, folder))
    return warehouse.table(exports.SORTED_SALES)


def export_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Export sales with product and customer attributes, partitioned by year, and read them back."""
    warehouse = Warehouse.sandbox(spark)
    exports.export_sales_wide(warehouse, open_layers(spark, folder))
    return warehouse.table(exports.WIDE_SALES)


def _inject_sales_failure(name: str, update: Update) -> None:
    if name == f"silver.{SALES}":
        raise WarehouseError(
            _INJECTED_FAILURE_CODE,
            "The drill stopped the load before the table became visible.",
        )
