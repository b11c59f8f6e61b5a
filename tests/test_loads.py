"""Test full loads from CSV files to the star schema, and the warehouse state after failures."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starloom import schemas
from starloom.cli import get_named_queries
from starloom.errors import LoadFailed, WarehouseError
from starloom.loads import exports, jobs
from starloom.loads.admission import TablesRejectedError, ingest_tables
from starloom.loads.bronze import register_snapshot, read_rejected_lines
from starloom.loads.log import read_log
from starloom.loads.queries import load_audit
from starloom.operators.cleanse import conform_schema
from starloom.plans.layers import open_layers
from starloom.quality import quarantine, suites
from starloom.schemas import CUSTOMERS, PRODUCTS, SALES, SOURCE_TABLES
from starloom.sources.snapshot import DEFAULT_SNAPSHOT_TIME
from starloom.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    assert_matches_sql,
    to_multiset,
    local_path,
    read_snapshot_rows,
    get_expected_rows,
    write_csv,
    write_snapshot,
    write_text,
)


class SimulatedCrash(BaseException):
    """Simulate a killed process by bypassing the load's exception handlers."""


def make_crash_hook(crash_table):
    def crash_hook(table_name, update):
        if table_name == crash_table:
            raise SimulatedCrash

    return crash_hook


def get_step_statuses(warehouse, load_id):
    steps_df = read_log(warehouse).filter(
        f"load_id = '{load_id}' AND step_no IS NOT NULL"
    )
    return [row.status for row in steps_df.orderBy("run_no", "step_no").collect()]


def write_sources(snapshot, output_dir):
    for table in SOURCE_TABLES:
        write_csv(output_dir / f"{table}.csv", read_snapshot_rows(snapshot, table))
    return str(output_dir)


@pytest.fixture(scope="module")
def loaded(spark, awkward_snapshot, tmp_path_factory):
    """Return a warehouse refreshed from CSV files of the edge-case tables plus one malformed line."""
    base_dir = tmp_path_factory.mktemp("loaded")
    write_text(base_dir / "csv" / f"{SALES}_more.csv", "header\nmade up,cut short\n")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), catalog_prefix="loaded_")
    jobs.refresh_warehouse(
        warehouse,
        write_sources(awkward_snapshot, base_dir / "csv"),
        DEFAULT_SNAPSHOT_TIME,
    )
    return warehouse


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_csv_round_trip_preserves_rows(loaded, awkward_snapshot, table):
    source_rows = read_snapshot_rows(awkward_snapshot, table)
    assert to_multiset(loaded.view(f"bronze.{table}")) == to_multiset(
        [None if v == "" else v for v in row] for row in source_rows
    )


def test_refresh_logs_each_table_and_batch_summary(loaded):
    log_entries = {
        (row.layer, row.table_name): row for row in read_log(loaded).collect()
    }
    sales_entry = log_entries["bronze", SALES]
    assert len(log_entries) == 6 + 6 + 3 + 1
    assert all(
        row.status == "loaded" and row.seconds > 0 and row.logged_at_utc
        for row in log_entries.values()
    )
    assert log_entries.pop((None, None)).rows_written == sum(
        row.rows_written for row in log_entries.values()
    )
    assert (
        sales_entry.rows_rejected,
        sales_entry.rows_read - sales_entry.rows_written,
    ) == (1, 1)
    assert to_multiset(
        read_rejected_lines(loaded).select("source_table", "line_text")
    ) == to_multiset([(SALES, "made up,cut short")])


@pytest.fixture(scope="module")
def loaded_snapshot(loaded, tmp_path_factory):
    bronze_tables = {
        table: loaded.table(f"bronze.{table}").collect() for table in SOURCE_TABLES
    }
    return write_snapshot(tmp_path_factory.mktemp("as_loaded"), bronze_tables)


@pytest.mark.parametrize(
    "name",
    [
        "dim_customers",
        "dim_products",
        "fact_sales",
        "revenue_by_category_country_year",
        "layer_reconciliation",
        "sales_by_demographics",
        "report_products",
        "cohort_retention",
        "gold_quality_suite",
        "check_customerless_facts",
    ],
)
def test_queries_on_stored_layers_match_reference_sql(
    spark, loaded, loaded_snapshot, name
):
    assert_matches_sql(
        get_named_queries()[name](spark, str(loaded.root)),
        loaded_snapshot,
        STATEMENTS[name],
    )


def test_quality_suite_stores_violations_for_each_check(spark, loaded, loaded_snapshot):
    scorecard_df = suites.run_raw_suite(loaded, open_layers(spark, str(loaded.root)))
    for result in scorecard_df.collect():
        violations_df = loaded.view(f"quality.{result.check_name}")
        assert (
            assert_matches_sql(
                violations_df, loaded_snapshot, STATEMENTS[result.check_name]
            )
            == result.violations
        )


def test_load_audit_reports_rows_written_per_step(spark, awkward_snapshot):
    audit_df = load_audit(spark, awkward_snapshot).filter("seconds > 0")
    expected = {
        step_no: row_count
        for _, step_no, _, row_count, _ in get_expected_rows(
            awkward_snapshot, "warehouse_restart"
        )
    }
    assert dict(audit_df.select("step_no", "rows_written").collect()) == {
        **expected,
        None: sum(expected.values()),
    }


def test_accepted_and_quarantined_rows_reconcile_with_silver_sales(
    spark, warehouse, small_snapshot
):
    for _ in range(2):
        quarantine.quarantine_sales(warehouse, open_layers(spark, small_snapshot))
    accepted = to_multiset(warehouse.table(quarantine.ACCEPTED_SALES))
    quarantined = to_multiset(
        warehouse.table(quarantine.QUARANTINED_SALES).drop("reasons")
    )
    assert accepted and quarantined
    assert accepted + quarantined == to_multiset(
        get_expected_rows(small_snapshot, "silver_sales")
    )


def test_sorted_export_is_ordered_across_files(
    spark, warehouse, small_snapshot, cluster_like
):
    exports.export_sales_sorted(warehouse, open_layers(spark, small_snapshot))
    (export_dir,) = warehouse.state().files(exports.SORTED_SALES).loads()
    files = sorted(local_path(export_dir).glob("*.parquet"))
    keys = [
        key
        for file in files
        for key in pq.ParquetFile(file).read()["line_key"].to_pylist()
    ]
    assert len(files) > 1
    assert keys == list(range(1, len(read_snapshot_rows(small_snapshot, SALES)) + 1))


def test_wide_export_is_partitioned_by_year(spark, loaded, loaded_snapshot):
    exports.export_sales_wide(loaded, open_layers(spark, str(loaded.root)))
    years = {
        row[0] and str(row[0])
        for row in get_expected_rows(loaded_snapshot, "export_sales_wide")
    }
    assert None in years
    assert set(loaded.state().files(exports.WIDE_SALES).partitions()) == years


def test_max_bad_lines_applies_per_file(warehouse, awkward_snapshot, tmp_path):
    source_dir = write_sources(awkward_snapshot, tmp_path / "csv")
    for suffix in ("a", "b"):
        write_text(
            Path(source_dir) / f"{PRODUCTS}_{suffix}.csv",
            "header\n" + "made-up bad line\n" * 2,
        )
    jobs.load_bronze(warehouse, source_dir, max_bad_lines=2)
    before = warehouse.state().tables

    with pytest.raises(LoadFailed, match="has 2 bad lines") as exc_info:
        jobs.load_bronze(warehouse, source_dir, max_bad_lines=1)
    after = warehouse.state().tables
    failed_step = (
        read_log(warehouse)
        .filter(f"status = 'failed' AND table_name = '{PRODUCTS}'")
        .first()
    )
    assert get_step_statuses(warehouse, exc_info.value.load_id) == [
        "loaded",
        "failed",
        *["skipped"] * 4,
    ]
    assert {name for name in after if after[name].folders != before[name].folders} == {
        f"bronze.{CUSTOMERS}"
    }
    assert to_multiset(warehouse.table(f"bronze.{CUSTOMERS}")) == to_multiset(
        before[f"bronze.{CUSTOMERS}"].read(warehouse.spark)
    )
    assert (failed_step.error_code, failed_step.rows_rejected) == (
        "TOO_MANY_BAD_LINES",
        4,
    )


@pytest.mark.parametrize(
    ("line", "is_fatal"),
    [
        (("A", "P", 1, 0, 2024011, None, 1, -1, -(2**31)), False),
        (("A", "P", 1, 20240101, 20240101, 20240101, 1, 1, -(2**31)), True),
    ],
)
def test_strict_load_fails_only_on_fatal_sales_lines(
    warehouse, tmp_path, line, is_fatal
):
    register_snapshot(warehouse, write_snapshot(tmp_path / "raw", {SALES: [line]}))
    if is_fatal:
        with pytest.raises(LoadFailed, match="1 sales lines"):
            jobs.load_silver(warehouse, strict=True)
    else:
        jobs.load_silver(warehouse, strict=True)
    assert warehouse.view(f"silver.{SALES}").count() == (0 if is_fatal else 1)


def test_ingestion_enforces_max_string_length_per_table(spark, warehouse):
    schema = schemas.RAW_SCHEMAS[schemas.LOCATIONS]
    valid_df, too_long_df = (
        spark.createDataFrame([(text, None)], schema)
        for text in ("😀" * 50, "x" * 50 + " ")
    )
    assert (
        conform_schema(too_long_df, schema).count()
        == len(conform_schema(valid_df, schema, 50).collect())
        == 1
    )
    with pytest.raises(PySparkException, match="cid has text of over 50"):
        conform_schema(too_long_df, schema, 50).collect()

    ingest_tables(warehouse, {schemas.LOCATIONS: valid_df})
    other_tables = {
        schemas.DEMOGRAPHICS: valid_df.selectExpr(
            "cid", "date(NULL) AS bdate", "'' AS gen"
        )
    }
    with pytest.raises(TablesRejectedError, match=schemas.LOCATIONS) as exc_info:
        ingest_tables(warehouse, {schemas.LOCATIONS: too_long_df, **other_tables})
    assert exc_info.value.report.collect() == [
        (schemas.LOCATIONS, "cid", 51, 1, "refused", 0),
        (schemas.LOCATIONS, "cntry", None, 0, "refused", 0),
        (schemas.DEMOGRAPHICS, "cid", 50, 0, "accepted", 1),
        (schemas.DEMOGRAPHICS, "gen", 0, 0, "accepted", 1),
    ]
    assert (
        to_multiset(warehouse.view(f"bronze.{schemas.LOCATIONS}"))
        == to_multiset(valid_df)
        and warehouse.unused_folders() == []
    )
    assert warehouse.view(f"bronze.{schemas.DEMOGRAPHICS}").count() == 1


def test_interrupted_load_keeps_gold_consistent_and_can_be_resumed(
    spark, warehouse, small_snapshot, empty_snapshot
):
    register_snapshot(warehouse, empty_snapshot)
    jobs.load_layers(warehouse, ["silver", "gold"])
    register_snapshot(warehouse, small_snapshot)
    load_time = datetime(2025, 1, 1, 6, 30)
    with pytest.raises(SimulatedCrash):
        jobs.load_layers(
            warehouse,
            ["silver", "gold"],
            as_of=load_time,
            gate=make_crash_hook(f"silver.{SALES}"),
        )
    committed_files = warehouse.state().files(f"silver.{CUSTOMERS}")
    assert warehouse.table(f"silver.{SALES}").count() == 0

    reopened = Warehouse(spark, str(warehouse.root))
    with pytest.raises(SimulatedCrash):
        jobs.resume_load(reopened, gate=make_crash_hook("gold.fact_sales"))
    assert [reopened.view(f"gold.{name}").count() for name in schemas.GOLD_SCHEMAS] == [
        0,
        0,
        0,
    ]

    jobs.resume_load(reopened)
    assert reopened.state().files(f"silver.{CUSTOMERS}") == committed_files
    assert (
        reopened.table(f"silver.{schemas.CATEGORIES}").first().dwh_create_time
        == load_time
    )
    for name in schemas.GOLD_SCHEMAS:
        assert_matches_sql(
            reopened.view(f"gold.{name}"), small_snapshot, STATEMENTS[name]
        )
    with pytest.raises(WarehouseError, match="no unfinished load"):
        jobs.resume_load(reopened)


def test_load_fails_when_upstream_layer_is_missing(warehouse):
    with pytest.raises(LoadFailed) as exc_info:
        jobs.load_gold(warehouse)
    assert (exc_info.value.code, exc_info.value.is_due_to_data) == (
        "MISSING_TABLE",
        False,
    )
    assert get_step_statuses(warehouse, exc_info.value.load_id) == [
        "failed",
        "skipped",
        "skipped",
    ]
