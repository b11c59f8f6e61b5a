"""Tests that streaming results are consistent regardless of arrival order, restarts and replays."""

import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starloom.errors import WarehouseError
from starloom.loads import jobs
from starloom.plans.layers import open_layers
from starloom.schemas import CUSTOMERS, SALES, SALES_FEED, SOURCE_TABLES
from starloom.sources.catalog import outdated_star_sources
from starloom.sources.scratch import get_scratch_root
from starloom.sources.snapshot import read_table, stream_table
from starloom.streaming import customers, sales
from tests.helpers import (
    STATEMENTS,
    to_multiset,
    local_path,
    run_sql,
    shuffled_rows,
    read_snapshot_rows,
    write_rows,
    write_text,
)


def facts(warehouse, rows, snapshot):
    if "gold.dim_products" not in warehouse.state().tables:
        layers = open_layers(warehouse.spark, snapshot)
        with warehouse.update() as update:
            update.replace("gold.dim_products", layers.dim_products)
            update.replace("gold.dim_customers", layers.dim_customers)
    return sales.append_facts(warehouse, rows)


def fault_counts(warehouse, rows, snapshot):
    return sales.monitor_quality(
        warehouse, rows, read_table(warehouse.spark, snapshot, CUSTOMERS)
    )


JOBS = {
    "stream_fact_sales": (SALES, facts),
    "stream_quality_monitor": (SALES_FEED, fault_counts),
    "stream_daily_sales": (
        SALES,
        lambda warehouse, rows, _: sales.total_daily_sales(warehouse, rows),
    ),
    "stream_dedup_sales": (
        SALES_FEED,
        lambda warehouse, rows, _: sales.deduplicate_sales(warehouse, rows),
    ),
    "stream_latest_customers": (
        CUSTOMERS,
        lambda warehouse, rows, _: customers.keep_customers_current(warehouse, rows),
    ),
}


def crash(*_):
    raise RuntimeError("made-up crash")


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_written_exactly_once_across_crashes(
    spark, warehouse, awkward_snapshot, tmp_path, monkeypatch, name
):
    table, build_job = JOBS[name]
    rows = read_snapshot_rows(awkward_snapshot, table)
    random.Random(1).shuffle(rows)

    def write_part_and_build_job(part):
        write_rows(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
        )
        return build_job(
            warehouse,
            stream_table(spark, str(tmp_path), table, bytes_per_batch=1),
            awkward_snapshot,
        )

    # The first run crashes before its batch is committed. The second crashes after the warehouse
    # commit but before Spark records the batch in its checkpoint.
    job = write_part_and_build_job(0)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replace(
            job, apply=lambda update, batch_df: crash(job.apply(update, batch_df))
        ).catch_up()
    assert warehouse.table(job.table).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(
            warehouse,
            "advance",
            lambda state, advance=warehouse.advance: crash(advance(state)),
        )
        job.catch_up()
    assert not warehouse.table(job.table).isEmpty()

    write_part_and_build_job(1)
    result_df = write_part_and_build_job(2).catch_up()
    if name == "stream_latest_customers":
        result_df = customers.read_streamed_customers(warehouse)
    columns, expected = run_sql(awkward_snapshot, STATEMENTS[name])
    assert to_multiset(result_df.select(*dict(columns))) == to_multiset(expected)


def test_csv_files_are_ingested_once_and_malformed_lines_are_quarantined(
    warehouse, tmp_path
):
    valid_line = "A,P,1,20240101,20240102,20240103,5,1,5"
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    job = sales.ingest_sales(warehouse, str(landing_dir))
    assert job.catch_up().count() == 0

    write_text(
        landing_dir / f"{SALES}_1.csv",
        f"header\r\n{valid_line}\r\n{valid_line}\r\nmade-up bad line\r\n",
    )
    write_text(landing_dir / f"{CUSTOMERS}_1.csv", "header\nof another table\n")
    assert job.catch_up().count() == 2

    query = job.follow("100 milliseconds")
    write_text(tmp_path / "upload.csv", f"header\n{valid_line}\n")
    (tmp_path / "upload.csv").rename(landing_dir / f"{SALES}_2.csv")
    query.processAllAvailable()
    query.stop()
    assert job.catch_up().count() == 3
    assert to_multiset(
        warehouse.table(f"quarantine.{SALES}").select("line_text")
    ) == to_multiset([("made-up bad line",)])


def test_batch_loads_and_streams_share_one_warehouse(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "in box+100% [é]"

    def write_order_file(order_number, suffix="csv"):
        write_text(
            landing_dir / f"{SALES}_{order_number}.{suffix}",
            f"header\n{order_number},P,1,20240101,0,0,5,1,5\n",
        )

    def get_order_numbers(*tables):
        (order_numbers,) = {
            "".join(sorted(row[0] for row in warehouse.view(table).collect()))
            for table in tables
        }
        return order_numbers

    for table in SOURCE_TABLES:
        write_text(landing_dir / f"{table}.csv", "header")
    write_order_file("A")
    csv_job = sales.sync_warehouse(warehouse, str(landing_dir))
    write_order_file("B")
    write_order_file("X", suffix="csv.tmp")
    csv_job.catch_up()
    assert get_order_numbers(sales.RAW_SALES, sales.CLEANSED_SALES, sales.FACT) == "AB"
    assert outdated_star_sources(warehouse.state().tables) == []

    write_rows(
        tmp_path / f"{SALES}.parquet" / "1.parquet",
        SALES,
        [("C", "P", 1, 20240101, 0, 0, 5, 1, 5)],
    )
    write_rows(
        tmp_path / f"{CUSTOMERS}.parquet",
        CUSTOMERS,
        [(1, "K1", " Ada", "Lee", "S", "F", date(2024, 1, 1))],
    )
    facts_job = sales.append_facts(warehouse, stream_table(spark, str(tmp_path), SALES))
    customers_job = customers.keep_customers_current(
        warehouse, stream_table(spark, str(tmp_path), CUSTOMERS)
    )
    facts_job.catch_up()
    customers_job.catch_up()
    jobs.load_gold(warehouse)
    facts_job.catch_up()
    assert get_order_numbers(sales.CLEANSED_SALES, sales.FACT) == "ABC"
    assert to_multiset(
        open_layers(spark, str(warehouse.root))
        .sales_with("first_name")
        .select("first_name")
    ) == {("Ada",): 3}

    # A full refresh reloads the files in the landing directory and discards rows from other sources.
    write_order_file("D")
    jobs.refresh_warehouse(warehouse, str(landing_dir))
    write_order_file("E")
    csv_job.catch_up()
    customers_job.catch_up()
    with pytest.raises(WarehouseError, match="was replaced"):
        facts_job.catch_up()
    facts_job.rewind()
    facts_job.catch_up()
    assert get_order_numbers(sales.CLEANSED_SALES, sales.FACT) == "ABCDE"
    assert customers.read_streamed_customers(warehouse).select(
        "cst_firstname", "rows_seen"
    ).collect() == [("Ada", 1)]


def test_batch_shuffle_size_does_not_grow_with_stored_row_count(spark, cluster_like):
    batch_df = spark.range(-5, 5)
    filtered_dfs = [
        sales.filter_undelivered_lines(batch_df, 10, spark.range(stored_count))
        for stored_count in (100, 100_000)
    ]
    assert [shuffled_rows(df) for df in filtered_dfs] == [15, 15]
    assert to_multiset(filtered_dfs[1]) == to_multiset(spark.range(-5, 0))


def test_views_are_published_once_across_multiple_batches(
    spark, warehouse, awkward_snapshot, tmp_path, monkeypatch
):
    for part, row in enumerate(read_snapshot_rows(awkward_snapshot, SALES_FEED)[:3]):
        write_rows(
            tmp_path / f"{SALES_FEED}.parquet" / f"{part}.parquet", SALES_FEED, [row]
        )
    job = sales.deduplicate_sales(
        warehouse, stream_table(spark, str(tmp_path), SALES_FEED, 1)
    )
    published_tables = []
    monkeypatch.setattr(warehouse, "publish", published_tables.extend)
    job.catch_up()
    assert warehouse.state().marks[f"stream/{job.table}"][
        "batch_id"
    ] == 2 and published_tables == [job.table]


def test_batches_clean_up_intermediate_tables(spark, warehouse, awkward_snapshot):
    initial_staging_dirs = get_scratch_root(spark).glob("stage-*")
    result_df = sales.deduplicate_sales(
        warehouse, stream_table(spark, awkward_snapshot, SALES_FEED)
    ).catch_up()
    assert result_df.count() > 0
    assert get_scratch_root(spark).glob("stage-*") == initial_staging_dirs


def test_stream_rejects_checkpoint_with_mismatched_query_id(
    spark, warehouse, awkward_snapshot
):
    job = sales.total_daily_sales(
        warehouse, stream_table(spark, awkward_snapshot, SALES)
    )
    write_text(
        local_path(warehouse.root) / "_streams" / job.table / "metadata",
        '{"id": "new"}',
    )
    with warehouse.update() as update:
        update.mark(f"stream/{job.table}", {"query_id": "old", "batch_id": 5})
    with pytest.raises(WarehouseError, match="checkpoint"):
        job.write_batch(spark.range(0), 0)
