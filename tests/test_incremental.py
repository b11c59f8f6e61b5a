"""Tests that incremental merges are idempotent and independent of extract order and batching."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import schemas
from starloom.errors import LoadFailed, OutdatedStarWarning
from starloom.incremental import customers, daily, keys, products, sales, upsert
from starloom.incremental.compaction import compact_table
from starloom.loads import jobs
from starloom.loads.bronze import register_snapshot
from starloom.loads.log import read_log
from starloom.loads.silver import load_if_missing
from starloom.operators.ranges import build_range_filter
from starloom.plans.layers import open_layers
from starloom.plans.silver import cleanse_sales
from starloom.sources.snapshot import DEFAULT_SNAPSHOT_TIME, read_table
from tests.helpers import (
    STATEMENTS,
    to_multiset,
    get_physical_plan,
    run_sql,
    get_expected_rows,
)

EARLY = "extract_dt < '2025-01-05'"
LATE = "extract_dt >= '2025-01-05'"


@pytest.mark.parametrize(
    ("merge", "feed_name", "table", "rejected"),
    [
        (customers.merge_customer_feed, schemas.CUSTOMER_FEED, customers.TABLE, None),
        (
            products.merge_product_feed,
            schemas.PRODUCT_FEED,
            products.TABLE,
            "prd_id IS NULL OR prd_key IS NULL",
        ),
        (
            sales.merge_sales_feed,
            schemas.SALES_FEED,
            sales.TABLE,
            "sls_ord_num IS NULL",
        ),
    ],
)
def test_merge_handles_out_of_order_and_duplicate_extracts(
    spark, warehouse, awkward_snapshot, merge, feed_name, table, rejected
):
    register_snapshot(warehouse, awkward_snapshot)
    feed_df = read_table(spark, awkward_snapshot, feed_name)
    for batch_df in (feed_df.filter(LATE), feed_df, feed_df.filter(EARLY)):
        merge(warehouse, batch_df, DEFAULT_SNAPSHOT_TIME)

    columns, expected = run_sql(awkward_snapshot, STATEMENTS[merge.__name__])
    assert to_multiset(
        warehouse.table(table, schemas.EXTRACT_DATE).select(*dict(columns))
    ) == to_multiset(expected)
    if rejected:
        assert to_multiset(warehouse.table(f"quarantine.{feed_name}")) == to_multiset(
            feed_df.filter(rejected)
        )


def test_customer_merge_updates_only_affected_timestamps_and_partitions(
    spark, warehouse, awkward_snapshot
):
    register_snapshot(warehouse, awkward_snapshot)
    load_if_missing(warehouse, schemas.CUSTOMERS, DEFAULT_SNAPSHOT_TIME)
    before = warehouse.state().files(customers.TABLE).partitions()
    feed_df = read_table(spark, awkward_snapshot, schemas.CUSTOMER_FEED).filter(
        "cst_id = 77"
    )
    for day in (2, 3):
        customers.merge_customer_feed(warehouse, feed_df, datetime(2025, 1, day))

    after = warehouse.state().files(customers.TABLE).partitions()
    updated_df = warehouse.table(customers.TABLE).filter("day(dwh_create_time) > 1")
    assert to_multiset(updated_df.select("cst_id", "dwh_create_time")) == to_multiset(
        [(77, datetime(2025, 1, 2))]
    )
    assert len(before) > 1 and [
        partition for partition in after if after[partition] != before[partition]
    ] == ["0"]


def test_failed_merge_leaves_table_unchanged(spark, warehouse, awkward_snapshot):
    register_snapshot(warehouse, awkward_snapshot)
    load_if_missing(warehouse, schemas.SALES, DEFAULT_SNAPSHOT_TIME)
    feed_df = read_table(spark, awkward_snapshot, schemas.SALES_FEED)
    failing_df = feed_df.withColumn(
        "sls_price", F.expr("int(raise_error('made-up fault'))")
    )
    with pytest.raises(PySparkException):
        sales.merge_sales_feed(warehouse, failing_df, DEFAULT_SNAPSHOT_TIME)
    assert to_multiset(warehouse.view(sales.TABLE)) == to_multiset(
        get_expected_rows(awkward_snapshot, "silver_sales")
    )


def test_restated_order_moves_between_months_and_propagates_to_gold(
    spark, warehouse, empty_snapshot
):
    def merge_and_refresh(extract_time, *lines):
        rows = [
            (order, "P", 1, day, day, day, price, 1, price, extract_time.date())
            for order, day, price in lines
        ]
        feed_df = spark.createDataFrame(rows, schemas.FEED_SCHEMAS[schemas.SALES_FEED])
        sales.merge_sales_feed(warehouse, feed_df, extract_time)
        return sales.refresh_monthly_summary(warehouse)

    register_snapshot(warehouse, empty_snapshot)
    jobs.load_silver(warehouse)
    assert merge_and_refresh(
        datetime(2025, 1, 1), ("A", 20240105, 5), ("B", 20240205, 7)
    ) == {"2024-01-01", "2024-02-01"}
    assert merge_and_refresh(datetime(2025, 1, 2), ("a ", 0, 6)) == {"2024-01-01", None}
    assert sales.refresh_monthly_summary(warehouse) == set()

    summary_df = warehouse.table(sales.MONTHLY_SUMMARY).selectExpr(
        "string(order_month)", "revenue"
    )
    assert dict(summary_df.collect()) == {"2024-02-01": 7, None: 6}
    jobs.load_gold(warehouse)
    assert to_multiset(
        warehouse.table("gold.fact_sales").select("order_number", "price")
    ) == to_multiset([("a", 6), ("B", 7)])


def merge_lines(warehouse, *orders):
    """Merge one extract containing a May 2024 sales line for each (order number, price) pair."""
    rows = [
        (order, "P", 1, 20240501, 0, 0, price, 1, price, date(2025, 1, 2))
        for order, price in orders
    ]
    feed_df = warehouse.spark.createDataFrame(
        rows, schemas.FEED_SCHEMAS[schemas.SALES_FEED]
    ).coalesce(1)
    sales.merge_sales_feed(warehouse, feed_df, DEFAULT_SNAPSHOT_TIME)


def test_merge_excludes_rejected_rows_and_quarantines_them_across_batches(
    warehouse, small_snapshot
):
    register_snapshot(warehouse, small_snapshot)
    with pytest.raises(LoadFailed):
        jobs.load_silver(warehouse, strict=True)
    for batch in (
        [(None, 1)],
        [("A", 2), (None, 3), (None, 3)],
        [(None, 1), (None, 3), (None, 3)],
    ):
        merge_lines(warehouse, *batch)
    assert warehouse.view(sales.TABLE).select("sls_price").collect() == [(2,)]
    assert to_multiset(
        warehouse.table(f"quarantine.{schemas.SALES_FEED}").select("sls_price")
    ) == {(1,): 1, (3,): 2}


def test_first_merge_rewrites_only_affected_partitions_and_reload_logs_discarded_rows(
    warehouse, small_snapshot
):
    register_snapshot(warehouse, small_snapshot)
    jobs.load_silver(warehouse)
    before = warehouse.state().files(sales.TABLE).partitions()
    orders = warehouse.table(sales.TABLE, sales.MONTH, sales.ORDER_KEY).groupBy(
        sales.ORDER_KEY
    )
    existing_order = (
        orders.agg(F.expr("bool_and(order_month <=> '2022-03-01') AS fits"))
        .filter("fits")
        .first()[0]
    )
    merge_lines(warehouse, (existing_order, 5), ("NEW", 6))
    after = warehouse.state().files(sales.TABLE).partitions()
    assert len(before) > 40
    assert {month for month in after if after[month] != before[month]} == {
        "2022-03-01",
        "2024-05-01",
    }

    jobs.load_silver(warehouse)
    discard_counts_df = (
        read_log(warehouse)
        .filter("rows_discarded > 0")
        .select("table_name", "rows_discarded")
    )
    assert dict(discard_counts_df.collect()) == {schemas.SALES: 2, None: 2}


def test_range_filter_stays_selective_with_outlier_keys_and_is_pushed_down(
    spark, tmp_path
):
    spark.range(100_000).selectExpr("printf('SO%06d', id) AS key").write.parquet(
        str(tmp_path / "all")
    )
    table_df = spark.read.parquet(str(tmp_path / "all"))
    keys_df = table_df.filter("key >= 'SO099000' OR key IN ('SO000007', 'SO050000')")
    filtered_df = table_df.filter(
        build_range_filter(
            keys_df.union(spark.sql("VALUES (NULL), (''), ('é😀')")), "key"
        )
    )
    assert to_multiset(filtered_df) == to_multiset(
        keys_df
    ) and "GreaterThanOrEqual(key" in get_physical_plan(filtered_df)
    assert table_df.filter(build_range_filter(keys_df.limit(0), "key")).isEmpty()


def test_star_schema_is_flagged_stale_until_daily_update_rebuilds_it(
    spark, warehouse, awkward_snapshot
):
    def get_changed_sources():
        return [
            row.source_table
            for row in warehouse.view("gold.star_status")
            .filter("NOT is_current")
            .collect()
        ]

    register_snapshot(warehouse, awkward_snapshot)
    jobs.load_layers(warehouse, ["silver", "gold"], as_of=DEFAULT_SNAPSHOT_TIME)
    feeds = {
        name: read_table(spark, awkward_snapshot, name)
        for name in daily.MERGE_FUNCTIONS
    }
    customers.merge_customer_feed(
        warehouse, feeds[schemas.CUSTOMER_FEED].filter(LATE), DEFAULT_SNAPSHOT_TIME
    )
    with pytest.warns(OutdatedStarWarning, match=customers.TABLE):
        open_layers(spark, str(warehouse.root)).sales_with()
    assert get_changed_sources() == [customers.TABLE]

    daily.apply_feeds(warehouse, feeds, DEFAULT_SNAPSHOT_TIME)
    assert get_changed_sources() == []
    expected = get_expected_rows(awkward_snapshot, "warehouse_apply_feeds")
    assert to_multiset(warehouse.view("gold.fact_sales")) == to_multiset(
        row[:9] for row in expected
    )


def test_incremental_surrogate_keys_and_late_arriving_customers_match_full_load(
    spark, warehouse, small_snapshot
):
    feed_df = read_table(spark, small_snapshot, schemas.CUSTOMER_FEED)
    sales_df = cleanse_sales(read_table(spark, small_snapshot, schemas.SALES))
    keys.assign_customer_keys(
        warehouse, read_table(spark, small_snapshot, schemas.CUSTOMERS)
    )
    keys.store_keyed_sales(warehouse, sales_df)
    (settled_dir,) = warehouse.state().files(keys.KEYED_SALES).partitions()["settled"]
    for batch_df in (feed_df.filter("day(extract_dt) < 15"), feed_df, feed_df):
        keys.assign_customer_keys(warehouse, batch_df)
        keys.resolve_late_arriving_customers(warehouse)

    keyed_sales_df = warehouse.table(keys.KEYED_SALES)
    assert to_multiset(warehouse.table(keys.KEY_MAP)) == to_multiset(
        get_expected_rows(small_snapshot, "stable_customer_keys")
    )
    assert to_multiset(
        keys.summarize_late_arriving_customers(keyed_sales_df)
    ) == to_multiset(get_expected_rows(small_snapshot, "late_customer_repair"))
    assert to_multiset(keyed_sales_df.select(*sales_df.columns)) == to_multiset(
        sales_df
    )
    assert settled_dir in warehouse.state().files(keys.KEYED_SALES).folders


def test_partition_filter_prunes_partitions(warehouse, small_snapshot):
    register_snapshot(warehouse, small_snapshot)
    load_if_missing(warehouse, schemas.SALES, DEFAULT_SNAPSHOT_TIME)
    df = warehouse.table(sales.TABLE, sales.MONTH).filter(
        upsert.build_partition_filter(sales.MONTH, ["2024-03-01", None])
    )
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("part", 3)])
def test_compaction_preserves_rows_and_reduces_directory_count(
    spark, warehouse, partition_by, folders
):
    df = spark.range(9).selectExpr("id", "nullif(int(id % 3), 0) AS part")
    with warehouse.update() as update:
        update.replace("demo.scattered", df, partition_by)
        update.append("demo.scattered", df.filter("id < 2"))
    before = to_multiset(warehouse.table("demo.scattered"))
    version = warehouse.state().files("demo.scattered").version
    compact_table(warehouse, "demo.scattered")
    assert to_multiset(warehouse.view("demo.scattered")) == before
    assert len(warehouse.state().files("demo.scattered").folders) == folders
    assert warehouse.state().files("demo.scattered").version == version
