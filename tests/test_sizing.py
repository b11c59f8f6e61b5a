"""Tests that task count scales with sales volume, task size stays bounded, and shuffles are minimized."""

import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starloom import schemas
from starloom.incremental.sales import merge_sales_feed
from starloom.loads import exports, jobs, silver
from starloom.loads.bronze import register_snapshot
from starloom.loads.log import read_log
from starloom.loads.queries import warehouse_restart
from starloom.operators import skew
from starloom.operators.joins import Lookup, left_join_lookups
from starloom.operators.sizing import TASK_BYTES_SETTING, bounded_tasks, task_count
from starloom.plans import star
from starloom.plans.layers import open_layers
from starloom.quality import quarantine
from starloom.reports.products import category_rollup, margin_at_order_date
from starloom.reports.publish import publish_reports
from starloom.sources.snapshot import read_table
from tests.helpers import (
    to_multiset,
    local_path,
    get_physical_plan,
    shuffled_rows,
    get_expected_rows,
    write_rows,
)
from tests.test_joins import get_max_partition_fraction

FILES = 8
LINES_PER_FILE = 12_000
PRODUCTS = 997
CUSTOMERS = 1_009
TOTAL_LINES = FILES * LINES_PER_FILE

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
NO_BROADCAST_CONF = {BROADCAST_THRESHOLD_SETTING: "-1"}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Create a synthetic snapshot with one day of sales split across equally sized files."""
    snapshot_dir = tmp_path_factory.mktemp("shop")
    master_data = {
        schemas.CUSTOMERS: [
            (n, f"K{n}", "A", "B", "S", "F", date(2020, 1, 1)) for n in range(CUSTOMERS)
        ],
        schemas.PRODUCTS: [
            (n, f"CA-TE-P{n}", "Tent", 2, "M", datetime(2020, 1, 1), None)
            for n in range(PRODUCTS)
        ],
    }
    for table in set(schemas.SOURCE_TABLES) - {schemas.SALES}:
        write_rows(snapshot_dir / f"{table}.parquet", table, master_data.get(table, ()))
    for part in range(FILES):
        order_ids = range(part * LINES_PER_FILE, (part + 1) * LINES_PER_FILE)
        lines = (
            (f"SO{n}", f"P{n % PRODUCTS}", n % CUSTOMERS, *[20240501] * 3, 5, 1, 5)
            for n in order_ids
        )
        write_rows(
            snapshot_dir / f"{schemas.SALES}.parquet" / f"{part}.parquet",
            schemas.SALES,
            lines,
        )
    return str(snapshot_dir)


@pytest.fixture
def a_file_per_task(settings, shop):
    """Default the session to two partitions and set the target task size to one sales file."""
    max_file_bytes = max(
        file.stat().st_size for file in Path(shop, f"{schemas.SALES}.parquet").iterdir()
    )
    two_partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.files.minPartitionNum": "2",
    }
    with settings({**two_partition_conf, TASK_BYTES_SETTING: str(max_file_bytes)}):
        yield


def get_shuffle_partition_counts(plan):
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan)
    ]


def read_parquet_metadata(warehouse, table_name):
    folders = map(local_path, warehouse.state().files(table_name).folders)
    return [
        pq.read_metadata(file)
        for folder in folders
        for file in folder.glob("*.parquet")
    ]


def test_lookup_shuffle_partitions_scale_with_sales_volume(
    spark, settings, shop, a_file_per_task
):
    with settings(NO_BROADCAST_CONF):
        assert get_max_partition_fraction(open_layers(spark, shop).fact_sales) < 0.2


@pytest.mark.parametrize(("most_keys", "shuffles"), [(PRODUCTS, 2), (PRODUCTS - 1, 4)])
def test_sales_are_shuffled_by_product_only_above_broadcast_key_limit(
    spark, settings, monkeypatch, shop, most_keys, shuffles
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_keys)
    with settings(
        {BROADCAST_THRESHOLD_SETTING: "1", skew.MAX_GROUP_ROWS_SETTING: "5000"}
    ):
        assert (
            len(
                get_shuffle_partition_counts(
                    get_physical_plan(open_layers(spark, shop).fact_sales)
                )
            )
            == shuffles
        )


@pytest.mark.parametrize(
    ("most_keys", "broadcasts", "shuffles"), [(CUSTOMERS, 2, 0), (CUSTOMERS - 1, 0, 3)]
)
def test_erp_joins_above_broadcast_key_limit_shuffle_each_table_once_regardless_of_byte_size(
    spark, settings, monkeypatch, shop, most_keys, broadcasts, shuffles
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_keys)
    erp_df = spark.range(CUSTOMERS).selectExpr("id", "concat('k', id) AS cid")
    demographics_df = erp_df.selectExpr(
        "cid", "make_date(1000 + id, 1, 1) AS bdate", "'Male' AS gen"
    )
    locations_df = erp_df.selectExpr("cid", "string(id) AS cntry")
    with settings({skew.MAX_GROUP_ROWS_SETTING: "100"}):
        customers_df = star.customer_attributes(
            read_table(spark, shop, schemas.CUSTOMERS), demographics_df, locations_df
        )
        plan = get_physical_plan(customers_df)
        assert (
            plan.count("BroadcastExchange"),
            len(get_shuffle_partition_counts(plan)),
        ) == (broadcasts, shuffles)
        expected = [(n, date(1000 + n, 1, 1), str(n)) for n in range(CUSTOMERS)]
        assert to_multiset(
            customers_df.select("customer_id", "birthdate", "country")
        ) == to_multiset(expected)


@pytest.mark.parametrize(("row_copies", "table_copies"), [(1, 1), (30, 1), (1, 30)])
def test_lookups_too_large_to_broadcast_preserve_null_duplicate_and_hot_keys(
    spark, settings, row_copies, table_copies
):
    def make_keyed_df(hot_key_rows, value_column):
        key_expr = f"CASE WHEN id < {hot_key_rows} THEN 0 WHEN id < 98 THEN id div 2 END AS key"
        return spark.range(100).selectExpr(key_expr, f"id AS {value_column}")

    left_df = make_keyed_df(row_copies, "n")
    first_df = make_keyed_df(table_copies, "a").filter("a < 90")
    second_df = make_keyed_df(1, "b")
    lookups = [
        Lookup(df, F.col("key"), F.col("key"), df.columns[1:], max_broadcast_rows=50)
        for df in (first_df, second_df)
    ]
    with settings({skew.MAX_GROUP_ROWS_SETTING: "10"}):
        enriched_df = left_join_lookups(left_df, *lookups)
        assert not re.search(
            r"BroadcastHashJoin \[_key.*LeftOuter", get_physical_plan(enriched_df)
        )
        assert to_multiset(enriched_df) == to_multiset(
            left_df.join(first_df, "key", "left").join(second_df, "key", "left")
        )


def test_lookup_without_output_columns_broadcasts_only_duplicate_keys(
    spark, settings, monkeypatch
):
    broadcast_row_counts = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    products_df = spark.range(PRODUCTS + 1).selectExpr(f"id % {PRODUCTS} AS key")
    with settings({skew.MAX_GROUP_ROWS_SETTING: "500"}):
        joined_df = left_join_lookups(
            spark.range(5_000), Lookup(products_df, F.col("key"), F.col("id"), [])
        )
        assert to_multiset(joined_df) == to_multiset((n,) for n in [0, *range(5_000)])
    assert max(broadcast_row_counts) == 2


def test_hot_key_is_salted_even_when_its_rows_share_an_input_partition(spark, settings):
    skewed_df = spark.range(0, 12_000, numPartitions=2).selectExpr(
        "if(id < 6000, -1, id) AS key", "id AS n"
    )
    presence_lookup = Lookup.presence(
        spark.range(-1, 12_000), F.col("id"), F.col("key"), "known"
    )
    with settings(
        {
            **NO_BROADCAST_CONF,
            skew.MAX_GROUP_ROWS_SETTING: "500",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        enriched_df = left_join_lookups(skewed_df, presence_lookup, spread_by="n")
        assert get_max_partition_fraction(enriched_df) < 0.35
        assert to_multiset(enriched_df) == to_multiset(
            (*row, True) for row in skewed_df.collect()
        )


def test_bounded_tasks_restores_config_only_when_outermost_context_exits(
    spark, shop, a_file_per_task
):
    sales_df = read_table(spark, shop, schemas.SALES)
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), bounded_tasks(sales_df):
        with bounded_tasks(sales_df):
            pass
        assert skew.shuffle_partition_count(sales_df) == FILES
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
    assert task_count(spark.createDataFrame([(1,)], "n int")) == 1


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, settings, warehouse, chosen, codec
):
    with settings(chosen), warehouse.update() as update:
        update.replace("demo.numbers", spark.range(0, 9, numPartitions=1))
    assert [
        metadata.row_group(0).column(0).compression
        for metadata in read_parquet_metadata(warehouse, "demo.numbers")
    ] == [codec]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of Parquet writes and return a function that filters them by path substring."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return lambda substring: [plan for path, plan in plans.items() if substring in path]


def test_product_report_uses_enough_shuffle_partitions(
    spark, warehouse, shop, a_file_per_task, written_plans
):
    publish_reports(warehouse, open_layers(spark, shop), ["gold.report_products"])
    (plan,) = written_plans("gold/report_products")
    assert min(get_shuffle_partition_counts(plan)) >= FILES
    assert to_multiset(
        warehouse.table("gold.report_products").groupBy().sum("orders", "buyers")
    ) == to_multiset([(TOTAL_LINES, TOTAL_LINES)])


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_wide_export_bounds_partition_size(
    spark, settings, warehouse, shop, a_file_per_task, joins
):
    with settings(joins):
        exports.export_sales_wide(warehouse, open_layers(spark, shop))
    row_counts = [
        metadata.num_rows
        for metadata in read_parquet_metadata(warehouse, exports.WIDE_SALES)
    ]
    assert sum(row_counts) == TOTAL_LINES and max(row_counts) < TOTAL_LINES * 0.2


def test_margin_calculation_bounds_partition_size(
    spark, settings, shop, a_file_per_task
):
    with settings(NO_BROADCAST_CONF):
        margins_df = margin_at_order_date(open_layers(spark, shop))
        assert get_max_partition_fraction(margins_df) < 0.2
        assert to_multiset(margins_df.groupBy("margin").count()) == to_multiset(
            [(3, TOTAL_LINES)]
        )


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_sales_quarantine_bounds_partition_size(
    spark, settings, warehouse, shop, a_file_per_task, joins
):
    with settings(joins):
        quarantine.quarantine_sales(warehouse, open_layers(spark, shop))
    row_counts = [
        metadata.num_rows
        for metadata in read_parquet_metadata(warehouse, quarantine.ACCEPTED_SALES)
    ]
    assert sum(row_counts) == TOTAL_LINES and max(row_counts) < TOTAL_LINES * 0.2


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_monthly_report_uses_enough_shuffle_partitions_for_single_month(
    spark, settings, warehouse, shop, a_file_per_task, written_plans, joins
):
    with settings(joins):
        publish_reports(
            warehouse, open_layers(spark, shop), ["gold.report_sales_monthly"]
        )
    (plan,) = written_plans("gold/report_sales_monthly")
    assert min(get_shuffle_partition_counts(plan)) >= FILES
    expected = [
        (date(2024, 5, 1), TOTAL_LINES, CUSTOMERS, TOTAL_LINES, 5 * TOTAL_LINES)
    ]
    assert to_multiset(warehouse.table("gold.report_sales_monthly")) == to_multiset(
        expected
    )


@pytest.fixture
def written_frames(monkeypatch):
    """Capture every DataFrame written to Parquet during the test."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        captured_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_dfs


def test_category_rollup_uses_enough_shuffle_partitions(
    spark, shop, a_file_per_task, written_plans
):
    category_rollup(open_layers(spark, shop))
    (plan,) = (plan for plan in written_plans("stage") if "Expand" in plan)
    assert min(get_shuffle_partition_counts(plan)) >= FILES


def test_category_rollup_shuffles_each_line_once(spark, shop, written_frames):
    rollup_df = category_rollup(open_layers(spark, shop))
    (totals_df,) = (df for df in written_frames if "orders" in df.columns)
    assert shuffled_rows(totals_df) < TOTAL_LINES * 1.2
    assert to_multiset(
        rollup_df.groupBy("depth").sum("orders", "revenue")
    ) == to_multiset((n, TOTAL_LINES, 5 * TOTAL_LINES) for n in range(4))


def test_interrupted_and_resumed_loads_skip_shuffle_when_sales_files_are_large_enough(
    spark, shop, a_file_per_task, written_plans
):
    summary_df = warehouse_restart(spark, shop).filter(
        F.col("table_name") == f"silver.{schemas.SALES}"
    )
    assert to_multiset(summary_df.select("run_no", "row_count")) == to_multiset(
        [(2, TOTAL_LINES)]
    )
    assert [
        get_shuffle_partition_counts(plan)
        for plan in written_plans(f"silver/{schemas.SALES}")
    ] == [[], []]


def test_sales_are_rebalanced_by_month_to_avoid_small_files(
    warehouse, monkeypatch, shop, a_file_per_task, written_plans
):
    monkeypatch.setattr(silver, "MIN_LINES_PER_FILE", LINES_PER_FILE + 1)
    register_snapshot(warehouse, shop)
    silver.load_if_missing(warehouse, schemas.SALES, datetime(2025, 1, 1))
    assert warehouse.table(f"silver.{schemas.SALES}").count() == TOTAL_LINES
    (plan,) = written_plans(f"silver/{schemas.SALES}")
    assert "REBALANCE" in plan


@pytest.mark.parametrize("snapshot", ["awkward_snapshot", "empty_snapshot"])
def test_load_logs_accurate_row_counts_without_rescanning_tables(
    spark, request, monkeypatch, warehouse, snapshot
):
    register_snapshot(warehouse, request.getfixturevalue(snapshot))
    dataframe_cls = type(spark.range(0))
    count_calls = []
    original_count = dataframe_cls.count
    with monkeypatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "count",
            lambda df: count_calls.append(df.columns) or original_count(df),
        )
        jobs.load_layers(warehouse, ["silver", "gold"])
    assert count_calls == [schemas.RAW_SCHEMAS[schemas.CUSTOMERS].names]

    steps = read_log(warehouse).dropna(subset=["table_name"]).collect()
    assert len(steps) == 9
    for step in steps:
        assert (
            step.rows_written
            == warehouse.table(f"{step.layer}.{step.table_name}").count()
        )
        if step.layer == "silver":
            assert (
                step.rows_read == warehouse.table(f"bronze.{step.table_name}").count()
            )


def test_merge_scans_existing_sales_for_matches_once(
    spark, warehouse, awkward_snapshot, cluster_like, written_plans
):
    register_snapshot(warehouse, awkward_snapshot)
    merge_sales_feed(
        warehouse,
        read_table(spark, awkward_snapshot, schemas.SALES_FEED),
        datetime(2025, 1, 1),
    )
    assert (
        sum(
            bool(re.search(r"dwh_order#\d+ >= ", plan))
            for plan in written_plans("stage")
        )
        == 1
    )
    merged_df = warehouse.table(f"silver.{schemas.SALES}", schemas.EXTRACT_DATE)
    assert to_multiset(merged_df) == to_multiset(
        get_expected_rows(awkward_snapshot, "merge_sales_feed")
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_hot_key_detection_does_not_shuffle_other_keys(
    spark, settings, written_frames, kind
):
    key_expr = f"CAST(CASE id % 10 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS {kind}) AS key"
    skewed_df = spark.range(0, TOTAL_LINES, numPartitions=4).selectExpr(key_expr)
    with settings({skew.MAX_GROUP_ROWS_SETTING: "4000"}):
        hot_keys_df = skew.find_hot_keys(skewed_df, ["key"])
    assert to_multiset(hot_keys_df.selectExpr("int(key)", "_pieces")) == to_multiset(
        [(-1, 3), (None, 3)]
    )
    assert sum(map(shuffled_rows, written_frames)) < TOTAL_LINES / 100


@pytest.mark.parametrize(
    "key", ["int(n)", "string(n)", "array(n)", "binary(string(n))"]
)
def test_only_keys_above_row_limit_are_hot_regardless_of_type(spark, settings, key):
    skewed_df = spark.range(100).selectExpr(
        "CASE WHEN id < 11 THEN -1 WHEN id < 21 THEN -2 ELSE id END AS n"
    )
    keyed_df = skewed_df.withColumn("key", F.expr(key))
    with settings({skew.MAX_GROUP_ROWS_SETTING: "10"}):
        assert skew.find_hot_keys(keyed_df, ["key"]).collect() == [
            (keyed_df.first().key, 2)
        ]
        assert skew.find_hot_keys(keyed_df.filter("n > 100"), ["key"]) is None


def test_single_column_hot_key_detection_materializes_only_hot_keys(
    spark, settings, written_frames
):
    skewed_df = spark.range(100).selectExpr("if(id < 50, -1, id) AS key")
    with settings({skew.MAX_GROUP_ROWS_SETTING: "10"}):
        assert to_multiset(
            skew.find_hot_keys(skewed_df, ["key"]).select("key")
        ) == to_multiset([(-1,)])
    assert [df.columns for df in written_frames] == [["key", "_pieces"]]
