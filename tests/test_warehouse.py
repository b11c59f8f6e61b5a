"""Tests that warehouse table updates are atomic."""

from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starloom.errors import WarehouseError
from starloom.sources.catalog import STAR_TABLES
from starloom.sources.scratch import materialize, get_scratch_root
from starloom.sources.warehouse import Warehouse
from tests.helpers import to_multiset, get_physical_plan

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def write_table(warehouse, table_name, df, **options):
    with warehouse.update() as update:
        update.replace(table_name, df, **options)


def test_replaced_table_remains_readable_by_existing_readers(spark, warehouse):
    write_table(warehouse, "demo.numbers", spark.range(3))
    previous_df = warehouse.table("demo.numbers")
    previous_folders = warehouse.state().files("demo.numbers").loads()
    write_table(warehouse, "demo.numbers", spark.range(5))

    assert previous_df.count() == 3
    assert spark.sql("SELECT count(*) FROM demo.numbers").first()[0] == 5
    assert Warehouse(spark, str(warehouse.root)).table("demo.numbers").count() == 5
    assert set(warehouse.unused_folders()) == previous_folders


def test_failed_update_rolls_back_and_leaves_no_orphan_folders(spark, warehouse):
    write_table(warehouse, "demo.first", spark.range(3))
    with pytest.raises(PySparkException), warehouse.update() as update:
        update.replace("demo.first", spark.range(9))
        assert (
            update.table("demo.first").count(),
            warehouse.table("demo.first").count(),
        ) == (9, 3)
        update.replace(
            "demo.second",
            spark.range(1, numPartitions=1).selectExpr("int(raise_error('x'))"),
        )

    assert list(warehouse.state().tables) == ["demo.first"]
    assert warehouse.view("demo.first").count() == 3
    assert warehouse.unused_folders() == []


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    conflicting_update = warehouse.update()
    independent_update = warehouse.update()
    conflicting_update.replace("demo.shared", spark.range(1))
    independent_update.replace("demo.other", spark.range(2))
    write_table(Warehouse(spark, str(warehouse.root)), "demo.shared", spark.range(3))

    independent_update.commit()
    with pytest.raises(WarehouseError, match="demo.shared"):
        conflicting_update.commit()
    assert (
        warehouse.table("demo.shared").count(),
        warehouse.table("demo.other").count(),
    ) == (3, 2)


def test_replace_partitions_leaves_other_partitions_unchanged(spark, warehouse):
    schema = "month date, n int"
    df = spark.createDataFrame([(MAY, 1), (JUNE, 2), (None, 3)], schema)
    write_table(warehouse, "demo.months", df, partition_by="month")
    original_may_partition = (
        warehouse.state().files("demo.months").partitions()[str(MAY)]
    )
    with warehouse.update() as update:
        update.replace_partitions(
            "demo.months", [JUNE, None], spark.createDataFrame([(None, 4)], schema)
        )

    assert to_multiset(warehouse.table("demo.months")) == to_multiset(
        [(MAY, 1), (None, 4)]
    )
    assert to_multiset(warehouse.view("demo.months")) == to_multiset(
        [(MAY, 1), (None, 4)]
    )
    assert (
        warehouse.state().files("demo.months").partitions()[str(MAY)]
        == original_may_partition
    )


def commit_star_schema(warehouse, key):
    """Commit a star schema with one sale of product 7 to customer 7, using `key` as both surrogate keys."""
    update = warehouse.update()
    for table_name, schema in STAR_TABLES.items():
        values = {
            "product_key": key,
            "customer_key": key,
            "product_id": 7,
            "customer_id": 7,
        }
        columns = (
            f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
        update.replace(
            table_name, warehouse.spark.range(1, numPartitions=1).selectExpr(*columns)
        )
    update.commit()


def test_star_schema_stays_consistent_when_publish_is_interrupted(
    spark, warehouse, monkeypatch
):
    commit_star_schema(warehouse, key=100)
    warehouse.publish()
    original_sql, seen_keys = spark.sql, []
    for max_statements in range(7):
        statement_counter = iter(range(max_statements))
        commit_star_schema(warehouse, key=max_statements)
        with monkeypatch.context() as patch, suppress(StopIteration, RuntimeError):
            patch.setattr(
                spark,
                "sql",
                lambda *args, **kwargs: (
                    next(statement_counter),
                    original_sql(*args, **kwargs),
                ),
            )
            Warehouse(spark, str(warehouse.root)).publish()
        (sale,) = spark.sql(
            "FROM gold.fact_sales JOIN gold.dim_products USING (product_key)"
            " JOIN gold.dim_customers USING (customer_key)"
        ).collect()
        assert (sale.product_id, sale.customer_id) == (7, 7)
        seen_keys.append(sale.product_key)
    assert seen_keys == [100, 100, 2, 3, 4, 5, 6]
    assert get_physical_plan(warehouse.view("gold.dim_products")).count("FileScan") == 1


def test_view_preserves_declared_types_when_partition_values_are_null(spark, warehouse):
    write_table(
        warehouse,
        "demo.undated",
        spark.sql("SELECT date(NULL) AS month, 1 AS n"),
        partition_by="month",
    )
    assert warehouse.view("demo.undated").dtypes == [("month", "date"), ("n", "int")]


def test_append_rejects_schema_mismatch(spark, warehouse):
    write_table(warehouse, "demo.numbers", spark.range(3))
    with pytest.raises(
        WarehouseError, match="Cannot add"
    ), warehouse.update() as update:
        update.append("demo.numbers", spark.sql("SELECT 'x' AS id"))


def test_state_reflects_latest_commit(spark, warehouse):
    for commit_number in range(1, 14):
        with warehouse.update() as update:
            update.mark("count", commit_number)
        assert Warehouse(spark, str(warehouse.root)).state().marks == {
            "count": commit_number
        }


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% [new], é"))
    write_table(
        warehouse,
        "demo.odd",
        spark.range(4).selectExpr("id", "int(id % 2) AS half"),
        partition_by="half",
    )
    assert to_multiset(warehouse.view("demo.odd")) == to_multiset(
        warehouse.table("demo.odd")
    )
    assert warehouse.table("demo.odd").count() == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(spark.sparkContext.getCheckpointDir()) in Path(file).parents


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
