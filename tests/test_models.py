"""Test silver tables, the star schema and its checks against hand-computed results. All rows are synthetic."""

from datetime import date, datetime

import pytest

from starloom import schemas
from starloom.errors import WarehouseError
from starloom.operators.checks import check_whitespace
from starloom.operators.cleanse import conform_schema
from starloom.plans.layers import DerivedLayers, open_layers
from starloom.quality import star_checks
from starloom.quality.queries import inspect_customer_id
from starloom.sources.snapshot import read_table
from tests.helpers import to_multiset, write_snapshot

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)

TABLES = {
    schemas.CUSTOMERS: [
        (1, "K1", "Old", "Name", "S", "F", JANUARY),
        (1, "K1", " New ", "Name", "m", "x", MARCH),
        (1, "K1", "Undated", "Name", "S", "F", None),
        (2, "k2 ", "Two", "Homes", None, "M", JANUARY),
        (3, None, "No", "Number", "S", None, JANUARY),
        (None, "K1", "No", "Id", "S", "F", MARCH),
    ],
    schemas.DEMOGRAPHICS: [
        ("NASK1", date(2030, 1, 1), "Male"),
        ("K2", date(1980, 5, 5), "F"),
        (None, None, "F"),
    ],
    schemas.LOCATIONS: [("K-1", " "), ("K-2", "US"), ("K-2", "de")],
    schemas.PRODUCTS: [
        (10, "XA-01-P1", "Tent", 5, "M ", datetime(2023, 1, 1), datetime(2020, 1, 1)),
        (11, "XA-01-P1", "Tent", 6, "M ", datetime(2024, 3, 1), None),
        (
            12,
            "xa-01-p1 ",
            "Tent",
            None,
            "M ",
            datetime(2024, 3, 1),
            datetime(2024, 6, 1),
        ),
        (13, "XB-02-P1", "Moved", 8, None, datetime(2024, 1, 1), None),
    ],
    schemas.CATEGORIES: [(" XA_01", "Shelter ", "Tents", "No")],
    schemas.SALES: [
        ("A", "P1", 1, 20240105, 20240106, 20240107, 20, 2, 10),
        ("B", " P1", 2, 0, None, 20230229, None, 1, 7),
        ("C", None, None, 20240105, 20240106, 20240107, 5, 1, 5),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("example"), TABLES)


@pytest.fixture(scope="module")
def layers(spark, folder):
    return open_layers(spark, folder)


def test_dim_customers_keeps_latest_record_and_all_erp_matches(layers):
    assert to_multiset(layers.dim_customers) == to_multiset(
        [
            (1, 1, "K1", "New", "Name", "n/a", "Married", "Male", None, MARCH),
            (
                2,
                2,
                "k2 ",
                "Two",
                "Homes",
                "Germany",
                "n/a",
                "Male",
                date(1980, 5, 5),
                JANUARY,
            ),
            (
                3,
                2,
                "k2 ",
                "Two",
                "Homes",
                "United States",
                "n/a",
                "Male",
                date(1980, 5, 5),
                JANUARY,
            ),
            (4, 3, None, "No", "Number", None, "Single", "n/a", None, JANUARY),
        ]
    )


def test_product_version_ends_day_before_next_start_including_ties(layers):
    end_dates = dict(
        layers.silver(schemas.PRODUCTS).select("prd_id", "prd_end_dt").collect()
    )
    assert end_dates == {
        10: date(2024, 2, 29),
        11: date(2024, 2, 29),
        12: None,
        13: None,
    }


def test_product_with_changed_category_has_two_current_rows(layers):
    assert to_multiset(layers.dim_products) == to_multiset(
        [
            (1, 13, "P1", "Moved", "XB_02", None, None, None, 8, "n/a", JANUARY),
            (
                2,
                12,
                "p1 ",
                "Tent",
                "xa_01",
                "Shelter",
                "Tents",
                "No",
                0,
                "Mountain",
                MARCH,
            ),
        ]
    )


def test_fact_sales_keeps_all_sales_and_fans_out_on_duplicate_join_keys(layers):
    keys_df = layers.fact_sales.select("order_number", "product_key", "customer_key")
    assert to_multiset(keys_df) == to_multiset(
        [("A", 1, 1), ("A", 2, 1), ("B", None, 2), ("B", None, 3), ("C", None, None)]
    )


def test_star_checks_report_fanout_duplicates_and_orphan_facts(layers):
    assert star_checks.check_customer_fanout(layers).collect() == [(2, 1, 2, 2)]
    assert star_checks.check_current_product_unique(layers).collect() == [("P1", 2)]
    assert to_multiset(
        star_checks.check_orphan_facts(layers).select("order_number")
    ) == to_multiset("BBC")


def test_surrogate_keys_are_independent_of_input_partitioning(spark, folder, layers):
    repartitioned_layers = DerivedLayers(
        spark,
        lambda table: read_table(spark, folder, table).repartition(5),
        layers.as_of,
    )
    assert to_multiset(repartitioned_layers.fact_sales) == to_multiset(
        layers.fact_sales
    )


def test_future_birth_date_check_uses_load_time(spark, folder):
    load_time = datetime(2031, 1, 1, 12, 30)
    row = (
        open_layers(spark, folder, load_time)
        .silver(schemas.DEMOGRAPHICS)
        .filter("cid = 'K1'")
        .first()
    )
    assert (row.bdate, row.dwh_create_time) == (date(2030, 1, 1), load_time)


def test_inspect_customer_id_returns_requested_customer(spark, folder):
    assert to_multiset(
        inspect_customer_id(spark, folder, 2).select("cst_id", "flag_last")
    ) == to_multiset([(2, 1)])


def test_whitespace_check_supports_leading_only_mode(spark):
    names_df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,)], "name string")
    assert to_multiset(
        check_whitespace(names_df, ["name"]).select("raw_value")
    ) == to_multiset([(" a",), ("a ",)])
    assert to_multiset(
        check_whitespace(names_df, ["name"], "leading").select("raw_value")
    ) == to_multiset([(" a",)])


def test_conform_schema_enforces_declared_columns_and_types(spark):
    schema = schemas.build_schema(id=schemas.LONG, name=schemas.TEXT)
    conformed_df = conform_schema(
        spark.sql("SELECT 'x' AS name, 0 AS extra, 1 AS id"), schema
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("name", "string")]
    with pytest.raises(WarehouseError, match="name"):
        conform_schema(spark.sql("SELECT 1 AS id"), schema)
