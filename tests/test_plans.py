"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from starloom.cli import get_named_queries
from tests.helpers import get_physical_plan


@pytest.fixture
def plan(spark, small_snapshot, settings):
    def get_query_plan(query_name):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(
                get_named_queries()[query_name](spark, small_snapshot)
            )

    return get_query_plan


@pytest.mark.parametrize(
    "name", ["silver_sales", "silver_demographics", "check_sales_date_order"]
)
def test_narrow_transformations_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["silver_customers", "top_products_per_category"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "LessThanOrEqual(sls_order_dt,0)" in plan("check_sales_int_dates")
    read_schema = (
        "struct<sls_order_dt:int,sls_sales:int,sls_quantity:int,sls_price:int>"
    )
    assert f"ReadSchema: {read_schema}" in plan("daily_sales_trend")


@pytest.mark.parametrize("name", ["cohort_retention", "repeat_purchase_gaps"])
def test_sales_are_aggregated_before_customer_join(plan, name):
    plan_above_sales_scan = plan(name).partition("FileScan")[0]
    assert plan_above_sales_scan.rindex("HashAggregate") > plan_above_sales_scan.rindex(
        "Join"
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "revenue_by_category_country_year",
        "daily_sales_trend",
        "margin_at_order_date",
        "order_headers",
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(plan, name):
    assert not re.search(
        "SinglePartition|Python|Arrow|NestedLoop|Cartesian", plan(name)
    )


@pytest.mark.parametrize(
    "name", ["fact_sales", "check_sales_foreign_keys", "price_outliers"]
)
def test_queries_do_not_force_broadcast_joins(plan, settings, name):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan(name)
