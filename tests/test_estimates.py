"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from starloom.plans.layers import open_layers
from starloom.quality.queries import approx_column_profile, approx_heavy_keys
from starloom.reports import estimates
from starloom.reports.queries import (
    approx_buyers_by_period,
    approx_order_value_quantiles,
)
from starloom.schemas import RAW_SCHEMAS, SALES
from tests.helpers import read_snapshot_rows, get_expected_rows, write_snapshot


@pytest.fixture(params=["medium_snapshot", "awkward_snapshot"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def get_date_customer_pairs(folder):
    return [
        (row[3], row[2])
        for row in get_expected_rows(folder, "silver_sales")
        if None not in row[2:4]
    ]


def test_column_profile(spark, folder):
    expected = {
        (table, column): (
            len(values),
            values.count(None),
            approx_estimate(len(set(values) - {None})),
        )
        for table, schema in RAW_SCHEMAS.items()
        for column, values in zip(schema.names, zip(*read_snapshot_rows(folder, table)))
    }
    assert {
        row[:2]: row[2:] for row in approx_column_profile(spark, folder).collect()
    } == expected


def test_heavy_hitters(spark, folder):
    sales_rows = read_snapshot_rows(folder, SALES)
    exact_counts = Counter(
        ("sls_cust_id", str(row[2])) for row in sales_rows if row[2] is not None
    )
    exact_counts.update(
        ("sls_prd_key", row[1].rstrip(" ").upper())
        for row in sales_rows
        if row[1] is not None
    )
    estimated_counts = {
        row[:2]: row.lines_estimate
        for row in approx_heavy_keys(spark, folder).collect()
    }

    assert estimated_counts
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(sales_rows)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.005 * len(sales_rows)
        assert abs(estimate - exact_counts[key]) <= 0.005 * len(sales_rows)


def test_heavy_hitters_exclude_null_keys(spark, tmp_path):
    assert (
        approx_heavy_keys(
            spark, write_snapshot(tmp_path, {SALES: [(None,) * 9] * 3})
        ).collect()
        == []
    )


def test_buyers_by_period(spark, folder):
    buyers = defaultdict(list)
    for day, customer in get_date_customer_pairs(folder):
        for period in (
            ("month", day.replace(day=1)),
            ("year", date(day.year, 1, 1)),
            ("all", None),
        ):
            buyers[period].append(customer)
    expected = {
        period: (len(ids), approx_estimate(len(set(ids))))
        for period, ids in buyers.items()
    }
    assert {
        row[:2]: row[2:] for row in approx_buyers_by_period(spark, folder).collect()
    } == expected


def test_monthly_sketches_merge_across_date_range(spark, folder):
    start, end = date(2023, 11, 1), date(2024, 2, 1)
    ids = [
        customer
        for day, customer in get_date_customer_pairs(folder)
        if start <= day.replace(day=1) <= end
    ]
    sketches = estimates.monthly_buyer_sketches(open_layers(spark, folder))
    assert tuple(estimates.buyers_between(sketches, start, end).first()) == (
        len(ids),
        approx_estimate(len(set(ids))),
    )


def test_order_value_quantiles(spark, folder):
    values_by_year = defaultdict(list)
    for _, _, day, *_, revenue, _ in get_expected_rows(folder, "order_headers"):
        if day:
            values_by_year[day.year].append(revenue)
    rows = approx_order_value_quantiles(spark, folder).collect()

    assert sorted(row[:2] for row in rows) == [
        (y, p) for y in sorted(values_by_year) for p in (25, 50, 75, 90, 99)
    ]
    for year, pct, order_count, value in rows:
        sorted_values = sorted(values_by_year[year])
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert order_count == len(sorted_values)
        assert any(
            abs(rank - order_count * pct / 100) <= order_count / 200 + 1
            for rank in ranks
        )
