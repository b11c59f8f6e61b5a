"""Test each query against its reference SQL on realistic, edge-case and empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.cli import get_named_queries
from starloom.incremental import queries as incremental
from starloom.loads import queries as loads
from starloom.streaming import queries as streaming
from tests.conftest import CLUSTER_LIKE_CONF
from tests.helpers import STATEMENTS, assert_matches_sql

QUERIES = get_named_queries() | {
    name: query
    for module in (loads, incremental, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in STATEMENTS
}
QUERIES_WITH_SQL = sorted(name for name in QUERIES if name in STATEMENTS)
QUERIES_WITHOUT_SQL = sorted(name for name in QUERIES if name not in STATEMENTS)

# Queries that only project, filter or aggregate one table have no separate code path for large tables.
JOIN_OR_WINDOW_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if re.search(r"\b(JOIN|OVER)\b", STATEMENTS[name].replace("JOIN code_labels", ""))
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_snapshot, awkward_snapshot, empty_snapshot):
    """Run the selected comparisons in a thread pool, since on small tables they spend most of their time waiting."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    scenarios = {
        "small": (spark, small_snapshot),
        "awkward": (spark, awkward_snapshot),
        "empty": (spark, empty_snapshot),
        "large": (cluster_like_session, awkward_snapshot),
    }

    def compare_with_sql(name, tables):
        session, snapshot = scenarios[tables]
        return assert_matches_sql(
            QUERIES[name](session, snapshot), snapshot, STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    if tables == "awkward" and name.startswith("check_"):
        assert (
            row_count > 0
        ), "a check that finds nothing in these tables proves nothing"


@pytest.mark.parametrize("tables", ["large"])
@pytest.mark.parametrize("name", JOIN_OR_WINDOW_QUERIES)
def test_code_paths_for_large_skewed_tables_match_reference_sql(
    comparisons, name, tables
):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", ["silver_products", "silver_demographics", "cohort_retention"]
)
def test_session_settings_do_not_change_results(
    spark, settings, awkward_snapshot, name
):
    with settings(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        }
    ):
        assert_matches_sql(
            QUERIES[name](spark, awkward_snapshot), awkward_snapshot, STATEMENTS[name]
        )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_and_ml_queries_handle_empty_tables(spark, empty_snapshot, name):
    rows = QUERIES[name](spark, empty_snapshot).collect()
    assert len(rows) == (32 if name == "approx_column_profile" else 0)
