"""Shared pytest fixtures."""

from contextlib import contextmanager

import pytest

from starloom.operators.skew import MAX_GROUP_ROWS_SETTING
from starloom.session import local_session
from starloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.helpers import get_data_folder, write_snapshot

# Simulate a large table with a few rows: multiple shuffle partitions, no broadcast joins, and hot keys.
CLUSTER_LIKE_CONF = {
    MAX_GROUP_ROWS_SETTING: "2",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Small test jobs finish too quickly to benefit from the JVM's optimizing JIT compiler.
SHORT_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            **SHORT_JOB_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def cluster_like(settings):
    with settings(CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["plain", "cluster_like"])
def both_ways(request, settings):
    """Run a test twice: with the default configuration, and on the code paths for large, skewed tables."""
    with settings(CLUSTER_LIKE_CONF if request.param == "cluster_like" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_snapshot():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
