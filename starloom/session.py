"""Spark session builders tuned for the warehouse jobs.

Every job produces the same results on a default session; these settings only affect performance and disk usage.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Clean up a sorted export's checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count come from ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("starloom").config(map=settings).getOrCreate()


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for inputs of up to a few gigabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "1m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # Many short jobs share one JVM in local mode and would otherwise recompile the same generated code.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(overrides or {}),
        }
    )
