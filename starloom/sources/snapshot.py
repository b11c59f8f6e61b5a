"""Readers for snapshots: directories that store each raw table or daily feed as ``<name>.parquet``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from starloom.sources.paths import as_pattern

# Default load time, since a snapshot does not record when it was taken.
DEFAULT_SNAPSHOT_TIME = datetime(2025, 1, 1)

# Limits how much data a stream reprocesses after a failure. Remaining files go to later micro-batches.
BYTES_PER_BATCH = 256 * 2**30

_SCHEMAS = {**RAW_SCHEMAS, **FEED_SCHEMAS}


def get_table_path(folder: str, table: str) -> str:
    """Return a table's path within a snapshot, which may be a single file or a directory."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table or feed with its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(
        get_table_path(as_pattern(folder), table)
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a raw table or feed as a stream that picks up files as they are added."""
    reader = spark.readStream.schema(_SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source requires a directory or glob; the braces form a glob so a single file also works.
    return reader.parquet(get_table_path(as_pattern(folder), "{" + table + "}"))
