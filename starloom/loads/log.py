"""Load audit log: one row per table and run, plus a summary row per run with no table name."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame

from starloom.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, build_schema
from starloom.sources.paths import as_pattern
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Warehouse

LOG_SCHEMA = build_schema(
    load_id=TEXT,
    run_no=INT,
    step_no=INT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    rows_read=LONG,
    rows_written=LONG,
    rows_rejected=LONG,
    rows_discarded=LONG,
    logged_at_utc=TIMESTAMP,
    seconds=DOUBLE,
    error_code=TEXT,
    error_message=TEXT,
)

_LOG_DIR = "load_log"


def write_log(warehouse: Warehouse, entry: dict[str, Any]) -> None:
    """Write a log entry immediately, without a Spark job, so that it survives a cluster failure."""
    (warehouse.root / _LOG_DIR / f"{uuid.uuid4().hex}.json").write_new(
        json.dumps(entry)
    )


def read_log(warehouse: Warehouse) -> DataFrame:
    """Read the log entries for all loads into the warehouse."""
    log_dir = warehouse.root / _LOG_DIR
    if not log_dir.exists():
        return TableFiles(LOG_SCHEMA).read(warehouse.spark)
    return warehouse.spark.read.json(as_pattern(log_dir), LOG_SCHEMA)
