"""Load CSV extracts into typed bronze tables. A single scan populates a table and its quarantine table."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.errors import DataRejectedError
from starloom.loads.steps import RowCounts, Step
from starloom.operators.reshape import union_labelled
from starloom.schemas import RAW_SCHEMAS, SALES, SOURCE_TABLES
from starloom.sources.extracts import (
    REJECT_COLUMNS,
    count_rejects_per_file,
    is_valid_line,
    read_extract,
)
from starloom.sources.paths import HadoopPath
from starloom.sources.snapshot import get_table_path
from starloom.sources.tables import TableFiles
from starloom.sources.warehouse import Update, Warehouse


def build_bronze_steps(source_dir: str, max_bad_lines: int | None) -> list[Step]:
    """Build one step per bronze table. If ``max_bad_lines`` is set, a table fails when any file exceeds it."""
    return [
        Step(f"bronze.{table}", partial(_load_table, source_dir, table, max_bad_lines))
        for table in SOURCE_TABLES
    ]


def store_lines(
    update: Update, table: str, lines_df: DataFrame, append: bool = False
) -> TableFiles:
    """Write valid lines to ``bronze.<table>`` and the rest to ``quarantine.<table>``. Return the valid lines' files."""
    return update.split(
        lines_df,
        is_valid_line(),
        good=(f"bronze.{table}", RAW_SCHEMAS[table].names),
        bad=(f"quarantine.{table}", REJECT_COLUMNS),
        append=append,
    )


def record_loaded_files(
    update: Update, table: str, files: list[str], append: bool = False
) -> None:
    """Record the files as loaded in ``manifest.<table>`` so that streams do not ingest them again."""
    manifest_name = f"manifest.{table}"
    origin = update.state.files(f"bronze.{table}").origin
    paths_df = update.spark.createDataFrame(
        pa.table({"path": pa.array(files, pa.string())})
    )
    manifest_df = paths_df.withColumn("table_origin", F.lit(origin)).coalesce(1)
    write = (
        update.append
        if append and manifest_name in update.state.tables
        else update.replace
    )
    write(manifest_name, manifest_df)


def find_unloaded_files(update: Update, table: str, files_df: DataFrame) -> list[str]:
    """Return each ``path`` in ``files_df`` that has not been loaded since the bronze table was last replaced.

    The paths are collected to the driver, so the number of files must be bounded.
    """
    if (manifest_name := f"manifest.{table}") in update.state.tables:
        loaded_df = update.table(manifest_name).filter(
            F.col("table_origin") == update.state.files(f"bronze.{table}").origin
        )
        files_df = files_df.join(loaded_df, "path", "left_anti")
    return sorted(path for (path,) in files_df.collect())


def read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined lines for the current bronze tables, with their rejection reasons."""
    rejects = {table: warehouse.table(f"quarantine.{table}") for table in SOURCE_TABLES}
    return union_labelled(rejects, "source_table")


def register_snapshot(warehouse: Warehouse, snapshot_dir: str) -> None:
    """Register a snapshot's six Parquet tables as the bronze layer without copying them."""
    snapshot_path = str(HadoopPath(warehouse.spark, snapshot_dir))
    update = warehouse.update()
    for table, schema in RAW_SCHEMAS.items():
        update.adopt(
            f"bronze.{table}",
            TableFiles(schema, (get_table_path(snapshot_path, table),)),
        )
    update.commit()


def _load_table(
    source_dir: str, table: str, max_bad_lines: int | None, update: Update
) -> RowCounts:
    observation = Observation()
    extract = read_extract(update.spark, source_dir, table)
    lines_df = extract.lines.observe(
        observation,
        F.count("*").alias("lines"),
        F.count_if(is_valid_line()).alias("good"),
    )
    store_lines(update, table, lines_df)
    if table == SALES:
        record_loaded_files(update, table, extract.files)
    total_count = observation.get["lines"]
    valid_count = observation.get["good"]
    if max_bad_lines is not None and total_count - valid_count > max_bad_lines:
        reject_counts_df = count_rejects_per_file(update.table(f"quarantine.{table}"))
        worst_file, bad_lines = reject_counts_df.orderBy(
            F.desc("bad_lines"), "source_file"
        ).first()
        if bad_lines > max_bad_lines:
            message = f"{worst_file} has {bad_lines} bad lines; at most {max_bad_lines} are allowed."
            raise DataRejectedError(
                "TOO_MANY_BAD_LINES", message, rows_rejected=total_count - valid_count
            )
    return RowCounts(
        rows_read=total_count,
        rows_written=valid_count,
        rows_rejected=total_count - valid_count,
    )
