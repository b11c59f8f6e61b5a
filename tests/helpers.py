"""Helpers for comparing results against DuckDB and building small test snapshots."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from starloom.statements import load_statements

SCHEMAS = {**RAW_SCHEMAS, **FEED_SCHEMAS}
STATEMENTS = load_statements()

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL against a snapshot in DuckDB and return the schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def get_expected_rows(folder: str, name: str) -> list[tuple]:
    return run_sql(folder, STATEMENTS[name])[1]


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that the DataFrame's schema and rows match the SQL result, and return the row count."""
    expected_dtypes, expected = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes
    actual = [tuple(row) for row in df.collect()]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return len(actual)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write tuples to a Parquet file using the schema of a raw table or feed."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_snapshot(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a snapshot, creating empty tables for any that are not provided."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def read_snapshot_rows(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def write_text(path: Path, text: str) -> None:
    """Write text without translating line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_csv(path: Path, rows: Iterable[Sequence]) -> None:
    lines = (
        ",".join("" if value is None else str(value) for value in row) for row in rows
    )
    write_text(path, "\r\n".join(["header", *lines]))


def local_path(url: object) -> Path:
    return Path(str(url).removeprefix("file:"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def _non_float_sort_key(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
