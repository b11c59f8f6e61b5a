"""CSV extracts: discover a table's files, parse their lines into typed columns and validate each line.

The source systems write a header line and never quote fields, so quotes are literal characters and
every comma is a delimiter. Spark's CSV reader would silently drop lines containing only spaces, parse
numbers and dates leniently, and not report which field was invalid. The files are therefore read as
text, in parallel splits, and parsed with column expressions.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.errors import WarehouseError
from starloom.schemas import (
    DATE,
    INT,
    LONG,
    MAX_TEXT_LENGTH,
    RAW_SCHEMAS,
    TEXT,
    TIMESTAMP,
)
from starloom.sources.paths import HadoopPath, as_pattern

REJECT_COLUMNS = ("source_file", "line_text", "field_count", "reason", "column_name")

# Limits the number of file paths that one micro-batch passes to its reader.
FILES_PER_BATCH = 10_000

# Excludes backups and incomplete uploads, such as x.csv.bak and x.csv.tmp.
_DATA_FILE_PATTERN = r"(?i)\.(csv|txt)(\.(gz|bz2|zst|lz4|snappy|deflate))?$"

_log = logging.getLogger(__name__)

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# The required format of each type, and the reject reason for a field that fails to parse.
_TYPE_FORMATS = {
    INT: (_INTEGER_PATTERN, "bad_integer"),
    LONG: (_INTEGER_PATTERN, "bad_integer"),
    DATE: (_DATE_PATTERN, "bad_date"),
    TIMESTAMP: (f"{_DATE_PATTERN}( {_TIME})?", "bad_date"),
}


@dataclass(frozen=True)
class Extract:
    """The paths of a table's data ``files``, and their ``lines`` as returned by ``parse_lines``."""

    files: list[str]
    lines: DataFrame


def read_extract(spark: SparkSession, source_dir: str, table: str) -> Extract:
    """Read all data files for ``table`` in ``source_dir``."""
    source_path = HadoopPath(spark, source_dir)
    paths = source_path.reader_paths(build_extract_glob(table))
    if not paths:
        raise WarehouseError(
            "MISSING_EXTRACT", f"{source_path} holds no extract of {table}."
        )
    return read_files(spark, paths, table)


def read_files(spark: SparkSession, patterns: Sequence[str], table: str) -> Extract:
    """Read the data files matching the glob ``patterns`` as ``table``. Non-data files are logged and ignored."""
    text_df = _create_single_split_session(spark).read.text(
        list(patterns), lineSep="\n", recursiveFileLookup=True
    )
    input_files = sorted(
        unquote(url).replace(":///", ":/", 1) for url in text_df.inputFiles()
    )
    if ignored := [
        path for path in input_files if not re.search(_DATA_FILE_PATTERN, path)
    ]:
        _log.warning(
            "Ignoring %d files of %s that are not named like data: %s",
            len(ignored),
            table,
            ignored[:100],
        )
    data_files = [path for path in input_files if re.search(_DATA_FILE_PATTERN, path)]
    # A union uses the session of its left side (the caller's), while the scan keeps its own session's settings.
    lines = spark.sql("SELECT '' AS source_file, '' AS line_text LIMIT 0").union(
        _extract_data_lines(text_df)
    )
    return Extract(data_files, parse_lines(lines, RAW_SCHEMAS[table]))


def stream_file_paths(
    spark: SparkSession,
    source_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the ``path`` of each existing or new data file for ``table`` without opening the files."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        .load(f"{as_pattern(source_dir)}/{build_extract_glob(table)}")
        .select("path")
        .filter(F.col("path").rlike(_DATA_FILE_PATTERN))
    )


def ingest_csv(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table's files into typed rows without cleansing, dropping malformed lines."""
    lines = read_extract(spark, source_dir, table).lines
    return lines.filter(is_valid_line()).select(*RAW_SCHEMAS[table].names)


def build_extract_glob(table: str) -> str:
    """Build the glob for the extract files or directories of the table ``<system>_<entity>``.

    It matches ``*<system>_<entity>*`` and ``*<system>/<entity>*`` case-insensitively.
    """
    system, entity = (
        "".join(f"[{char}{char.upper()}]" if char.isalpha() else char for char in part)
        for part in table.split("_", 1)
    )
    return f"{{*{system}_{entity}*,*{system}/{entity}*}}"


def is_valid_line() -> Column:
    """Return a predicate matching the rows from ``parse_lines`` that passed validation."""
    return F.isnull("reason")


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each (``source_file``, ``line_text``) row, mapping its fields to ``schema`` by position.

    Returns the typed columns followed by ``REJECT_COLUMNS``, which are null for a valid line. For an
    invalid line they describe the first error: a wrong field count, or the leftmost field that is too
    long or fails to parse. Empty fields become null; spaces are preserved.
    """
    field_exprs = [
        f"nullif(get(_fields, {position}), '')" for position in range(len(schema))
    ]
    cast_exprs = [
        f"{_build_cast_expr(expr, field)} AS `{field.name}`"
        for expr, field in zip(field_exprs, schema)
    ]
    reject_clauses = " ".join(
        _build_reject_clause(expr, field) for expr, field in zip(field_exprs, schema)
    )
    field_count_clause = (
        f"WHEN size(_fields) != {len(schema)} THEN array('field_count', NULL)"
    )
    # The explode calls block predicate pushdown, which would split the line again for each downstream filter.
    return (
        lines.selectExpr("*", "explode(array(split(line_text, ',', -1))) AS _fields")
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"explode(array(CASE {field_count_clause} {reject_clauses} END)) AS _fault",
        )
        .selectExpr(
            *(f"`{name}`" for name in schema.names),
            "if(_fault IS NULL, NULL, source_file) AS source_file",
            "if(_fault IS NULL, NULL, line_text) AS line_text",
            "if(_fault IS NULL, NULL, size(_fields)) AS field_count",
            "_fault[0] AS reason",
            "_fault[1] AS column_name",
        )
    )


def count_rejects_per_file(rejects: DataFrame) -> DataFrame:
    """Count rejected lines by ``source_file``. Part files in a ``*.csv`` directory count as one file."""
    logical_file = F.regexp_replace(
        "source_file", r"(?i)(\.csv)/([^/]+=[^/]*/)*part-[^/]*$", "$1"
    )
    return rejects.groupBy(logical_file.alias("source_file")).agg(
        F.count("*").alias("bad_lines")
    )


def _build_cast_expr(field_expr: str, field: StructField) -> str:
    if field.dataType == TEXT:
        return field_expr
    pattern, _ = _TYPE_FORMATS[field.dataType]
    dtype = field.dataType.simpleString()
    return rf"CASE WHEN {field_expr} RLIKE r'\A{pattern}\z' THEN try_cast({field_expr} AS {dtype}) END"


def _build_reject_clause(field_expr: str, field: StructField) -> str:
    if field.dataType == TEXT:
        return f"WHEN length({field_expr}) > {MAX_TEXT_LENGTH} THEN array('too_long', '{field.name}')"
    _, reason = _TYPE_FORMATS[field.dataType]
    parse_failed = f"`{field.name}` IS NULL AND {field_expr} IS NOT NULL"
    return f"WHEN {parse_failed} THEN array('{reason}', '{field.name}')"


def _create_single_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, except that its scans never pack multiple files into one task."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _extract_data_lines(text_df: DataFrame) -> DataFrame:
    """Drop each file's header, one trailing carriage return per line, and empty lines.

    The text source does not expose line numbers. With one split per task, however, the header is the first row
    of a task whose split starts at offset 0.
    """
    numbered_df = text_df.filter(
        F.col("_metadata.file_name").rlike(_DATA_FILE_PATTERN)
    ).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
        f"monotonically_increasing_id() % {2**33} AS row_in_split",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    return numbered_df.filter(
        "split_start + row_in_split > 0 AND line_text != ''"
    ).select("source_file", "line_text")
