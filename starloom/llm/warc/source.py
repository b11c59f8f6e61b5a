"""The ``warc`` data source: read and write directories of web archives as DataFrames.

Files are bin-packed into partitions by size. Filters on the record type and other header columns are
pushed down to the reader, which evaluates them after parsing a record's headers and before reading its block.
Files are opened through ``pyarrow.fs``, so any filesystem it supports can be used.
"""

import gzip
import io
import json
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.warc.records import CorruptArchiveError, encode_record, read_records

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20
COMPRESSION_LEVEL = 3

_OTHER_COLUMNS_SCHEMA = "content_length long, headers map<string, string>, http_headers string, payload binary, file string"
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_ROW = 2048
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    header_columns: Mapping[str, str] | None = None,
    payloads: bool = True,
    skip_damaged: bool = False,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read the records that match ``where`` from an archive, or from all archives under a directory.

    The columns are ``HEADER_COLUMNS``, any extra ``header_columns`` (column name to header name),
    ``content_length``, ``headers`` (keyed by lowercase name), ``http_headers``, ``payload`` and ``file``. Missing
    headers are null. The payload is the raw block after any HTTP headers; with ``payloads=False`` both are null
    and no block is read. Corrupt data raises an error, unless ``skip_damaged`` is set to skip the rest of that file.

    Only ``where`` is pushed down. Spark reuses one Python reader per load, so filters pushed by one query on the
    result would leak into all others; the final ``inline`` generator blocks pushdown of later filters.
    """
    _register_data_source(spark)
    return (
        spark.read.format(WarcSource.name())
        .option("header_columns", json.dumps(dict(header_columns or {})))
        .options(
            payloads=payloads,
            skip_damaged=skip_damaged,
            partition_bytes=partition_bytes,
        )
        .option("min_partitions", spark.sparkContext.defaultParallelism)
        .load(path)
        .where(where)
        .selectExpr("inline(array(struct(*)))")
    )


def write_warc(
    records: DataFrame,
    path: str,
    header_columns: Mapping[str, str] | None = None,
    compression_level: int | None = COMPRESSION_LEVEL,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append one record per row to a directory, in files of about ``file_bytes``.

    Uses whichever of the header columns, ``http_headers`` and ``payload`` are present. Null headers are omitted
    and null payloads are written as empty. Files are uncompressed if ``compression_level`` is ``None``. Tasks write
    hidden staging files and only successful attempts are committed, so executor loss cannot drop or duplicate records.
    """
    _register_data_source(records.sparkSession)
    (
        records.write.format(WarcSource.name())
        .option("header_columns", json.dumps(dict(header_columns or {})))
        .options(compression_level=json.dumps(compression_level), file_bytes=file_bytes)
        .mode("append")
        .save(path)
    )


class WarcSource(ds.DataSource):
    """Spark data source for WARC files. See ``read_warc`` and ``write_warc`` for the options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            [
                *(f"`{name}` string" for name in _resolve_header_columns(self.options)),
                _OTHER_COLUMNS_SCHEMA,
            ]
        )

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead of overwriting."
            )
        return WarcWriter(self.options)


@dataclass
class TaskFiles(ds.InputPartition, ds.WriterCommitMessage):
    """The files that one task reads or has written."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Plans partitions of whole files and filters records by their headers."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._options = options
        self._schema = schema
        self._header_of = {
            name: header.lower()
            for name, header in _resolve_header_columns(options).items()
        }
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if self._can_test(condition)
        ]
        return [condition for condition in filters if not self._can_test(condition)]

    def partitions(self) -> Sequence[TaskFiles]:
        archives = _list_archives(self._options["path"])
        even_split_bytes = sum(archive.size for archive in archives) / int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = min(
            int(self._options.get("partition_bytes", PARTITION_BYTES)), even_split_bytes
        )
        partitions, current_bytes = [TaskFiles([])], 0
        for archive in sorted(
            archives, key=lambda archive: (-archive.size, archive.path)
        ):
            if current_bytes and current_bytes + archive.size > target_bytes:
                partitions.append(TaskFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(archive.path)
            current_bytes += archive.size
        return partitions

    def read(self, partition: TaskFiles) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._read_file, partition.paths)):
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        fs, _ = _resolve_path(self._options["path"])
        with_payloads = self._options.get("payloads", "true") == "true"
        with io.BufferedReader(fs.open_input_file(path), 2**20) as file:
            try:
                for headers, read_block in read_records(file):
                    row = {
                        name: headers.get(header)
                        for name, header in self._header_of.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "headers": headers,
                        "file": path,
                    }
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        yield (
                            row | _split_block(read_block(), row["content_type"])
                            if with_payloads
                            else row
                        )
            except (
                CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                if self._options.get("skip_damaged") != "true":
                    raise CorruptArchiveError(f"{path}: {error}") from error

    def _can_test(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._can_test(condition.child)
        is_supported = isinstance(
            condition, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, ds.In, *_COMPARISONS)
        )
        return is_supported and ".".join(condition.attribute) in (
            *self._header_of,
            "content_length",
        )


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and renames them on commit, once the whole job has succeeded."""

    def __init__(self, options: Mapping[str, str]):
        self._options = options

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        fs, output_dir = _resolve_path(self._options["path"])
        records, staged_paths = self._encode(iterator), []
        suffix = ".warc" if self._compression_level() is None else ".warc.gz"
        file_bytes = int(self._options.get("file_bytes", FILE_BYTES))
        for first_record in records:
            fs.create_dir(output_dir)
            staged_paths.append(f"{output_dir}/.part-{uuid.uuid4().hex}{suffix}")
            with fs.open_output_stream(
                staged_paths[-1], compression=None, buffer_size=2**20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= file_bytes:
                        break
        return TaskFiles(staged_paths)

    def commit(self, messages: list[TaskFiles | None]) -> None:
        fs, output_dir = _resolve_path(self._options["path"])
        fs.create_dir(output_dir)
        for path in _staged_paths(messages):
            fs.move(path, f"{output_dir}/{path.removeprefix(f'{output_dir}/.')}")

    def abort(self, messages: list[TaskFiles | None]) -> None:
        fs, _ = _resolve_path(self._options["path"])
        for path in _staged_paths(messages):
            fs.delete_file(path)

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        header_columns = _resolve_header_columns(self._options)
        level = self._compression_level()
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    headers = {
                        header_columns[name]: str(row[name])
                        for name in header_columns
                        if row.get(name) is not None
                    }
                    block = (row.get("http_headers") or "").encode("latin-1") + (
                        row.get("payload") or b""
                    )
                    yield encode_record(headers, block, level)

    def _compression_level(self) -> int | None:
        return json.loads(
            self._options.get("compression_level", str(COMPRESSION_LEVEL))
        )


def _register_data_source(spark: SparkSession) -> None:
    # Spark fails to plan a Python data source that implements filter pushdown unless this is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves the data source through the calling thread's active session, which is unset in new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def _resolve_header_columns(options: Mapping[str, str]) -> dict[str, str]:
    return HEADER_COLUMNS | json.loads(options.get("header_columns", "{}"))


def _resolve_path(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return pafs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path).rstrip("/"))
    return pafs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:/+", "/", path))


def _list_archives(path: str) -> list[pafs.FileInfo]:
    fs, root = _resolve_path(path)
    if (root_info := fs.get_file_info(root)).is_file:
        return [root_info]
    entries = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    visible_entries = (
        entry
        for entry in entries
        if not re.search(r"/[._]", entry.path.removeprefix(root))
    )
    return [
        entry
        for entry in visible_entries
        if entry.is_file and entry.path.endswith(_SUFFIXES)
    ]


def _staged_paths(messages: list[TaskFiles | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _split_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    blank_line = _BLANK_LINE_PATTERN.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return {
        "http_headers": block[:header_end].decode("latin-1"),
        "payload": block[header_end:],
    }


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
