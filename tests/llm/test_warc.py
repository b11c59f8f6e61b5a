"""Tests for WARC round trips, third-party files, filter pushdown and corruption. All pages are synthetic."""

import gzip
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from starloom.llm.warc.pages import archive_pages, restore_pages
from starloom.llm.warc.records import encode_record
from starloom.llm.warc.source import WarcReader, WarcWriter, read_warc, write_warc
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import create_df, add_conflicting_columns

SAMPLE_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nX-Note: two\r\n lines\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, both_ways
):
    large = "é" * 500
    small = "x" * 999
    nested = SAMPLE_RECORDS[1].decode() * 20_000
    pages = [
        (1, "u", large),
        (9, "u", large),
        (9, "u", large),
        (None, None, large),
        (2, "u", small),
        (3, "u", small),
    ]
    pages += [(4, "a\r\nWARC-Type: x", None), (5, "", ""), (6, "ü", nested)]
    docs = create_df(spark, pages, "page_id long, url string, html string")
    archive_pages(
        add_conflicting_columns(docs, "payload", "digest", "record_type"),
        str(tmp_path / "a b"),
    )
    restored = restore_pages(spark, str(tmp_path / "a b")).collect()

    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A"), (html or "").encode())
        for page_id, url, html in pages
    ]
    assert to_multiset(row[:3] for row in restored) == to_multiset(expected)
    assert {
        (row.page_id, row.refers_to) for row in restored if row.record_type == "revisit"
    } == {(1, 9), (None, 9)}
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "a b").iterdir()
    )
    assert archive_bytes.count(large.encode()) == 2


def test_reads_plain_and_gzipped_third_party_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(SAMPLE_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, SAMPLE_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(SAMPLE_RECORDS)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    records_df = read_warc(spark, str(tmp_path), header_columns={"note": "X-Note"})
    expected = [
        ("warcinfo", None, b"info"),
        ("response", "two lines", b"body"),
        ("resource", None, b""),
    ]
    assert to_multiset(
        records_df.select("record_type", "note", "payload")
    ) == to_multiset(expected * 3)


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (
            "record_type IN ('response', 'warcinfo') AND content_length > 4",
            ["response"],
        ),
        ("NOT target_uri LIKE 'http%'", ["resource"]),
        ("target_uri IS NULL OR length(payload) = 0", ["resource", "warcinfo"]),
    ],
)
def test_filters_follow_sql_semantics(spark, tmp_path, condition, expected):
    (tmp_path / "plain.warc").write_bytes(b"".join(SAMPLE_RECORDS))
    assert (
        sorted(
            row.record_type
            for row in read_warc(spark, str(tmp_path), condition).collect()
        )
        == expected
    )


def test_pushed_filters_do_not_leak_when_dataframe_is_reused(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(SAMPLE_RECORDS))
    records_df = read_warc(spark, str(tmp_path), "content_length < 99")
    union_df = records_df.filter("record_type = 'response'").union(
        records_df.filter("record_type = 'warcinfo'")
    )
    assert [row.record_type for row in union_df.collect()] == ["response", "warcinfo"]
    assert records_df.count() == 3 and "Filter (" not in get_physical_plan(records_df)


def test_archives_can_be_read_from_another_thread(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(SAMPLE_RECORDS))
    with ThreadPoolExecutor(1) as pool:
        assert (
            pool.submit(
                lambda: read_warc(spark, str(tmp_path / "plain.warc")).count()
            ).result()
            == 3
        )


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    # The first record's payload is deliberately corrupted, so decompressing it fails its checksum.
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, random.Random(0).randbytes(9000), 6)
    )
    corrupt_record[5000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"wanted", 6)
    )

    assert (
        read_warc(spark, str(tmp_path), "record_type != 'resource'").first().payload
        == b"wanted"
    )
    assert read_warc(spark, str(tmp_path), payloads=False).count() == 2
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_skip_damaged_reads_complete_records_from_truncated_files(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(SAMPLE_RECORDS[:2])[:-9])
    (tmp_path / "b.warc.gz").write_bytes(
        (encode_record({"WARC-Type": "warcinfo"}, b"info", 6) * 2)[:-9]
    )
    assert to_multiset(
        read_warc(spark, str(tmp_path), skip_damaged=True).select("payload")
    ) == {(b"info",): 2}


def test_files_roll_over_on_write_and_are_packed_into_partitions_on_read(
    spark, tmp_path
):
    single_partition_df = spark.range(12, numPartitions=1)
    records_df = single_partition_df.selectExpr(
        "'resource' AS record_type", "binary(repeat('x', 950)) AS payload"
    )
    write_warc(records_df, str(tmp_path), compression_level=None, file_bytes=2000)
    reader = WarcReader(
        {"path": str(tmp_path), "partition_bytes": "4100"}, StructType()
    )
    assert [len(partition.paths) for partition in reader.partitions()] == [2, 2, 2]
    unsupported = [ds.IsNotNull(("payload",)), ds.EqualTo(("headers", "x"), "y")]
    assert (
        list(
            reader.pushFilters([ds.EqualTo(("record_type",), "response"), *unsupported])
        )
        == unsupported
    )


def test_only_committed_files_are_visible(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    batch = pa.record_batch({"record_type": ["resource"]})
    _, aborted_message, retry_message = (writer.write(iter([batch])) for _ in range(3))
    writer.abort([aborted_message, None])
    writer.commit([retry_message])
    assert read_warc(spark, str(tmp_path)).count() == 1
