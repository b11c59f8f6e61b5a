"""Archive crawled pages as WARC files, deduplicating large payloads, and restore them."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import join_lookup
from starloom.llm.warc.source import read_warc, write_warc
from starloom.operators.skew import salted_join
from starloom.sources.scratch import materialize, materialize_with_count

MIN_REVISIT_BYTES = 1000

_PAGE_HEADERS = {"page_id": "Page-ID"}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``), dated ``captured_at`` (default: now).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the page with the largest id is written
    as a response and the others as revisits that refer to it. All other pages are written as responses.

    Null html becomes an empty payload, and the header for a null id or url is omitted. Null ids sort first,
    and rows that tie for the largest id are all responses. Control characters and leading or trailing spaces in
    a url are percent-encoded. Empty input produces an empty directory. Other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    hashed_pages = payloads.withColumn("digest", F.sha1("payload"))
    duplicate_digests = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.isnotnull("original_id") & ~F.col("page_id").eqNullSafe(
        F.col("original_id")
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    records = join_lookup(
        hashed_pages, duplicate_digests.drop("copies"), ["digest"], "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page_id")).alias("record_id"),
        F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.when(is_revisit, _record_id(F.col("original_id"))).alias("refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        F.format_string(_HTTP_HEADERS, F.length("payload")).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path, _PAGE_HEADERS)


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record written by ``archive_pages``, resolving each revisit to its response's payload.

    Returns ``page_id``, ``url``, ``payload``, ``record_type`` and ``refers_to`` (the referenced response's page id).
    """

    def read_records_by_type(record_type: str, payloads: bool) -> DataFrame:
        return (
            read_warc(
                spark,
                path,
                F.col("record_type") == record_type,
                _PAGE_HEADERS,
                payloads,
            )
            .withColumn("page_id", F.col("page_id").cast("long"))
            .withColumnRenamed("target_uri", "url")
        )

    columns = ["page_id", "url", "payload", "record_type"]
    responses = read_records_by_type("response", payloads=True)
    response_pages = responses.select(
        *columns, F.lit(None).cast("long").alias("refers_to")
    )
    revisits, n_revisits = materialize_with_count(
        read_records_by_type("revisit", payloads=False).selectExpr(
            "page_id", "url", "record_type", "refers_to AS record_id"
        )
    )
    if not n_revisits:
        return response_pages

    originals = responses.selectExpr("record_id", "page_id AS refers_to", "payload")
    referenced_originals = join_lookup(
        originals, revisits.select("record_id").distinct(), ["record_id"], "left_semi"
    )
    resolved_revisits = salted_join(
        revisits,
        materialize(referenced_originals.dropDuplicates(["record_id"])),
        ["record_id"],
        "left",
    )
    return response_pages.union(resolved_revisits.select(*columns, "refers_to"))


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    name_hash = F.md5(F.concat_ws(":", page_id, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
