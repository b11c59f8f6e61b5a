"""Join and column helpers for DataFrames with wide rows that are expensive to shuffle."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.skew import MAX_BROADCAST_KEYS, null_safe_join, salted_join
from starloom.sources.paths import HadoopPath
from starloom.sources.scratch import materialize_with_count

MAX_BROADCAST_ROWS_CONF = "spark.starloom.llm.maxBroadcastRows"


def join_lookup(
    docs: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join documents to a lookup table of narrow, fixed-width rows using null-safe equality.

    ``lookup`` is materialized and counted first. If it is within the broadcast limit (one million rows by
    default), it is broadcast to avoid shuffling the texts. Otherwise, a shuffle join with salted hot keys is used.
    """
    materialized, n_rows = materialize_with_count(lookup)
    broadcast_limit = int(
        docs.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(MAX_BROADCAST_KEYS))
    )
    # Pack the document columns into a struct to avoid name collisions with the join's temporary columns.
    packed = docs.select(*on, F.struct(*get_columns(docs)).alias("_document"))
    if n_rows <= broadcast_limit:
        joined = null_safe_join(packed, F.broadcast(materialized), on, how)
    else:
        joined = salted_join(packed, materialized, on, how, match_nulls=True)
    lookup_columns = [name for name in joined.columns if name not in packed.columns]
    doc_columns = docs.drop(*lookup_columns).columns
    return joined.select(
        *(F.col("_document")[name].alias(name) for name in doc_columns), *lookup_columns
    )


def join_by_content(
    docs: DataFrame, lookup: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Join documents to a lookup table keyed by ``doc_id`` and ``text_hash``, using ``join_lookup``.

    The hash distinguishes documents with null or duplicate ids.
    """
    id_key = unique_column_name(docs, "_doc_id")
    hash_key = unique_column_name(docs, "_text_hash")
    keyed_docs = docs.withColumns(
        {id_key: column(id_column), hash_key: text_hash(column(text_column))}
    )
    keyed_lookup = lookup.withColumnsRenamed({"doc_id": id_key, "text_hash": hash_key})
    return join_lookup(keyed_docs, keyed_lookup, [id_key, hash_key], how).drop(
        id_key, hash_key
    )


def text_hash(text: Column) -> Column:
    """Compute the ``text_hash`` join key used by ``join_by_content``."""
    return F.xxhash64(text)


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_columns(df: DataFrame) -> list[Column]:
    """Return an escaped reference to every column in ``df``."""
    return [column(name) for name in df.columns]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``df``, ignoring case."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from the local filesystem or any storage accessible to Spark.

    The contents are shipped with the tasks, so executors do not need a local copy of the file.
    """
    return HadoopPath(
        spark, f"file://{os.path.abspath(path)}" if os.path.exists(path) else path
    ).read_bytes()
