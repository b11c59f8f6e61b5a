"""Upsert and quarantine helpers shared by all merge jobs."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import salted_join
from starloom.schemas import EXTRACT_DATE
from starloom.sources.warehouse import Update


def replace_rows_by_key(
    txn: Update,
    table_name: str,
    merge_key: Column,
    keys_df: DataFrame,
    insert_df: DataFrame,
    matched_df: DataFrame | None = None,
) -> None:
    """Delete rows whose ``merge_key`` is among the distinct keys in ``keys_df``, and insert ``insert_df``.

    Only partitions with deleted rows are rewritten. They are found by scanning the key columns, unless
    the caller supplies their values in the partition column of ``matched_df``.
    """
    partition_column = txn.state.files(table_name).partition_by
    keys_df = keys_df.toDF("_key")
    if matched_df is None:
        matched_df = salted_join(
            txn.table(table_name).withColumn("_key", merge_key),
            keys_df,
            ["_key"],
            "left_semi",
            match_nulls=True,
        )
    affected_partitions = [
        value for (value,) in matched_df.select(partition_column).distinct().collect()
    ]
    affected_df = txn.table(table_name, partitions=affected_partitions).withColumn(
        "_key", merge_key
    )
    retained_df = salted_join(
        affected_df, keys_df, ["_key"], "left_anti", match_nulls=True
    )
    txn.replace_partitions(
        table_name, affected_partitions, retained_df.drop("_key").unionByName(insert_df)
    )


def quarantine_feed_rows(txn: Update, feed_name: str, rejected_df: DataFrame) -> None:
    """Append rejected rows not already in ``quarantine.<feed_name>``, respecting duplicate counts (EXCEPT ALL)."""
    table_name = f"quarantine.{feed_name}"
    if table_name not in txn.state.tables:
        txn.replace(table_name, rejected_df)
        return
    extract_dates = rejected_df.select(EXTRACT_DATE).distinct()
    txn.append(
        table_name,
        rejected_df.exceptAll(
            salted_join(
                txn.table(table_name), extract_dates, [EXTRACT_DATE], "left_semi"
            )
        ),
    )


def build_partition_filter(column: str, values: Iterable[Any]) -> Column:
    """Build a null-safe filter on partition values that Spark can use for partition pruning."""
    values = list(values)
    matches_value = (
        F.col(column)
        .cast("string")
        .isin([str(value) for value in values if value is not None])
    )
    return F.when(F.isnull(column), None in values).otherwise(matches_value)
