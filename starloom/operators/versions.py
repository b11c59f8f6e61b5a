"""Operators for tables that hold multiple versions of each entity.

Ties are broken by the remaining columns in schema order, ascending, so results are deterministic
regardless of input order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import (
    SortOrder,
    top_n_per_group,
    add_lead_value,
    number_rows_per_group,
)


def keep_latest(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``recency_columns``. Nulls sort as oldest."""
    return top_n_per_group(
        df, keys, newest_first(df, keys, recency_columns), 1, "_place"
    ).drop("_place")


def rank_versions(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str], rank_column: str
) -> DataFrame:
    """Number each key's rows from newest to oldest. Row 1 is the one that ``keep_latest`` keeps."""
    return number_rows_per_group(
        df, keys, newest_first(df, keys, recency_columns), rank_column
    )


def close_intervals(
    df: DataFrame, keys: Sequence[str], start_column: str, end_column: str
) -> DataFrame:
    """Set ``end_column`` to the day before the key's next start date, or null if there is none."""
    order_by = [start_column, *_other_columns(df, [*keys, start_column])]
    return (
        add_lead_value(df, keys, order_by, start_column, "_next_start")
        .withColumn(end_column, F.expr("date_sub(date(_next_start), 1)"))
        .drop("_next_start")
    )


def current_versions(df: DataFrame, end_column: str) -> DataFrame:
    """Return the current versions: rows where ``end_column`` is null."""
    return df.filter(F.isnull(end_column))


def newest_first(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> SortOrder:
    """Return the sort order that ranks a key's versions from newest to oldest."""
    return [
        *map(F.desc_nulls_last, recency_columns),
        *_other_columns(df, [*keys, *recency_columns]),
    ]


def _other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in excluded]
