"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import day_literal, is_out_of_order
from starloom.functions.measures import has_invalid_measures

_WHITESPACE_PREDICATES = {
    "leading": "leading_space",
    "trailing": "trailing_space",
    "both": "leading_space OR trailing_space",
}


def count_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the ``row_count`` for each distinct key, treating nulls as a single value."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def check_unique(df: DataFrame, key: str | Column) -> DataFrame:
    """Return duplicate keys."""
    return count_rows(df, key).filter("row_count > 1")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null keys."""
    return count_rows(df, key).filter(f"row_count > 1 OR `{key}` IS NULL")


def check_whitespace(
    df: DataFrame,
    columns: Sequence[str],
    side: Literal["leading", "trailing", "both"] = "both",
) -> DataFrame:
    """Return distinct values with leading or trailing spaces in any of the columns, using a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "raw_value").selectExpr(
        "*",
        "raw_value LIKE ' %' AS leading_space",
        "raw_value LIKE '% ' AS trailing_space",
    )
    return count_rows(
        unpivoted_df.filter(_WHITESPACE_PREDICATES[side]), *unpivoted_df.columns
    ).select("column_name", "raw_value", "row_count", "leading_space", "trailing_space")


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null or negative."""
    return df.filter(f"`{column}` IS NULL OR `{column}` < 0")


def check_int_dates(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose integer date is zero or negative, the sources' usual sentinels for a missing date."""
    return df.filter(f"`{column}` <= 0")


def check_date_order(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    """Return rows where any (earlier, later) pair of columns is out of order."""
    return df.filter(is_out_of_order(*column_pairs))


def check_date_range(
    df: DataFrame, column: str, min_date: date, max_date: date
) -> DataFrame:
    """Return distinct dates outside the inclusive range, each labelled ``too_old`` or ``future``."""
    is_too_old = F.col(column) < day_literal(min_date)
    out_of_range_df = df.filter(is_too_old | (F.col(column) > day_literal(max_date)))
    return count_rows(
        out_of_range_df,
        column,
        F.when(is_too_old, "too_old").otherwise("future").alias("problem"),
    )


def check_measures(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return distinct measure combinations with a null or non-positive value, or where amount != quantity * price."""
    return count_rows(
        df.filter(has_invalid_measures(amount, quantity, price)),
        amount,
        quantity,
        price,
    )
