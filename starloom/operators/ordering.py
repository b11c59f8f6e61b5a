"""Row numbers, running totals and lead values without sending a whole table or hot key to one task.

Global operations range-partition and sort the table in parallel. Each partition is numbered or
summed independently, then offset by the total of the preceding partitions. Grouped operations use
a standard window for regular keys and range partitioning for hot keys.

``order`` should break all ties between distinct rows; identical rows get consecutive positions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.skew import (
    find_hot_keys,
    null_safe_join,
    salted_join,
    shuffle_partition_count,
)
from starloom.sources.scratch import checkpoint, materialize

SortOrder = Sequence[str | Column]

# monotonically_increasing_id stores the row index within each partition in its lower 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1

# Caps the size of the offset array and keeps part numbers at five digits so file names sort correctly.
_MAX_RANGES = 100_000


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, beginning at ``start``."""
    sorted_df = materialize(_range_partition_and_sort(df, order))
    return sorted_df.select(
        _global_row_number(sorted_df, start).alias(output_col), *df.columns
    )


def sort_and_number(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Number rows like ``number_rows``, preserving partition and row order for a sorted write."""
    sorted_df = checkpoint(_range_partition_and_sort(df, order))
    return sorted_df.select(
        _global_row_number(sorted_df, 1).alias(output_col), *df.columns
    )


def add_global_running_total(
    df: DataFrame, order: SortOrder, value_col: str, pos_col: str, sum_col: str
) -> DataFrame:
    """Add a global row number as ``pos_col`` and the running total of an integer column as ``sum_col``."""
    sorted_df = materialize(_range_partition_and_sort(df, order))
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = F.sum(F.zeroifnull(value_col)).over(window) + _range_offset(
        sorted_df, total(value_col)
    )
    return sorted_df.select(
        *df.columns,
        _global_row_number(sorted_df, 1).alias(pos_col),
        running_sum.alias(sum_col),
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value_col: str, sum_col: str
) -> DataFrame:
    """Add the running total of an integer column within each group, including the current row."""

    def sum_with_window(regular_df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return regular_df.withColumn(
            sum_col, F.sum(F.zeroifnull(value_col)).over(window)
        )

    def sum_with_range_partitions(hot_df: DataFrame) -> DataFrame:
        global_totals = add_global_running_total(
            hot_df, [*keys, *order], value_col, "_position", sum_col
        )
        preceding_total = F.col(sum_col) - F.zeroifnull(value_col)
        group_offsets = global_totals.groupBy(*keys).agg(
            F.min_by(preceding_total, "_position").alias("_before")
        )
        return (
            salted_join(
                global_totals, materialize(group_offsets), keys, match_nulls=True
            )
            .withColumn(sum_col, F.col(sum_col) - F.col("_before"))
            .drop("_position", "_before")
        )

    return _apply_with_skew_split(df, keys, sum_with_window, sum_with_range_partitions)


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return running_total(
        df.withColumn("_one", F.lit(1)), keys, order, "_one", output_col
    ).drop("_one")


def add_lead_value(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the next row in the same group, or null for the group's last row."""

    def lead_with_window(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumn(
            output_col,
            F.lead(value_col).over(Window.partitionBy(*keys).orderBy(*order)),
        )

    def lead_with_self_join(hot_df: DataFrame) -> DataFrame:
        numbered = number_rows(hot_df, [*keys, *order], "_position")
        next_rows = numbered.select(
            F.expr("_position - 1 AS _position"),
            *keys,
            F.col(value_col).alias(output_col),
        )
        return null_safe_join(numbered, next_rows, ["_position", *keys], "left").drop(
            "_position"
        )

    return _apply_with_skew_split(df, keys, lead_with_window, lead_with_self_join)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, with their row numbers in ``output_col``.

    Spark also applies limits below 1000 before the shuffle, so each task shuffles at most
    ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def _apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return transform_regular(df)
    regular_result = transform_regular(null_safe_join(df, hot_keys, keys, "left_anti"))
    return regular_result.unionByName(
        transform_hot(null_safe_join(df, hot_keys, keys, "left_semi"))
    )


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and add ``_range`` and ``_row``. Materialize the result, as Spark resamples range bounds on each run."""
    partition_args = [_MAX_RANGES] if shuffle_partition_count(df) > _MAX_RANGES else []
    # Break ties by input partition ID. This spreads heavily duplicated rows across partitions
    # and, unlike a random salt, is deterministic across task retries.
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            F.expr("spark_partition_id() AS _range"),
            F.expr(f"monotonically_increasing_id() & {_PARTITION_ROW_MASK} AS _row"),
        )
    )


def _global_row_number(sorted_df: DataFrame, start: int) -> Column:
    return _range_offset(sorted_df, F.count("*")) + F.expr(f"_row + {start}")


def _range_offset(sorted_df: DataFrame, measure: Column) -> Column:
    """Return the sum of ``measure`` over all preceding range partitions. Collects one value per partition."""
    if len(sorted_df.inputFiles()) == 1:
        return F.lit(0)
    totals = dict(sorted_df.groupBy("_range").agg(measure).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return F.expr(f"array({offsets})[_range]")
