"""Exact and approximate statistics for data profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.checks import count_rows
from starloom.operators.ordering import running_total
from starloom.operators.reshape import union_labelled
from starloom.operators.skew import find_hot_keys, salted_join
from starloom.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8 percent in 8 KB.
HLL_PRECISION = 14

# Tracking this many values keeps the frequent-items sketch's error below 0.1 percent of the row count.
MAX_TRACKED_VALUES = 3000

# Sketches are pre-aggregated into this many groups so no single task receives one from every scan task.
_MERGE_GROUPS = 256


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``raw_value`` in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column_name", "raw_value")
    return count_rows(unpivoted, "column_name", "raw_value")


def key_coverage(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows per non-null key in each source, with one count column named after each source."""
    all_keys = union_labelled(
        {name: df.select(key).dropna() for name, df in sources.items()}, "_source"
    )
    return all_keys.groupBy(key).agg(
        *(F.count_if(F.col("_source") == name).alias(name) for name in sources)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's value at rank ceil(n / 2), using value counts to avoid collecting a group in one task."""
    counts = materialize(count_rows(df.dropna(subset=[value_col]), *keys, value_col))
    totals = counts.groupBy(*keys).agg(F.sum("row_count").alias("_size"))
    cumulative = running_total(counts, keys, [value_col], "row_count", "_reached")
    joined = salted_join(
        cumulative,
        totals,
        keys,
        match_nulls=True,
        find_hot=lambda: find_hot_keys(counts, keys),
    )
    return (
        joined.filter("_reached * 2 >= _size")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[int]]:
    """Return each integer column's exact quantiles, at ranks ceil(n * k / parts) for 0 < k < parts.

    Only the cut points are collected to the driver. A column with no non-null values gets an empty list.
    """
    counts = materialize(value_counts(df, columns).dropna())
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("_size"))
    cumulative = running_total(
        counts, ["column_name"], ["raw_value"], "row_count", "_reached"
    )
    cut_exprs = (
        F.expr(f"min(raw_value) FILTER (WHERE _reached * {parts} >= _size * {k})")
        for k in range(1, parts)
    )
    # The totals have only one row per column, so they are safe to broadcast.
    quantiles = (
        cumulative.join(F.broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(F.array(*cut_exprs))
    )
    return {**dict.fromkeys(columns, []), **dict(quantiles.collect())}


def count_null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns of ``df``."""
    return F.expr(" + ".join(f"count_if(`{column}` IS NULL)" for column in df.columns))


def distinct_sketch(column: str) -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of non-null values of any type."""
    hash_expr = f"CASE WHEN `{column}` IS NOT NULL THEN xxhash64(`{column}`) END"
    return F.expr(f"hll_sketch_agg({hash_expr}, {HLL_PRECISION})")


def distinct_estimate(sketch_col: str) -> Column:
    """Return an aggregate expression that merges ``distinct_sketch`` results into an approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def merge_group() -> Column:
    """Return the grouping key for the first stage of a two-stage sketch merge."""
    return F.expr(f"spark_partition_id() % {_MERGE_GROUPS}")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact row and null counts and approximate distinct count in a single scan."""
    indices = range(len(df.columns))
    partial_aggs = (
        df.withColumn("_merge_group", merge_group())
        .groupBy("_merge_group")
        .agg(
            F.count("*").alias("_rows"),
            *(F.count(df.columns[i]).alias(f"_filled{i}") for i in indices),
            *(distinct_sketch(df.columns[i]).alias(f"_sketch{i}") for i in indices),
        )
    )
    merged = partial_aggs.agg(
        total("_rows").alias("_rows"),
        *(total(f"_filled{i}").alias(f"_filled{i}") for i in indices),
        *(distinct_estimate(f"_sketch{i}").alias(f"_distinct{i}") for i in indices),
    )
    stack_args = ", ".join(
        f"'{df.columns[i]}', _rows, _rows - _filled{i}, _distinct{i}" for i in indices
    )
    return merged.selectExpr(
        f"stack({len(indices)}, {stack_args}) AS (column_name, row_count, null_count, distinct_estimate)"
    )


def find_heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Find each string column's non-null values estimated to occur in at least ``min_share`` of all rows.

    Builds fixed-size sketches in a single scan without shuffling the input rows.
    """
    top_k = int(1 / min_share) + 1
    sketch_exprs = (
        f"approx_top_k_accumulate(`{c}`, {MAX_TRACKED_VALUES}) AS `{c}`"
        for c in df.columns
    )
    partial_aggs = (
        df.withColumn("_merge_group", merge_group())
        .groupBy("_merge_group")
        .agg(F.count("*").alias("_rows"), *map(F.expr, sketch_exprs))
    )
    merge_exprs = (
        f"approx_top_k_combine(`{c}`, {MAX_TRACKED_VALUES}) AS `{c}`"
        for c in df.columns
    )
    # Group by a constant so that an empty input, which has no sketch to read, produces no rows.
    merged = partial_aggs.groupBy(F.lit(True)).agg(
        F.sum("_rows").alias("_rows"), *map(F.expr, merge_exprs)
    )
    stack_args = ", ".join(
        f"'{c}', approx_top_k_estimate(`{c}`, {top_k})" for c in df.columns
    )
    return (
        merged.selectExpr(
            "_rows", f"stack({len(df.columns)}, {stack_args}) AS (column_name, _top)"
        )
        .selectExpr(
            "_rows", "column_name", "inline(_top) AS (key_value, lines_estimate)"
        )
        .filter(f"key_value IS NOT NULL AND lines_estimate >= _rows * {min_share}")
        .drop("_rows")
    )
