"""Build range predicates from a set of string keys to enable data skipping on sorted files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
_MAX_PREFIX_LENGTH = 16


def build_range_filter(
    keys: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate of at most ``max_ranges`` ranges covering every non-null value of ``column`` in ``keys``.

    Keys are grouped into one range per prefix, using the longest prefix length that stays within the limit.
    An old outlier key therefore gets its own narrow range instead of widening the range of recent keys.
    """
    prefixes = keys.dropna(subset=[column]).select(
        F.col(column).alias("key"),
        F.expr(f"explode(sequence(0, {_MAX_PREFIX_LENGTH})) AS size"),
    )
    bounds = prefixes.groupBy("size", F.left("key", "size")).agg(
        F.min("key").alias("low"), F.max("key").alias("high")
    )
    # Longer prefixes never yield fewer ranges, so this limit includes all ranges for every eligible prefix length.
    candidates = (
        bounds.orderBy("size")
        .limit((max_ranges + 1) * (_MAX_PREFIX_LENGTH + 1))
        .collect()
    )
    lengths = range(_MAX_PREFIX_LENGTH + 1)
    by_length = [
        sorted((row.low, row.high) for row in candidates if row.size == length)
        for length in lengths
    ]
    cutoff = next(
        (length for length, ranges in enumerate(by_length) if len(ranges) > max_ranges),
        len(by_length),
    )
    return (
        _in_ranges(F.col(column), by_length[cutoff - 1]) if candidates else F.lit(False)
    )


def _in_ranges(key: Column, ranges: Sequence[tuple[str, str]]) -> Column:
    """Express a binary search over ``ranges`` as simple comparisons that support Parquet predicate pushdown."""
    in_bounds = key.between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    return (
        in_bounds & (_in_ranges(key, ranges[:mid]) | _in_ranges(key, ranges[mid:]))
        if mid
        else in_bounds
    )
