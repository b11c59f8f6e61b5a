"""Handle data skew so that a hot key does not overload a single task.

Partial aggregation mitigates skew in a ``groupBy``, but not in a join or a window. Adaptive query
execution (AQE) splits only some skewed joins; for example, it skips joins against an aggregate.
Operators therefore count keys first and process hot keys separately. Both code paths produce
exact results, so the row limit below only affects performance.
"""

from collections.abc import Callable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize, materialize_with_count

MAX_GROUP_ROWS_SETTING = "spark.starloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Key sets larger than this use a regular join instead of a broadcast join.
MAX_BROADCAST_KEYS = 1_000_000

# Approximate size of a full row in Parquet.
_STORED_BYTES_PER_ROW = 32

# Tracking this many items per shuffle partition bounds the sketch error to a sixth of a partition's rows.
_SKETCHED_PER_PARTITION = 32
_MIN_SKETCHED, _MAX_SKETCHED = 1_000, 1_000_000
_SKETCHABLE_TYPES = ("string", "int", "bigint")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], width: int | None = None
) -> DataFrame | None:
    """Return the keys that exceed the per-task row limit, each with its salt bucket count in ``_pieces``.

    Returns ``None`` if there are no hot keys. The result has at most about (input rows / limit) rows.
    The bucket count is capped at the shuffle partition count: ``width`` if given, else the session's.
    """
    if len(keys) == 1:
        return find_hot_keys_by_column(df, [F.col(keys[0])], keys[0], width)[0]
    return (
        None
        if is_small(df)
        else hot_among(df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, width)
    )


def hot_among(
    key_counts: DataFrame, keys: Sequence[str], width: int | None = None
) -> DataFrame | None:
    """Find hot keys like ``find_hot_keys``, using precomputed per-key counts in the ``_rows`` column."""
    limit = _max_group_rows(key_counts)
    bucket_count_expr = f"least(ceil(_rows / {limit}), {width or shuffle_partition_count(key_counts)}) AS _pieces"
    hot_keys, num_keys = materialize_with_count(
        key_counts.filter(f"_rows > {limit}").select(*keys, F.expr(bucket_count_expr))
    )
    if num_keys == 0:
        return None
    return F.broadcast(hot_keys) if num_keys <= MAX_BROADCAST_KEYS else hot_keys


def find_hot_keys_by_column(
    df: DataFrame, columns: Sequence[Column], name: str, width: int | None = None
) -> list[DataFrame | None]:
    """Return the ``find_hot_keys`` result for each column, aliased as ``name``, in one pass over ``df``."""
    if is_small(df):
        return [None] * len(columns)
    value_counts = count_values(
        df, columns, name, _max_group_rows(df), width or shuffle_partition_count(df)
    )
    return [hot_among(counts, [name], width) for counts in value_counts]


def count_values(
    df: DataFrame,
    columns: Sequence[Column],
    name: str,
    threshold: int = 0,
    width: int | None = None,
) -> list[DataFrame]:
    """Return each column's values (as ``name``) whose ``_rows`` count exceeds ``threshold``. Scans ``df`` once.

    If ``width`` is set, counts may be approximate: accurate enough to balance a shuffle with that many partitions.
    Each task then emits a frequent-items sketch, whereas exact counts would shuffle all of its distinct values.
    """
    aliases = [f"_value_{index}" for index in range(len(columns))]
    values = df.select(
        *(column.alias(alias) for column, alias in zip(columns, aliases))
    )
    if width and all(dtype in _SKETCHABLE_TYPES for _, dtype in values.dtypes):
        return [
            counts.filter(F.col("_rows") > threshold)
            for counts in _approx_value_counts(values, name, width)
        ]
    counts = values.groupingSets([[alias] for alias in aliases], *aliases).agg(
        F.count("*").alias("_rows"),
        *(F.grouping(alias).alias(f"{alias}_unused") for alias in aliases),
    )
    materialized = materialize(counts.filter(F.col("_rows") > threshold))
    return [
        materialized.filter(f"{alias}_unused = 0").select(
            F.col(alias).alias(name), "_rows"
        )
        for alias in aliases
    ]


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    match_nulls: bool = False,
    find_hot: Callable[[], DataFrame | None] | None = None,
    width: int | None = None,
    spread_by: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates skew on any join key of ``df``, including null.

    If ``may_broadcast`` is set and ``other`` fits the broadcast threshold, it is broadcast and ``df`` is not shuffled.
    Otherwise hot keys are split into salt buckets, and matching rows of ``other`` are replicated to each bucket.
    ``find_hot`` optionally supplies the ``find_hot_keys`` result more cheaply than counting keys in ``df``.
    ``width`` sets the partition count of a shuffle join, unless the join is null-safe.
    If a hot key's rows are clustered in the input, set ``spread_by`` to a column that varies across them.
    """
    is_broadcastable = fits_broadcast(other)
    if is_broadcastable and may_broadcast:
        return _join_on(df, F.broadcast(other), keys, how, condition, match_nulls)

    def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        # Without the merge hint, Spark would auto-broadcast a table that fits the threshold.
        return _join_on(
            left,
            right.hint("merge") if is_broadcastable else right,
            on,
            how,
            condition,
            match_nulls,
            width,
        )

    hot_keys = find_hot() if find_hot else find_hot_keys(df, keys, width)
    if hot_keys is None:
        return shuffle_join(df, other, keys)

    # Derive the salt from the input partition ID. Unlike a random salt, it is stable across task retries.
    salt = (
        F.pmod(F.hash(F.spark_partition_id(), spread_by), 2**31 - 1)
        if spread_by
        else F.spark_partition_id()
    )
    salted = (
        null_safe_join(df.withColumn("_salt", salt), hot_keys, keys, "left")
        .withColumn("_salt", F.expr("coalesce(_salt % _pieces, 0)"))
        .drop("_pieces")
    )
    replicated = (
        null_safe_join(other, hot_keys, keys, "left")
        .withColumn("_salt", F.expr("explode(sequence(0, coalesce(_pieces, 1) - 1))"))
        .drop("_pieces")
    )
    return shuffle_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, without salting."""
    return _join_on(df, other, keys, how, condition=None, match_nulls=True)


def repartition_for_fanout(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions, even for small inputs, before each row is exploded into many."""
    return df.repartition(shuffle_partition_count(df), *columns)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` fits in a single task, based on its estimated input and output sizes."""
    # Column pruning lowers the size estimate but not the row count, so check the input sizes too.
    size_bytes = max(sum(input_sizes(df)), _estimated_bytes(_optimized_plan(df)))
    return size_bytes <= _max_group_rows(df) * _STORED_BYTES_PER_ROW


def input_sizes(df: DataFrame) -> list[int]:
    """Return Spark's size estimate, in bytes, for each input that ``df`` reads."""
    leaves = _optimized_plan(df).collectLeaves()
    return [_estimated_bytes(leaves.apply(index)) for index in range(leaves.size())]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return _estimated_bytes(_optimized_plan(df)) <= _broadcast_threshold(df)


def fits_broadcast_row_limit(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``df`` is within the broadcast row limit. Triggers a count."""
    return _broadcast_threshold(df) > 0 and df.count() <= MAX_BROADCAST_KEYS


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _approx_value_counts(values: DataFrame, name: str, width: int) -> list[DataFrame]:
    sketch_size = min(
        max(width * _SKETCHED_PER_PARTITION, _MIN_SKETCHED), _MAX_SKETCHED
    )
    top_k_exprs = (
        F.expr(f"approx_top_k({column}, {sketch_size}, {sketch_size}) AS {column}")
        for column in values.columns
    )
    # Keep one sketch per partition, since merging them all would bottleneck on a single task.
    sketches = values.groupBy(F.spark_partition_id().alias("_task")).agg(*top_k_exprs)
    if len(values.columns) > 1:
        sketches = materialize(sketches)
    return [
        sketches.select(F.inline(column))
        .groupBy(F.col("item").alias(name))
        .agg(F.sum("count").alias("_rows"))
        for column in values.columns
    ]


def _join_on(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    match_nulls: bool,
    width: int | None = None,
) -> DataFrame:
    if width and not match_nulls:
        df = df.repartition(width, *keys)
        other = other.repartition(width, *keys)
    aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    keys_match = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return df.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


def _estimated_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
