"""Lookup joins, anti-joins and as-of joins that handle key skew on either side."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import SortOrder, top_n_per_group
from starloom.operators.sizing import join_partition_count
from starloom.operators.skew import (
    count_values,
    fits_broadcast,
    hot_among,
    find_hot_keys,
    find_hot_keys_by_column,
    fits_broadcast_row_limit,
    is_small,
    materialize_if_needed,
    salted_join,
)
from starloom.parallel import parallel_map
from starloom.sources.scratch import materialize

# Maximum number of versions a row is compared against in the final step of an as-of join.
VERSIONS_PER_BLOCK = 64

# Spark's broadcast threshold uses compressed file size, but the in-memory hash table can be 50x larger.
MAX_BROADCAST_ROWS = 5_000_000


@dataclass(frozen=True)
class Lookup:
    """A lookup join that adds ``columns`` from ``table`` where its ``key`` equals the input's ``on``.

    ``is_catalogue`` marks a stored table that is usually much smaller than the input, such as products. If it passes
    ``fits_broadcast_row_limit``, it is broadcast even above Spark's byte threshold to avoid shuffling the input.

    A table exceeding ``max_broadcast_rows`` is shuffled even below that threshold, unless both sides are small.
    """

    table: DataFrame
    key: Column
    on: Column
    columns: Sequence[str]
    is_unique: bool = False
    is_catalogue: bool = False
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    @classmethod
    def presence(
        cls, table: DataFrame, key: Column, on: Column, flag_col: str
    ) -> Lookup:
        """Build a lookup that adds ``flag_col``: true if the key exists in ``table``, otherwise null."""
        keys = table.select(key.alias("_key"), F.lit(True).alias(flag_col)).distinct()
        return cls(keys, F.col("_key"), on, [flag_col], is_unique=True)


def left_join_lookups(
    df: DataFrame, *lookups: Lookup, spread_by: str | None = None
) -> DataFrame:
    """Left join each lookup to ``df``, adding its columns (null for unmatched rows).

    Null keys never match, and duplicate lookup keys fan out rows. ``spread_by`` is passed to ``salted_join``.
    """
    tables = [_prepare_lookup_table(lookup, df) for lookup in lookups]
    shuffled = [
        index
        for index, lookup in enumerate(lookups)
        if not _should_broadcast(lookup, tables[index], df)
    ]
    num_partitions = join_partition_count(df) if shuffled else None
    get_hot_keys = cache(
        lambda: find_hot_keys_by_column(
            df, [lookups[i].on for i in shuffled], "_key", num_partitions
        )
    )

    def join_table(index: int, left: DataFrame, right: DataFrame) -> DataFrame:
        if index not in shuffled:
            return left.join(F.broadcast(right), "_key", "left")
        shuffle_index = shuffled.index(index)
        shuffle_join = partial(
            salted_join, width=num_partitions, spread_by=spread_by, may_broadcast=False
        )
        return shuffle_join(
            left,
            right,
            ["_key"],
            "left",
            find_hot=lambda: get_hot_keys()[shuffle_index],
        )

    def estimate_shuffle_cost(index: int) -> tuple[bool, int]:
        # Added columns increase the size of every later shuffle. A single column usually just replaces its join key.
        num_columns = len(lookups[index].columns)
        return num_columns > 1 and index not in shuffled, num_columns

    enriched, current_key = df, None
    for index in sorted(range(len(lookups)), key=estimate_shuffle_cost):
        on = lookups[index].on
        # Reuse the key column when consecutive lookups share a join key to avoid another shuffle.
        if not on._jc.equals(current_key):
            enriched = enriched.withColumn("_key", on)
            current_key = on._jc
        enriched = _join_lookup(
            enriched, lookups[index], tables[index], partial(join_table, index)
        )
    return enriched.select(
        *df.columns, *(column for lookup in lookups for column in lookup.columns)
    )


def left_anti_join(
    df: DataFrame, on: Column, parent: DataFrame, key: Column
) -> DataFrame:
    """Return rows whose ``on`` has no matching ``key`` in ``parent``, including rows where ``on`` is null."""
    keyed = df.withColumn("_key", on)
    parent_keys = parent.select(key.alias("_key")).distinct()
    if fits_broadcast(parent_keys):
        return salted_join(keyed, parent_keys, ["_key"], "left_anti").drop("_key")
    # Missing keys are usually few enough to broadcast, which avoids shuffling full rows.
    all_keys = keyed.selectExpr("_key", "false AS _in_parent").union(
        parent.select(key, F.lit(True))
    )
    key_presence = all_keys.groupBy("_key").agg(F.bool_or("_in_parent").alias("_found"))
    missing_keys = materialize(key_presence.filter("_key IS NULL OR NOT _found"))
    return salted_join(
        keyed, missing_keys, ["_key"], "left_semi", match_nulls=True
    ).drop("_key")


def null_aware_anti_join(
    df: DataFrame, on: Column, parent: DataFrame, key: Column
) -> DataFrame:
    """Return rows that satisfy SQL's ``on NOT IN (SELECT key FROM parent)``.

    Any null key in the parent makes the result empty, and a null ``on`` qualifies only if the parent is empty.
    Unlike Spark's native ``NOT IN``, this does not force a broadcast of the parent regardless of its size.
    """
    return (
        flag_not_in(df, {"_missing": (on, parent.select(key))})
        .filter("_missing")
        .drop("_missing")
    )


def flag_not_in(
    df: DataFrame, checks: Mapping[str, tuple[Column, DataFrame]]
) -> DataFrame:
    """Add a flag column per check: true for rows ``null_aware_anti_join`` would return, otherwise null.

    ``checks`` maps each flag name to a key expression and a single-column parent. One scan of ``df`` finds the
    missing keys for all checks. They are usually few enough to broadcast, which avoids shuffling full rows.
    """
    key_counts = dict(
        zip(checks, count_values(df, [on for on, _ in checks.values()], "_key"))
    )

    def find_missing_keys(name: str) -> DataFrame:
        parent_keys = checks[name][1].toDF("_key").distinct()
        # True if the parent contains a null key, false if it does not, and null if it is empty.
        has_null = parent_keys.agg(F.bool_or(F.isnull("_key"))).scalar()
        candidates = key_counts[name].filter(
            F.isnull(has_null) | (F.isnotnull("_key") & ~has_null)
        )
        return materialize(
            candidates.join(parent_keys, "_key", "left_anti").select(
                "_key", F.lit(True).alias(name)
            )
        )

    flagged = df
    for (name, (on, _)), missing_keys in zip(
        checks.items(), parallel_map(df.sparkSession, find_missing_keys, checks)
    ):
        keyed = flagged.withColumn("_key", on)
        find_hot = partial(hot_among, key_counts[name], ["_key"])
        flagged = salted_join(
            keyed, missing_keys, ["_key"], "left", match_nulls=True, find_hot=find_hot
        )
    return flagged.drop("_key")


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    start: str,
    preference: SortOrder,
    block_size: int = VERSIONS_PER_BLOCK,
) -> DataFrame:
    """Left join each row to the latest version of its key that starts on or before ``day``.

    ``preference`` breaks ties between versions with the same start date, leaving at most one
    version per key and day. Long histories are joined in two steps, first to a block of versions
    and then within that block, to avoid comparing each row against every version.
    """
    value_cols = [column for column in versions.columns if column not in (key, start)]
    deduplicated = top_n_per_group(
        versions.dropna(subset=[key, start]), [key, start], preference, 1, "_place"
    )
    window = Window.partitionBy(key).orderBy(start)
    intervals = materialize_if_needed(
        deduplicated.select(
            key,
            F.unix_date(start).alias("_from"),
            F.lead(F.unix_date(start), default=2**31 - 1).over(window).alias("_until"),
            F.ceil(F.row_number().over(window) / block_size).alias("_block"),
            *value_cols,
        )
    )
    in_interval = F.expr(f"unix_date(`{day}`) >= _from AND unix_date(`{day}`) < _until")
    range_join = partial(
        salted_join, how="left", condition=in_interval, width=join_partition_count(df)
    )
    if intervals.filter("_block > 1").isEmpty():
        return range_join(df, intervals, [key]).select(*df.columns, *value_cols)

    blocks = intervals.groupBy(key, "_block").agg(
        F.min("_from").alias("_from"), F.max("_until").alias("_until")
    )
    with_block = range_join(df, blocks, [key]).drop("_from", "_until")
    return range_join(with_block, intervals, [key, "_block"]).select(
        *df.columns, *value_cols
    )


def _prepare_lookup_table(lookup: Lookup, df: DataFrame) -> DataFrame:
    table = lookup.table.select(lookup.key.alias("_key"), *lookup.columns).filter(
        "_key IS NOT NULL"
    )
    if lookup.columns or (fits_broadcast(table) and is_small(table) and is_small(df)):
        return table
    # With no columns to add, only the few duplicate keys affect the result, by fanning out rows.
    duplicate_keys = materialize(table.groupBy("_key").count().filter("count > 1"))
    return materialize(salted_join(table, duplicate_keys, ["_key"], "left_semi"))


def _should_broadcast(lookup: Lookup, table: DataFrame, df: DataFrame) -> bool:
    if fits_broadcast(table):
        return (
            is_small(table) and is_small(df)
        ) or table.count() <= lookup.max_broadcast_rows
    return lookup.is_catalogue and not is_small(df) and fits_broadcast_row_limit(table)


def _join_lookup(
    df: DataFrame,
    lookup: Lookup,
    table: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    hot_keys = None if lookup.is_unique else find_hot_keys(table, ["_key"])
    if hot_keys is None:
        return join_fn(df, table)

    # Swap the join sides for the lookup's hot keys. Rows with these keys always match, so an inner join is safe.
    regular_df, regular_table = (
        side.join(hot_keys, "_key", "left_anti") for side in (df, table)
    )
    hot_df, hot_table = (
        side.join(hot_keys, "_key", "left_semi") for side in (df, table)
    )
    regular_result = join_fn(regular_df, regular_table)
    return regular_result.unionByName(salted_join(hot_table, hot_df, ["_key"]))
