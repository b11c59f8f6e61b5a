"""Fuzzy matching of records within an edit distance of 1, without pairwise comparison.

Records with the same blocking key and text values are first grouped into a *profile*. Two profiles
are one edit apart if and only if they share the prefix and suffix around the edit, so an equi-join
on prefix and suffix finds every match with no false positives, regardless of block size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import salted_join
from starloom.sources.scratch import materialize

# Large profiles are split into tiles of roughly this many members to distribute pair generation.
TILE_SIZE = 1000


@dataclass(frozen=True)
class FuzzyMatches:
    """Matches between profiles, each identified by its block and its smallest ID, ``leader``."""

    members: DataFrame  # block, leader, size, id
    profiles: DataFrame  # block, leader, size
    neighbours: DataFrame  # block, leader, other: one row per pair of profiles at edit distance 1

    def links(self) -> DataFrame:
        """Return a linear number of edges (``a``, ``b``) with the same connected components as ``pairs``."""
        member_edges = self.members.selectExpr("id AS a", "leader AS b").filter(
            "a != b"
        )
        return member_edges.unionByName(
            self.neighbours.selectExpr("leader AS a", "other AS b")
        )

    def pairs(self, tile_size: int = TILE_SIZE) -> DataFrame:
        """Return every pair of matching IDs, ``id_a`` < ``id_b``, with its edit ``distance`` (0 or 1)."""
        exact_matches = self.profiles.filter("size > 1").selectExpr(
            "block", "leader", "leader AS other", "0 AS distance"
        )
        matches = exact_matches.unionByName(
            self.neighbours.withColumn("distance", F.lit(1))
        )
        num_tiles_expr = f"ceil(size / {tile_size})"
        tiled_matches = (
            matches.join(
                self.profiles.withColumnRenamed("leader", "other"), ["block", "other"]
            )
            .selectExpr("*", f"explode(sequence(0, {num_tiles_expr} - 1)) AS tile")
            .drop("size")
        )
        left = salted_join(
            self.members, materialize(tiled_matches), ["block", "leader"]
        )
        right = self.members.selectExpr(
            "block",
            "leader AS other",
            "id AS other_id",
            f"pmod(xxhash64(id), {num_tiles_expr}) AS tile",
        )
        return (
            left.join(right, ["block", "other", "tile"])
            .filter("id != other_id")
            .groupBy(
                F.least("id", "other_id").alias("id_a"),
                F.greatest("id", "other_id").alias("id_b"),
            )
            .agg(F.min("distance").alias("distance"))
        )


def find_fuzzy_matches(
    df: DataFrame, id_col: str, block_col: str, text_cols: Sequence[str]
) -> FuzzyMatches:
    """Match rows with the same ``block_col`` whose total edit distance across ``text_cols`` is at most 1.

    An edit inserts, deletes or replaces one code point. An ID may appear once per block. Rows
    with a null in any of these columns never match.
    """
    records = df.dropna(subset=[id_col, block_col, *text_cols]).select(
        F.col(id_col).alias("id"),
        F.col(block_col).alias("block"),
        F.array(*text_cols).alias("texts"),
    )
    records = materialize(records)
    profiles = materialize(
        records.groupBy("block", "texts").agg(
            F.min("id").alias("leader"), F.count("*").alias("size")
        )
    )
    members = salted_join(records, profiles, ["block", "texts"]).select(
        "block", "leader", "size", "id"
    )
    return FuzzyMatches(
        members, profiles.drop("texts"), _find_single_edit_pairs(profiles)
    )


def _find_single_edit_pairs(profiles: DataFrame) -> DataFrame:
    # Only one text value may differ, so the others become part of the join key as ``context``.
    texts = profiles.selectExpr("*", "posexplode(texts) AS (place, text)").selectExpr(
        "block",
        "leader",
        "text",
        "concat(slice(texts, 1, place), array(NULL), slice(texts, place + 2, size(texts))) AS context",
    )
    shared_contexts = texts.groupBy("block", "context").count().filter("count > 1")
    # A gap of 1 deletes a character; a gap of 0 marks where the other string has an extra one.
    splits = (
        texts.join(shared_contexts, ["block", "context"], "left_semi")
        .selectExpr("*", "explode(sequence(0, length(text))) AS cut")
        .selectExpr("*", "explode(array(0, 1)) AS gap")
        .filter("cut + gap <= length(text)")
        .selectExpr(
            "block",
            "context",
            "left(text, cut) AS head",
            "substr(text, cut + gap + 1) AS tail",
            "leader",
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the explodes above and could trigger a broadcast.
    other_splits = splits.withColumnRenamed("leader", "other").hint("merge")
    return (
        splits.join(other_splits, ["block", "context", "head", "tail"])
        .filter("leader < other")
        .select("block", "leader", "other")
        .distinct()
    )
