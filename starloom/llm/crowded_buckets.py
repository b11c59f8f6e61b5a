"""Split skewed LSH buckets of documents that share boilerplate but are not duplicates, keeping all similar pairs.

Pages from one site or files under one licence match on entire MinHash bands, and comparing them pairwise
would take quadratic time. Computing each shingle's document frequency takes linear time and bounds the
Jaccard similarity of every pair: the intersection is at most the shingles that either document shares with
any other, and the union is at least one document's shingles plus those unique to the other.

Two similar documents either share a rare shingle, which puts them in the small bucket of documents containing
it, or are similar on common shingles alone. Only documents whose bound allows the latter stay in the original
bucket.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import annotate
from starloom.llm.minhash import ShingleSets, SimilarityTest
from starloom.operators.skew import salted_join
from starloom.sources.scratch import materialize


def split_skewed_buckets(
    members: DataFrame,
    texts: DataFrame,
    similarity_test: SimilarityTest,
    shingle_words: int,
    max_rare_doc_freq: int,
) -> DataFrame:
    """Split buckets so that any two similar ``members`` of a bucket with different roots still share a bucket.

    ``members`` and the result contain ``bucket``, ``node``, ``root``, ``n_shingles`` and any other node
    attributes. ``texts`` maps each ``node`` to its ``text``.
    """
    shared_counts = materialize(
        _count_shared_shingles(members, texts, shingle_words, max_rare_doc_freq)
    )
    node_counts = shared_counts.groupBy("node").agg(
        F.sum("count").alias("shared"),
        F.sum(F.when(F.isnull("circle"), F.col("count")).otherwise(0)).alias("common"),
    )
    member_stats = materialize(members.join(node_counts, "node"))
    bucket_minimums = member_stats.groupBy("bucket").agg(
        *(
            F.min(F.col("n_shingles") - F.col(kind)).alias(f"fewest_not_{kind}")
            for kind in ("shared", "common")
        )
    )

    def can_reach_threshold(kind: str) -> Column:
        return similarity_test.reaches(
            F.col(kind), F.col("n_shingles") + F.col(f"fewest_not_{kind}")
        )

    candidates = salted_join(
        member_stats, materialize(bucket_minimums), ["bucket"]
    ).filter(can_reach_threshold("shared"))
    rare_shingle_buckets = shared_counts.filter("circle IS NOT NULL").selectExpr(
        "node", "circle AS bucket"
    )
    rebucketed = (
        candidates.select(members.columns)
        .drop("bucket")
        .distinct()
        .join(rare_shingle_buckets, "node")
    )
    return (
        candidates.filter(can_reach_threshold("common"))
        .select(members.columns)
        .unionByName(rebucketed)
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int, max_rare_doc_freq: int
) -> DataFrame:
    """Count each node's shingles that also occur under another root, grouped by ``circle``.

    For a rare shingle, ``circle`` is a hash of the nodes containing it, so a whole shared passage maps to one
    value. For a common shingle it is null.
    """

    def extract_shingles(batch: pa.Array) -> dict:
        return {"shingles": ShingleSets.of(batch, shingle_words).lists()}

    texts_with_roots = texts.join(members.select("node", "root").distinct(), "node")
    node_shingles = annotate(
        texts_with_roots, "text", "shingles array<long>", lambda: extract_shingles
    ).select("node", "root", F.explode("shingles").alias("shingle"))
    shingle_stats = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_shared"),
        F.when(F.count("*") <= max_rare_doc_freq, F.bit_xor(F.xxhash64("node"))).alias(
            "circle"
        ),
    )
    shared_shingles = materialize(
        shingle_stats.filter("is_shared").select("shingle", "circle")
    )
    return (
        salted_join(node_shingles, shared_shingles, ["shingle"])
        .groupBy("node", "circle")
        .count()
    )
