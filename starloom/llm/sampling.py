"""Deterministic sampling and deduplication of labeled texts for classifier training."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import annotate
from starloom.llm.minhash import ShingleSets
from starloom.llm.tables import join_lookup
from starloom.operators.ordering import top_n_per_group
from starloom.sources.scratch import materialize

MAX_LABELS = 1000

_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 32


def sample_per_label(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per label. Expects non-null ``label`` and ``text`` columns.

    Sampling is based on the text hash, so it does not depend on row order or partitioning. Prefiltering on
    that hash limits the shuffle to a small multiple of ``sample_size`` per label.
    """
    counts = (
        docs.groupBy("label")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not counts:
        return docs.select("label", "text").limit(0)
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in counts
            for value in (label, 2 * sample_size / count)
        )
    )
    hashed = docs.select(
        "label", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    candidates = hashed.filter(F.col("draw") <= fractions[F.col("label")]).distinct()
    return materialize(
        top_n_per_group(
            candidates, ["label"], ["draw", "text"], sample_size, "place"
        ).select("label", "text")
    )


def drop_near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Drop near-duplicate texts within each label, returning ``label``, ``text`` and ``weight``.

    Each text's sketch consists of its smallest shingle hashes. Within a label, each shingle hash is assigned
    to the first text whose sketch contains it, ordering texts by their own hash. A text is retained if more
    than half of its sketch is assigned to it. Its exact duplicates are retained too, with weights summing to 1.
    """

    def sketch_batch(texts: pa.Array) -> dict:
        return {
            "sketch": pc.list_slice(
                ShingleSets.of(texts, _SHINGLE_WORDS).lists(), 0, _SKETCH_SHINGLES
            )
        }

    keyed = docs.select("label", "text", F.xxhash64("label", "text").alias("key"))
    sketches = (
        annotate(keyed, "text", "sketch array<long>", lambda: sketch_batch)
        .groupBy("label", "key", "sketch")
        .count()
    )
    shingles = sketches.selectExpr(
        "label",
        "explode_outer(sketch) AS shingle",
        "struct(key, count AS copies, size(sketch) AS size) AS holder",
    )
    owner_counts = (
        shingles.groupBy("label", "shingle")
        .agg(F.min("holder").alias("owner"))
        .groupBy("owner")
        .count()
    )
    weights = owner_counts.filter("2 * count > owner.size").selectExpr(
        "owner.key", "1 / owner.copies AS weight"
    )
    return join_lookup(keyed, weights, ["key"], "inner").drop("key")
