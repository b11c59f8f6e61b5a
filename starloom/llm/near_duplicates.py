"""Cluster near-duplicate documents by word shingle similarity and keep one document per cluster.

1. Documents with identical shingle sets are deduplicated into a single node.
2. MinHash LSH generates candidates: nodes whose signatures match in a band share a bucket.
3. Each candidate is assigned to an anchor, the best-connected node in its buckets. Each anchor's nodes are
   partitioned into cells of bounded size, then compared within their cell and with the anchor. This takes
   linear time and resolves nearly all buckets, regardless of cluster size.
4. Skewed buckets that still contain many unlinked nodes (e.g. due to a shared template) are split using
   shingle document frequencies. This also takes linear time and never separates similar nodes.
5. Buckets that still span multiple components are partitioned into tiles that compare signatures only.
   Pairs of cells with remaining candidate pairs are then compared using the relevant texts.

Every comparison uses the sequential Bayesian test in ``SimilarityTest``, and pairs that pass are verified on
their full shingle sets. Buckets are never truncated, a task processes at most two cells or blocks at a time,
and the only pairs it emits are edges that connect two components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    annotate,
    chunk_by_size,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    rebatch_by_key,
)
from starloom.llm.crowded_buckets import split_skewed_buckets
from starloom.llm.minhash import SIGNATURE_BYTES, ShingleSets, SimilarityTest
from starloom.llm.tables import (
    get_columns,
    column,
    join_by_content,
    join_lookup,
    text_hash,
)
from starloom.llm.words import utf8_bytes
from starloom.operators.graph import connected_components
from starloom.operators.ordering import top_n_per_group
from starloom.operators.skew import hot_among, salted_join, repartition_for_fanout
from starloom.sources.scratch import materialize, materialize_with_count

JACCARD_THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_PROBABILITY = 1e-5
BLOCK_DOCUMENTS = 128

_MAX_BLOCKS_PER_CELL = 8

# Above this many blocks outside a bucket's largest component, counting shingles is cheaper than comparing block pairs.
_SKEW_THRESHOLD_BLOCKS = 8

# Shingles per cell slot. Longer documents count as multiple slots when sizing cells.
_SHINGLES_PER_PLACE = 400

_PAIRS_PER_BATCH = 2**17
_TEXT_BYTES_PER_BATCH = 2**20


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the cluster's
    smallest id), ``component_size`` (its row count) and ``kept`` (true for its first document). A pair at the
    threshold is missed with probability at most ``miss_probability``. Buckets are partitioned into blocks of
    about ``block_documents`` documents.

    Null, empty and whitespace-only texts never match. A text with fewer than ``shingle_words`` words forms a
    single shingle, and long texts are not truncated. Duplicate input rows produce duplicate output rows. Null
    ids sort last, and ties on id are broken by the smaller ``text_hash``. Other columns are ignored.
    """
    test = SimilarityTest(threshold, miss_probability)
    text = column(text_column)
    texts = docs.select(
        column(id_column).alias("doc_id"),
        text_hash(text).alias("text_hash"),
        text.alias("text"),
    )
    sketches = materialize(_compute_signatures(texts, shingle_words))
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min(doc_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    components = _ComponentFinder(
        nodes, test, shingle_words, block_documents
    ).components(texts)
    with_roots = _with_roots(
        nodes.select("node", "digest", "first", "copies"), components
    )
    clusters = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    lookup = salted_join(
        with_roots.select("root", "digest"),
        materialize(clusters.filter("component_size > 1")),
        ["root"],
    )
    return salted_join(
        sketches.drop("signature"), materialize(lookup), ["digest"], "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (F.isnull("first") | F.col("first").eqNullSafe(doc_key)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    report: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` using a ``report`` from ``find_near_duplicates``.

    Keeps exactly one row per cluster, plus all rows without words. If multiple rows share the retained id
    and text, a hash of the full row breaks the tie.
    """
    duplicate_counts = (
        report.filter("component_size > 1")
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates = materialize(duplicate_counts.filter("NOT kept OR count > 1"))
    unique_docs = join_by_content(
        docs,
        duplicates.select("doc_id", "text_hash"),
        "left_anti",
        id_column,
        text_column,
    )
    tied_keys = duplicates.filter("kept").select("doc_id", "text_hash")
    if tied_keys.isEmpty():
        return unique_docs

    tied_docs = join_by_content(
        docs, tied_keys, "left_semi", id_column, text_column
    ).select(
        column(id_column).alias("doc_id"),
        text_hash(column(text_column)).alias("text_hash"),
        F.struct(*get_columns(docs)).alias("document"),
    )
    deduplicated = top_n_per_group(
        tied_docs, ["doc_id", "text_hash"], [F.md5(F.to_json("document"))], 1, "place"
    )
    return unique_docs.union(deduplicated.select("document.*"))


class _ComponentFinder:
    """Finds the connected components of ``nodes``, which are distinct, non-empty shingle sets."""

    def __init__(
        self,
        nodes: DataFrame,
        test: SimilarityTest,
        shingle_words: int,
        block_documents: int,
    ):
        self._nodes = nodes
        self._test = test
        self._shingle_words = shingle_words
        self._block = block_documents

    def components(self, texts: DataFrame) -> DataFrame:
        """Return each linked ``node`` and its ``root``, as computed by ``connected_components``."""
        members, n_members = self._bucket_members()
        if not n_members:
            return members.select("node", F.col("node").alias("root"))
        cells = self._cut_into_cells(
            self._anchors(members).withColumn("straggler", F.lit(False))
        )
        keys = self._nodes.join(cells, "node", "left_semi").select(
            "node", "first.doc_id", "first.text_hash"
        )
        matched_texts = join_lookup(texts, keys, ["doc_id", "text_hash"], "inner")
        candidates = materialize(
            matched_texts.select("node", "text").dropDuplicates(["node"])
        )

        tiles = cells.selectExpr(
            "cell AS tile", "explode(array(node, anchor)) AS node"
        ).distinct()
        forest = connected_components(
            self._link(
                tiles.selectExpr("*", "node AS root", "node AS side"), candidates
            )
        )

        assigned = (
            _with_roots(cells, forest)
            .withColumnRenamed("cell", "first_cell")
            .join(members.drop("_rows"), "node")
        )
        unresolved, n_unresolved = materialize_with_count(
            self._unsettled(materialize(assigned))
        )
        if not n_unresolved:
            return forest
        skewed_nodes = unresolved.filter(
            F.col("mixed_blocks") > _SKEW_THRESHOLD_BLOCKS
        ).select("node")
        if not skewed_nodes.isEmpty():
            unresolved = self._disperse(
                skewed_nodes, unresolved.select(assigned.columns), candidates
            )
        return connected_components(
            self._link(self._remaining_meetings(unresolved), candidates).union(forest)
        )

    def _bucket_members(self) -> tuple[DataFrame, int]:
        """Return the members of every multi-node LSH ``bucket``, with its size in ``_rows``, and the row count."""
        band_bytes = self._test.band_bytes
        band_starts = range(1, SIGNATURE_BYTES - band_bytes + 2, band_bytes)
        buckets = self._nodes.select(
            "*", F.explode(F.lit(list(band_starts))).alias("start")
        ).selectExpr(
            f"xxhash64(start, substring(signature, start, {band_bytes})) AS bucket",
            "node",
        )
        bucket_sizes = materialize(
            buckets.groupBy("bucket")
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
        )
        members = salted_join(
            buckets,
            bucket_sizes,
            ["bucket"],
            find_hot=lambda: hot_among(bucket_sizes, ["bucket"]),
        )
        return materialize_with_count(members)

    def _anchors(self, members: DataFrame) -> DataFrame:
        """Assign each node an ``anchor``, the best-connected node in its buckets.

        The original of many near-duplicates shares the most buckets, so it becomes their anchor.
        """
        with_degree = members.withColumn(
            "reach", F.sum("_rows").over(Window.partitionBy("node"))
        )
        hubs = with_degree.groupBy("bucket").agg(
            F.max(F.struct("reach", "node")).alias("hub")
        )
        node_hubs = (
            salted_join(members, materialize(hubs), ["bucket"])
            .groupBy("node")
            .agg(F.max("hub").alias("hub"))
        )
        return node_hubs.join(self._nodes, "node").selectExpr(
            "node", "hub.node AS anchor", "n_shingles"
        )

    def _cut_into_cells(self, nodes: DataFrame) -> DataFrame:
        """Add ``cell`` by hash-partitioning each anchor's nodes, with ``straggler`` nodes in separate cells.

        Small cells distribute a large cluster across many tasks. However, stragglers are replicated to every
        cell, so the cell size grows with the number of stragglers.
        """
        nodes = materialize(nodes)
        slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_PLACE, F.lit(1))
        is_straggler = F.col("straggler")
        loads = nodes.groupBy("anchor").agg(
            F.sum(slots).alias("places"),
            F.sum(F.when(is_straggler, slots).otherwise(0)).alias("straggling"),
        )
        cell_size = f"least(greatest(straggling, {self._block}), {_MAX_BLOCKS_PER_CELL * self._block})"
        salt = F.expr(
            f"pmod(xxhash64(node), ceil(if(straggler, straggling, places - straggling) / {cell_size}))"
        )
        with_loads = salted_join(
            nodes,
            materialize(loads.filter(F.col("places") > self._block)),
            ["anchor"],
            "left",
        )
        return with_loads.select(
            "node",
            "anchor",
            "n_shingles",
            F.xxhash64("anchor", "straggler", salt).alias("cell"),
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components and cells, assigning each a ``block``.

        The bucket's largest component fills the last blocks, which need not be compared with each other.
        """
        component_stats = members.groupBy("bucket", "root").agg(
            F.count("*").alias("size"),
            F.min("first_cell").alias("low"),
            F.max("first_cell").alias("high"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("size").alias("size"),
            F.max(F.struct("size", "root")).alias("largest"),
            (F.min("low") < F.max("high")).alias("spans_cells"),
        )
        unresolved = bucket_stats.filter(
            "spans_cells AND size > largest.size"
        ).selectExpr(
            "bucket",
            "size",
            "largest.root AS largest_root",
            f"ceil((size - largest.size) / {self._block}) AS mixed_blocks",
            f"ceil(largest.size / {self._block}) AS pure_blocks",
        )
        block = "if(in_largest, mixed_blocks + pmod(xxhash64(node), pure_blocks), pmod(xxhash64(node), mixed_blocks))"
        return (
            salted_join(members, materialize(unresolved), ["bucket"])
            .withColumn("in_largest", F.expr("root = largest_root"))
            .withColumn("block", F.expr(block))
        )

    def _disperse(
        self, skewed_nodes: DataFrame, members: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Split every bucket containing one of ``skewed_nodes`` and return the members that remain unresolved."""
        skewed_buckets = materialize(
            members.join(skewed_nodes, "node", "left_semi").select("bucket").distinct()
        )
        skewed, unskewed = (
            salted_join(members, skewed_buckets, ["bucket"], how)
            for how in ("left_semi", "left_anti")
        )
        rebucketed = split_skewed_buckets(
            skewed, candidates, self._test, self._shingle_words, self._block
        )
        return materialize(
            self._unsettled(materialize(unskewed.unionByName(rebucketed)))
        )

    def _remaining_meetings(self, members: DataFrame) -> DataFrame:
        """Return tile assignments that co-locate every pair of unresolved members passing the signature test."""
        nodes = members.groupBy("node", "anchor", "n_shingles").agg(
            F.expr("NOT max_by(in_largest, size) AS straggler")
        )
        cells = self._cut_into_cells(nodes).select("node", "cell")
        with_signatures = members.join(
            cells.join(self._nodes.select("node", "signature"), "node"), "node"
        )
        tiled = with_signatures.withColumn(
            "other",
            F.expr(
                "explode(sequence(0, mixed_blocks + if(in_largest, 0, pure_blocks) - 1))"
            ),
        ).selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "if(block = other, root, block) AS side",
            *("node", "root", "first_cell", "cell", "signature"),
        )
        test = self._test
        cell_matches = _partition_by_tile(tiled).mapInArrow(
            lambda batches: _compare_signatures(batches, test),
            "node long, root long, cell long, other long",
        )
        assignments = cell_matches.distinct().selectExpr(
            "xxhash64(least(cell, other), greatest(cell, other)) AS tile",
            "node",
            "root",
            "if(cell = other, node, cell) AS side",
        )
        return materialize(assignments)

    def _link(self, assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return verified edges (``a``, ``b``) between nodes on different sides of the same tile."""
        test = self._test
        shingle_words = self._shingle_words
        tiles = _partition_by_tile(
            salted_join(assignments, candidates, ["node"]).select(
                "tile", "side", "root", "text"
            )
        )
        return tiles.mapInArrow(
            lambda batches: _verify_texts(batches, test, shingle_words),
            "a long, b long",
        )


def _compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        sets = ShingleSets.of(batch, shingle_words)
        return {
            "n_shingles": sets.sizes(),
            "digest": sets.digests(),
            "signature": list(map(bytes, sets.signatures())),
        }

    return annotate(
        texts,
        "text",
        "n_shingles long, digest binary, signature binary",
        lambda: sketch_batch,
    ).drop("text")


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return repartition_for_fanout(df, "tile").sortWithinPartitions("tile", "side")


def _compare_signatures(
    batches: Iterator[pa.RecordBatch], test: SimilarityTest
) -> Iterator[pa.RecordBatch]:
    """For each node, yield the ``other`` cells containing a candidate match it has not yet been compared with."""
    for batch, tile_offsets in rebatch_by_key(batches, "tile"):
        side, root, first_cell, cell = (
            batch[name].to_numpy() for name in ("side", "root", "first_cell", "cell")
        )
        signatures = utf8_bytes(batch["signature"])[0].reshape(-1, SIGNATURE_BYTES)
        cells, cell_indices = np.unique(cell, return_inverse=True)
        side_offsets = np.union1d(tile_offsets, run_offsets(side))
        right_starts = side_offsets[1:][offsets_to_parent_indices(side_offsets)]
        pair_counts = (
            tile_offsets[1:][offsets_to_parent_indices(tile_offsets)] - right_starts
        )

        cell_matches = []
        for start, stop in chunk_by_size(pair_counts, _PAIRS_PER_BATCH):
            offsets = sizes_to_offsets(pair_counts[start:stop])
            left = start + offsets_to_parent_indices(offsets)
            right = right_starts[left] + np.arange(len(left)) - offsets[left - start]
            unchecked = np.flatnonzero(
                (root[left] != root[right]) & (first_cell[left] != first_cell[right])
            )
            candidates = unchecked[
                test.survivors(signatures, left[unchecked], right[unchecked])
            ]
            pairs = np.stack([left[candidates], right[candidates]])
            cell_matches.append(
                np.unique(pairs * len(cells) + cell_indices[pairs[::-1]])
            )
        row_idx, other_idx = np.divmod(
            np.unique(np.concatenate(cell_matches)), len(cells)
        )
        yield batch.select(["node", "root", "cell"]).take(row_idx).append_column(
            "other", pa.array(cells[other_idx])
        )


def _verify_texts(
    batches: Iterator[pa.RecordBatch], test: SimilarityTest, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in rebatch_by_key(batches, "tile"):
        edges = []
        tile_bytes = np.diff(utf8_bytes(batch["text"])[1][tile_offsets])
        for first, end in chunk_by_size(tile_bytes, _TEXT_BYTES_PER_BATCH):
            chunk = batch[tile_offsets[first] : tile_offsets[end]]
            sets = ShingleSets.of(chunk["text"], shingle_words)
            node_arrays = (
                sets.signatures(),
                chunk["root"].to_numpy(),
                chunk["side"].to_numpy(),
            )
            for start, stop in pairwise(
                tile_offsets[first : end + 1] - tile_offsets[first]
            ):
                edges += test.links(
                    sets.between(start, stop),
                    *(array[start:stop] for array in node_arrays),
                )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )
