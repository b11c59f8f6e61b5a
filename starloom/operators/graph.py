"""Connected components of a graph with integer node IDs.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The number of iterations is logarithmic in path length. Each step
is an aggregation and a salted join, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import salted_join
from starloom.sources.scratch import materialize, materialize_with_count

# Maximum number of edges a task buffers in memory for local path compression.
EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    # Full blocks that preserve edge locality compress far more paths than many small partitions would.
    materialized_edges, edge_count = materialize_with_count(directed_edges)
    num_blocks = edge_count // edges_per_block + 1
    forest = materialize(
        _flatten_blocks(materialized_edges.coalesce(num_blocks), edges_per_block)
    )
    while num_blocks > 1 and not _is_star_forest(forest):
        forest = materialize(_small_star(materialize(_large_star(forest))))
    return forest


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = salted_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points AND edges > 1").isEmpty()


def _flatten_blocks(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Collapse each block of edges into an equivalent star forest to reduce the number of iterations."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def build_star_forest(batches):
        import numpy as np
        import pyarrow as pa

        block = pa.Table.from_batches(batches)
        node_ids, endpoints = np.unique(
            np.stack([block["node"], block["root"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_root_mask = node_ids != node_ids[parent]
        return pa.record_batch(
            {"node": node_ids[non_root_mask], "root": node_ids[parent][non_root_mask]}
        )

    def flatten_partition(batches):
        block, edge_count = [], 0
        for batch in batches:
            block.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_block:
                yield build_star_forest(block)
                block, edge_count = [], 0
        if edge_count:
            yield build_star_forest(block)

    return edges.mapInArrow(flatten_partition, "node bigint, root bigint")
