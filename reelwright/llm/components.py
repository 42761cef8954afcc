"""Distributed connected components, computed without collecting the edges on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.operators.joins import salted_join
from reelwright.sources.scratch import materialize

EDGES_PER_BLOCK = 1 << 20


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` pairwise within a task and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(block: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in block.columns[:2]]),
        return_inverse=True,
    )
    roots = nodes[union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def contract_edges(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Replace each block of edges with star graphs that preserve connectivity.

    ``edges`` should be materialized and have integer node ids. Paths within a block shrink to one hop, which
    saves iterations in ``connected_components``. Edges are hash-partitioned into blocks on both endpoints, so
    a high-degree node does not cause skew.
    """
    valid_edges = edges.toDF("node", "root").dropna()
    block = F.pmod(
        F.xxhash64("node", "root"), F.lit(valid_edges.count() // edges_per_block + 1)
    )
    return (
        valid_edges.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(_to_star_edges, "node bigint, root bigint")
    )


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("target"),
    )
    return materialize(oriented.filter("node <> target").distinct())


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots do not get a row of their own. Duplicate edges, self-loops and edges with a null endpoint are ignored.

    A node's parent is the smallest of its lower-numbered neighbours. Each iteration points every node at its
    grandparent and moves all other edges to their endpoints' parents, so path lengths halve and the edge count
    never grows. Iterations are materialized in the shared scratch directory. The joins are salted because one
    component may contain most of the graph.
    """
    edges = _orient_edges(edge_list, *edge_list.columns)
    while True:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        target_parents = parents.select(
            F.col("node").alias("target"), F.col("parent").alias("above")
        )
        joined = materialize(
            salted_join(edges, target_parents, ["target"], ["node"], "left")
        )
        node_status = joined.groupBy("node").agg(
            F.expr("count(*) > 1 OR count(above) > 0").alias("unsettled")
        )
        if not node_status.agg(F.bool_or("unsettled")).first()[0]:
            return edges.withColumnRenamed("target", "root")
        next_edges = salted_join(joined, parents, ["node"], ["target"]).selectExpr(
            "if(target = parent, node, parent) AS one",
            "coalesce(above, target) AS other",
        )
        edges = _orient_edges(next_edges, "one", "other")
