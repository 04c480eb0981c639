"""Task-local graph contraction, which shortens paths to reduce the number of passes over the full graph.

As in Lattanzi et al., "Filtering: a Method for Solving Graph Problems in MapReduce" (SPAA 2011), any subset of edges
can be replaced by one with the same connectivity. Here each local component becomes a star rooted at its minimum node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the (``node``, ``component``) edges of each ``region`` into star graphs, preserving connectivity.

    Each region is loaded by one task, so the caller must bound its size. Edges with a null region are unchanged.
    """
    stars = (
        edges.filter("region IS NOT NULL")
        .groupBy("region")
        .applyInArrow(as_stars, "node long, component long")
    )
    return edges.filter("region IS NULL").select("node", "component").union(stars)


def as_stars(edges: pa.Table) -> pa.Table:
    """Return an edge from each node to the minimum node of its connected component, excluding self-loops."""
    endpoints = np.concatenate(
        [edges["node"].to_numpy(), edges["component"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    pairs = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
    is_leaf = nodes != nodes[roots]
    return pa.table({"node": nodes[is_leaf], "component": nodes[roots][is_leaf]})
