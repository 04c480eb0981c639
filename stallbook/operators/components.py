"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the longest path length, and the edge count never increases. Neighbourhoods
are aggregated to their minimum rather than collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` connected to another, with its smallest reachable node as the ``component`` ID."""
    node_roots = find_component_roots(df, src_col, dst_col)
    return node_roots.union(node_roots.select("component", "component").distinct())


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return a materialized mapping from each non-root node to its component's root (the smallest node)."""
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge, to its root."""

    def build_endpoint(node_col: str, has_smaller_neighbour: bool) -> Column:
        return F.struct(
            F.col(node_col).alias("node"),
            F.lit(has_smaller_neighbour).alias("points_down"),
        )

    endpoints = edges.select(
        F.inline(F.array(build_endpoint("high", True), build_endpoint("low", False)))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("points_down") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
