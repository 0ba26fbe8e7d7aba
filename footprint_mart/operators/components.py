"""Connected components of a graph represented as an edge list.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length,
the edge count never increases, and a node's neighbours are aggregated to their minimum rather
than collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprint_mart.operators.joins import join_group_aggregates
from footprint_mart.runtime import materialize


def _get_min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    with_min_parent = join_group_aggregates(
        edges, _get_min_parents(edges, "parent"), ["parent"]
    )
    return with_min_parent.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    with_min_parent = join_group_aggregates(
        edges, _get_min_parents(edges, "node"), ["node"], "inner"
    )
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints_by_id = edges.unpivot([], ["node", "parent"], "role", "id").groupBy("id")
    degrees = endpoints_by_id.agg(
        F.expr("count_if(role = 'node') AS parents"), F.expr("count(*) AS links")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()


def find_connected_components(
    edge_list: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its component's minimum id, ``parent``. Root nodes have no output row."""
    directed_edges = edge_list.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("parent"),
    )
    edges = materialize(directed_edges.filter("node > parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges
