"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and long chains converge in a logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from nightledger.operators.scaling import skew_aware_join, checkpoint_reliably


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Reduce ``(node, root)`` edges to one edge from each node to its component's minimum node.

    Node IDs are scoped by the ``scope`` columns. The minimum node itself has no output row.
    """
    oriented_edges = edges.where("node != root").select(
        *scope,
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root")
    )
    edges = checkpoint_reliably(oriented_edges.distinct())
    while not _is_star_forest(edges, scope):
        edges = _small_star(_large_star(edges, scope), scope)
    return edges


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if the root has a smaller neighbour."""
    root_min_neighbours = _min_neighbours(edges, scope).withColumnRenamed(
        "node", "root"
    )
    updated_edges = skew_aware_join(
        edges, root_min_neighbours, [*scope, "root"]
    ).select(*scope, "node", coalesce("least", "root").alias("root"))
    return checkpoint_reliably(updated_edges)


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    updated_edges = skew_aware_join(
        edges, _min_neighbours(edges, scope), [*scope, "node"]
    ).selectExpr(*scope, "if(root = least, node, root) AS node", "least AS root")
    return checkpoint_reliably(updated_edges.distinct())


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, node, true, root, false) AS (vertex, points)"
    )
    return (
        endpoints.groupBy(*scope, "vertex")
        .agg(expr("bool_or(points) AND count(*) > 1").alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
