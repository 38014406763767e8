"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.llm.tables import with_group_aggregates
from farecraft.runtime import stored


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbour = F.min("other").alias("least")
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], min_neighbour, spread_by="other"
    )
    larger = neighbours.filter("other > node")
    return larger.select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["high"], F.min("low").alias("least"), spread_by="low"
    )
    return neighbours.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    return degrees.filter("least < node AND degree > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest reachable id.

    The smallest node of each component is omitted. Edges are undirected and may be duplicated;
    those with a null endpoint are ignored. Every iteration is checkpointed, and there is no
    iteration limit.
    """
    a, b = (edge_list[name] for name in edge_list.columns)
    canonical_edges = edge_list.filter(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    edges = stored(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = stored(_large_star(_small_star(edges).distinct()).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
