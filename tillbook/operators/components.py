"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.operators.sizing import fits_broadcast
from tillbook.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `node, other`, label each `node` with its smallest reachable node as `component`.

    The root (smallest node) of each component is omitted.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint(oriented_edges.filter("node != other").distinct())
    is_small = fits_broadcast(edges)
    while not _is_star_forest(edges):
        edges = checkpoint(
            _small_star(checkpoint(_large_star(edges, is_small)), is_small)
        )
    return edges.withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, ["other"], "left", is_small=is_small)
    return joined.selectExpr("node", "coalesce(lowest, other) AS other")


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], is_small=is_small)
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("any(is_upper) AND count(*) > 1 AS is_unsettled")
    )
    return degrees.filter("is_unsettled").isEmpty()
