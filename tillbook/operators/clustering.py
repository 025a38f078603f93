"""K-means clustering from a given initial assignment.

MLlib only supports randomized initialization. A meaningful initial assignment makes the result
deterministic and guarantees a cost no higher than that assignment's. Each iteration is one
aggregation, and only the centroids are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import ConvergenceError

Point = Sequence[float]

_MAX_ITERATIONS = 1000


def k_means(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    tolerance: float = 0.001,
) -> Column:
    """Return a cluster assignment expression once no centroid moves more than `tolerance`.

    Produces one non-empty cluster per group in `initial_assignment`, so the number of groups must
    not exceed the number of distinct points.
    """
    centroids = [
        centroid
        for _, centroid in sorted(
            _compute_centroids(points, features, initial_assignment).items()
        )
    ]
    if len(centroids) < 2:
        return F.lit(0)
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(features, centroids)
        new_centroids = _compute_centroids(points, features, nearest["cluster"])
        empty_clusters = [
            cluster for cluster in range(len(centroids)) if cluster not in new_centroids
        ]
        if empty_clusters:
            farthest_point = points.agg(
                F.max(F.struct(nearest["distance"], *features))
            ).first()[0]
            centroids[empty_clusters[0]] = farthest_point[1:]
        elif all(
            math.dist(centroid, new_centroids[i]) <= tolerance
            for i, centroid in enumerate(centroids)
        ):
            return nearest["cluster"]
        else:
            centroids = [new_centroids[cluster] for cluster in range(len(centroids))]
    raise ConvergenceError(f"the centres still move after {_MAX_ITERATIONS} passes")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - {coordinate!r}D, 2)"
            for name, coordinate in zip(features, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {cluster} AS cluster)"
        for cluster, centroid in enumerate(centroids)
    )
    return F.expr(f"least({', '.join(candidates)})")


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster: Column
) -> dict[int, Point]:
    # Decimal sums do not depend on the order in which tasks finish.
    means = (
        F.expr(f"double(avg(cast({name} AS decimal(24,14))))") for name in features
    )
    rows = points.groupBy(cluster.alias("cluster")).agg(*means).collect()
    return {row[0]: row[1:] for row in rows}
