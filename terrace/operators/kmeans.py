"""Lloyd's k-means from a given initial assignment, so results are reproducible and never worse than that assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.values import array_literal
from terrace.operators.bounded import collect_small

# Distances below this are treated as floating-point error from computing the means.
_DISTANCE_TOLERANCE = 1e-13


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("vector", centroid, lambda a, b: F.pow(a - b, 2))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    min_distance = F.array_min("_distances")
    return (
        points.withColumn(
            "_distances",
            F.transform(
                array_literal(centroids, "array<array<double>>"), squared_distance
            ),
        )
        .withColumns(
            {
                "squared_distance": min_distance,
                "cluster": F.array_position("_distances", min_distance),
            }
        )
        .drop("_distances")
    )


def refine_clusters(points: DataFrame, clusters: int, dimensions: int) -> DataFrame:
    """Run k-means to convergence on a materialized DataFrame of ``id``, ``vector`` and initial ``cluster``.

    Returns the rows with ``squared_distance`` to their centroid and ``cluster`` set to the cluster's
    smallest id. The result has fewer than ``clusters`` clusters only if there are fewer distinct vectors:
    empty clusters are reseeded at the worst-fitting point. Each iteration collects one row per cluster.
    """
    cluster_aggs = [
        F.array(*(F.avg(F.col("vector")[axis]) for axis in range(dimensions))).alias(
            "mean"
        ),
        F.max(F.struct("squared_distance", "vector")).alias("worst"),
        F.min("id").alias("least_id"),
    ]
    assignments, centroids = points.withColumn("squared_distance", F.lit(0.0)), []
    while True:
        cluster_stats = sorted(
            collect_small(
                assignments.groupBy("cluster").agg(*cluster_aggs), max_rows=clusters
            )
        )
        means = [row.mean for row in cluster_stats]
        max_squared_distance, farthest_point = max(
            (row.worst for row in cluster_stats), default=(0.0, None)
        )
        if (
            len(means) < clusters
            and math.sqrt(max_squared_distance) > _DISTANCE_TOLERANCE
        ):
            means.append(farthest_point)
        elif len(means) == len(centroids) and all(
            math.dist(*pair) <= _DISTANCE_TOLERANCE for pair in zip(means, centroids)
        ):
            min_ids = array_literal(
                [row.least_id for row in cluster_stats], "array<bigint>"
            )
            return assignments.withColumn(
                "cluster", F.get(min_ids, F.col("cluster").cast("int") - 1)
            )
        assignments, centroids = _assign_nearest_centroid(points, means), means
