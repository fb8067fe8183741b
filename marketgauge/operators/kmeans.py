"""Deterministic k-means clustering that does not depend on partitioning or random initialization.

Clusters are initialized as equal-frequency bins of the points' coordinate sums, and Lloyd's iterations can only
improve on that. Spark's built-in k-means initializes from a sample of each partition and offers neither guarantee.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import deterministic_sum, row_count
from marketgauge.functions.columns import quoted, row_sum
from marketgauge.operators.counting import exact_quantiles

Centroid = tuple[float, ...]

# Fitting has converged when an iteration reassigns at most this fraction of the points.
SETTLED_SHARE = 0.01
MAX_STEPS = 100


def nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return ``struct<distance, group>``: the squared distance to the nearest centroid, and its index."""
    distance_sql = " + ".join(
        f"pow({quoted(name)} - centre[{i}], 2)" for i, name in enumerate(features)
    )
    centroids_sql = f"from_json('{[list(centroid) for centroid in centroids]}', 'array<array<double>>')"
    return F.expr(
        f"array_min(transform({centroids_sql}, (centre, at) -> struct({distance_sql} AS distance, at AS group)))"
    )


def fit_centroids(points: DataFrame, features: Sequence[str], k: int) -> list[Centroid]:
    """Fit up to ``k`` centroids of non-empty clusters, sorted by coordinate sum. Each iteration scans ``points``."""
    group = _initial_clusters(points, features, k)
    centroids, _ = _cluster_means(points, features, group, group)
    for _ in range(MAX_STEPS):
        centroids = _reseed_empty_clusters(points, features, centroids, k)
        previous_group = group
        group = nearest_centroid(features, centroids)["group"]
        means, reassigned_fraction = _cluster_means(
            points, features, group, previous_group
        )
        if len(means) == len(centroids) and reassigned_fraction <= SETTLED_SHARE:
            return sorted(centroids, key=lambda centroid: (sum(centroid), centroid))
        centroids = means
    raise ArithmeticError(f"the groups have not settled after {MAX_STEPS} steps")


def _initial_clusters(points: DataFrame, features: Sequence[str], k: int) -> Column:
    feature_sum = row_sum(features)
    probabilities = {f"cut_{i}": i / k for i in range(1, k)}
    cut_points = exact_quantiles(
        points.withColumn("all", F.isnull(features[0])),
        ["all"],
        feature_sum,
        probabilities,
    ).first()
    return row_sum(
        (feature_sum > cut_points[name]).cast("int")
        for name in (probabilities if cut_points else ())
    )


def _cluster_means(
    points: DataFrame, features: Sequence[str], group: Column, previous_group: Column
) -> tuple[list[Centroid], float]:
    """Return the mean of each non-empty cluster and the fraction of points that changed cluster."""
    grouped = points.select(
        *features, group.alias("group"), previous_group.alias("previous")
    ).groupBy("group")
    sums = [deterministic_sum(F.col(name)) for name in features]
    rows = sorted(
        grouped.agg(row_count(), F.expr("count_if(group <> previous)"), *sums).collect()
    )
    means = [
        tuple(float(total / size) for total in totals) for _, size, _, *totals in rows
    ]
    return means, sum(row[2] for row in rows) / max(sum(row[1] for row in rows), 1)


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed empty clusters at the points furthest from any centroid, stopping if every point is on a centroid."""
    while centroids and len(centroids) < k:
        distance_and_point = F.struct(
            nearest_centroid(features, centroids)["distance"], *features
        )
        distance, *furthest_point = points.agg(F.max(distance_and_point)).first()[0]
        if distance < 1e-20:
            break
        centroids = [*centroids, tuple(furthest_point)]
    return centroids
