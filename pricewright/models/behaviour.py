"""Cluster coins by their distribution of daily changes, from pegged to highly volatile."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.prices import round_change_pct

# Upper bin edges for absolute daily change, in percent; an extra final bin is unbounded.
SIZE_EDGES = (1, 2, 4, 10)
MIN_CHANGES = 30

_CONVERGENCE_TOLERANCE = 1e-4


def build_change_profiles(
    changes: DataFrame, min_changes: int = MIN_CHANGES
) -> DataFrame:
    """Build a normalised histogram of absolute changes per asset with `min_changes` or more."""
    abs_change = F.col("size")
    bins = pairwise((-np.inf, *SIZE_EDGES, np.inf))
    proportions = (
        F.count_if((abs_change > low) & (abs_change <= high)) / F.count("*")
        for low, high in bins
    )
    return (
        changes.filter(F.isnotnull("change_pct"))
        .withColumn("size", F.abs(round_change_pct("change_pct")))
        .groupBy("asset")
        .agg(F.count("*").alias("n_changes"), F.array(*proportions).alias("profile"))
        .filter(F.col("n_changes") >= min_changes)
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add a k-means `cluster`, numbered by increasing volatility, and its centroid `distance`.

    Each iteration is one aggregation that returns a row per cluster. Until there are `n_clusters`,
    the profile farthest from its centroid seeds a new cluster. This makes initialisation
    deterministic and leaves no cluster empty unless there are fewer distinct profiles than
    clusters.
    """
    centroids = np.zeros((1, len(SIZE_EDGES) + 1))
    while True:
        means, next_seed = _update_centroids(profiles, centroids)
        if next_seed is not None and len(means) < n_clusters:
            centroids = np.vstack([means, next_seed])
        elif (
            len(means) == len(centroids)
            and np.abs(means - centroids).max() < _CONVERGENCE_TOLERANCE
        ):
            break
        else:
            centroids = means

    cluster_labels = np.argsort(
        np.argsort(means @ np.arange(means.shape[1]), kind="stable")
    )
    centroid_index = F.col("place")
    return _with_nearest_centroid(profiles, centroids).select(
        *profiles.columns,
        F.lit(cluster_labels.tolist())[centroid_index].alias("cluster"),
        _euclidean_distances(means)[centroid_index].alias("distance"),
    )


def _update_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, list[float] | None]:
    """Return the means of the non-empty clusters and the best seed for a new cluster, if any."""
    means_sql = ", ".join(f"avg(profile[{i}])" for i in range(centroids.shape[1]))
    clusters = (
        _with_nearest_centroid(profiles, centroids)
        .groupBy("place")
        .agg(
            F.expr(f"array({means_sql}) AS mean"),
            F.expr("max(struct(distance, profile)) AS farthest"),
            F.expr("min(profile) <> max(profile) AS is_mixed"),
        )
        .take(len(centroids))
    )
    if not clusters:
        return centroids, None
    farthest = max(
        (cluster.farthest for cluster in clusters if cluster.is_mixed), default=None
    )
    return (
        np.array([cluster.mean for cluster in sorted(clusters)]),
        farthest and farthest.profile,
    )


def _with_nearest_centroid(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the `distance` to the nearest centroid and that centroid's index as `place`."""
    return profiles.withColumn("distances", _euclidean_distances(centroids)).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS place",
    )


def _euclidean_distances(points: np.ndarray) -> Column:
    """Return the Euclidean distance from the row's profile to each point."""
    squared_distances = (
        " + ".join(
            f"pow(profile[{i}] - {value!r}D, 2)" for i, value in enumerate(point)
        )
        for point in points.tolist()
    )
    return F.expr(f"array({', '.join(f'sqrt({expr})' for expr in squared_distances)})")
