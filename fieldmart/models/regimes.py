"""Identify pump operating regimes by k-means clustering of standardized readings.

With random initialization, k-means needs dozens of passes over the table. Instead, a single pass
aggregates the readings into the cells of a coarse grid. The best clustering of those cells is then
refined on the full data, which takes only a few more passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    sqrt,
    xxhash64,
)

from fieldmart.functions.exact import array_literal
from fieldmart.models.baseline import Baseline
from fieldmart.runtime import materialize_table
from fieldmart.sources.schemas import PUMP_MEASURES

Centroids = Sequence[Sequence[float]]

_FEATURES = list(PUMP_MEASURES)

# Cells on either side of each feature's mean. Limits the grid to 9**5 = 59,049 cells.
_CELLS_PER_SIDE = 4
_NUM_INITS = 8
_ITERATIONS_PER_INIT = 30


def operating_regimes(
    sensors: DataFrame, num_regimes: int = 5, tolerance: float = 0.005, seed: int = 42
) -> DataFrame:
    """Return each reading's ``regime`` and its distance from that regime's centroid.

    At most a ``tolerance`` fraction of the readings is closer to another regime's centroid.
    Regimes are numbered by descending size, so regime 0 is the most common.
    """
    scaled_features = Baseline.fit_filled(sensors).point()
    points = materialize_table(sensors.select("record_id", "pump_id", *scaled_features))
    initial_centroids = _init_centroids(points, num_regimes, seed)
    centroids, clusters = _refine_centroids(
        points, initial_centroids, num_regimes, tolerance
    )

    sorted_clusters = sorted(clusters, key=lambda row: (-row.size, row.cluster))
    cluster_ids = array_literal([row.cluster for row in sorted_clusters], "long")
    regime = (array_position(cluster_ids, _nearest_centroid(centroids)) - 1).cast("int")
    mean = array_literal([row.mean for row in sorted_clusters], "array<double>")[
        col("regime")
    ]
    distance = sqrt(
        sum((col(feature) - mean[n]) ** 2 for n, feature in enumerate(_FEATURES))
    )
    assigned_df = points.withColumn("regime", regime)
    return assigned_df.select(
        "record_id", "pump_id", "regime", distance.alias("centre_distance")
    )


def _init_centroids(points: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Return the best centroids from several k-means++ runs on count-weighted grid cell means."""
    bin_exprs = (f"rint(2 * asinh({feature}))" for feature in _FEATURES)
    cell_key = [
        F.expr(f"least(greatest({expr}, -{_CELLS_PER_SIDE}), {_CELLS_PER_SIDE})")
        for expr in bin_exprs
    ]
    # Round away floating-point noise from summation order so that results are reproducible.
    mean = array(*(F.round(avg(feature), 6) for feature in _FEATURES)).alias("mean")
    cells = sorted(
        points.groupBy(cell_key).agg(count("*").alias("size"), mean).collect()
    )
    if len(cells) <= num_clusters:
        return [row.mean for row in cells] or [[0.0] * len(_FEATURES)]
    means, sizes = (
        np.array([row[name] for row in cells], float) for name in ("mean", "size")
    )
    rng = np.random.default_rng(seed)
    return min(
        _cluster_cells(means, sizes, num_clusters, rng) for _ in range(_NUM_INITS)
    )[1]


def _cluster_cells(
    means: np.ndarray, sizes: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run weighted k-means++ once and return the within-cluster sum of squares and centroids."""

    def squared_distances() -> np.ndarray:
        return np.stack(
            [((means - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = [], sizes
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids.append(
            means[rng.choice(len(means), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = sizes * squared_distances().min(axis=0)
    for _ in range(_ITERATIONS_PER_INIT):
        assignments = squared_distances().argmin(axis=0)
        cluster_masks = (assignments == cluster for cluster in np.unique(assignments))
        centroids = [
            np.average(means[mask], axis=0, weights=sizes[mask])
            for mask in cluster_masks
        ]
    return float(sizes @ squared_distances().min(axis=0)), np.array(centroids).tolist()


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int, tolerance: float
) -> tuple[Centroids, list[Row]]:
    """Run Lloyd's algorithm until at most a ``tolerance`` fraction of points is reassigned.

    A missing cluster is seeded with the point farthest from its nearest centroid.
    """
    clusters = _compute_cluster_stats(points, centroids, centroids)
    while True:
        means = [row.mean for row in clusters]
        if not means:
            return centroids, clusters
        can_add_cluster = len(means) < num_clusters and any(
            row.varies for row in clusters
        )
        added_centroids = [_farthest_point(points, means)] if can_add_cluster else []
        next_clusters = _compute_cluster_stats(
            points,
            means + added_centroids,
            [centroids[row.cluster] for row in clusters],
        )
        num_reassigned, num_points = (
            sum(row[name] for row in next_clusters) for name in ("moved", "size")
        )
        if not added_centroids and num_reassigned <= tolerance * num_points:
            return centroids, clusters
        centroids, clusters = means + added_centroids, next_clusters


def _compute_cluster_stats(
    points: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Return each cluster's size, mean, whether its points differ, and reassigned point count."""
    assigned_df = points.withColumns(
        {
            "cluster": _nearest_centroid(centroids),
            "was": _nearest_centroid(previous_centroids),
        }
    )
    summary = assigned_df.groupBy("cluster").agg(
        count("*").alias("size"),
        array(*map(avg, _FEATURES)).alias("mean"),
        (F.min(xxhash64(*_FEATURES)) < F.max(xxhash64(*_FEATURES))).alias("varies"),
        count_if(col("cluster") != col("was")).alias("moved"),
    )
    return sorted(summary.collect())


def _farthest_point(points: DataFrame, centroids: Centroids) -> list[float]:
    min_squared_distance = array_min(_squared_distances(centroids))
    return list(
        points.select(_FEATURES)
        .orderBy(min_squared_distance.desc(), *_FEATURES)
        .first()
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)) - 1


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of squared distances to each centroid.

    A single SQL expression is much faster to build than the equivalent Column operations.
    """
    distances = (
        " + ".join(
            f"({feature} - {coord!r}D) * ({feature} - {coord!r}D)"
            for feature, coord in zip(_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distances)})")
