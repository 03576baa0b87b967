"""Cluster candle shapes with k-means on the body and the two wicks as fractions of the high-low range."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import NotConvergedError
from wickgrid.operators.archive import is_consistent
from wickgrid.sources.scratch import collect_at_most, create_local_df

FEATURES = ("body", "upper_wick", "lower_wick")
MAX_CLUSTERS = 64
# The body is in [-1, 1] and the upper wick in [0, 1], so a histogram at this resolution has fewer than 9,000 bins.
_GRID_SIZE = 64
_N_STARTS = 24


def compute_candle_shapes(candles: DataFrame) -> DataFrame:
    """Return ``symbol, moment`` and the three shape features for each consistent candle with a non-zero range."""
    lengths = [
        F.col("close") - F.col("open"),
        F.col("high") - F.greatest("open", "close"),
        F.least("open", "close") - F.col("low"),
    ]
    fractions = [
        (length / (F.col("high") - F.col("low"))).alias(name)
        for name, length in zip(FEATURES, lengths)
    ]
    return candles.filter(is_consistent() & (F.col("high") > F.col("low"))).select(
        "symbol", "moment", *fractions
    )


def _nearest_center_index(centers: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(FEATURES, center)
        )
        for center in centers.tolist()
    ]
    distances = F.array(*map(F.expr, distance_exprs)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _collect_group_means(shapes: DataFrame, group_key: Column) -> np.ndarray:
    """Collect each group's key, row count and feature means to the driver. The number of groups must be bounded."""
    means = shapes.groupBy(group_key.alias("group")).agg(
        F.count("*"), *map(F.avg, FEATURES)
    )
    return np.array(sorted(means.collect()), dtype=float).reshape(-1, 2 + len(FEATURES))


def _initialize_centers(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the best of several k-means++ runs on weighted histogram bins, to discard poor local optima cheaply."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return sum(np.subtract.outer(*axis) ** 2 for axis in zip(points.T, centers.T))

    def run_kmeans(rng: np.random.Generator) -> np.ndarray:
        centers = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centers) < n_clusters
            and (
                sampling_weights := weights * squared_distances(centers).min(axis=1)
            ).any()
        ):
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(40):
            membership = (
                np.eye(len(centers))[squared_distances(centers).argmin(axis=1)].T
                * weights
            )
            non_empty = membership.any(axis=1)
            centers[non_empty] = (
                membership[non_empty]
                @ points
                / membership[non_empty].sum(axis=1, keepdims=True)
            )
        return centers

    runs = map(run_kmeans, map(np.random.default_rng, range(_N_STARTS)))
    return min(
        runs, key=lambda centers: weights @ squared_distances(centers).min(axis=1)
    )


def fit_shape_centers(
    shapes: DataFrame,
    n_clusters: int = 8,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Fit the centers and return ``cluster_no`` and the three features, numbered from most bearish to most bullish.

    Lloyd's algorithm runs over all candles, one aggregation per iteration, until no center moves by more than
    ``tolerance``. It is initialized by clustering a histogram of the shapes, so very few iterations are needed.
    """
    bins = _collect_group_means(
        shapes,
        F.floor(F.col("body") * _GRID_SIZE) * (_GRID_SIZE + 1)
        + F.floor(F.col("upper_wick") * _GRID_SIZE),
    )
    centers = np.zeros((0, len(FEATURES)))
    if len(bins):
        centers = _initialize_centers(bins[:, 2:], bins[:, 1], n_clusters)
        for _ in range(max_iterations):
            clusters = _collect_group_means(shapes, _nearest_center_index(centers))
            previous_centers = centers.copy()
            centers[clusters[:, 0].astype(int)] = clusters[:, 2:]
            if np.abs(centers - previous_centers).max() <= tolerance:
                break
        else:
            raise NotConvergedError(
                f"the centers still move after {max_iterations} iterations"
            )
    rows = [
        (cluster_no, *center)
        for cluster_no, center in enumerate(sorted(centers.tolist()))
    ]
    schema = "cluster_no int, body double, upper_wick double, lower_wick double"
    return create_local_df(shapes.sparkSession, rows, schema)


def assign_shape_clusters(shapes: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the ``cluster_no`` of the nearest center."""
    sorted_centers = sorted(
        collect_at_most(
            centers.select("cluster_no", *FEATURES), MAX_CLUSTERS, "centers"
        )
    )
    return shapes.withColumn(
        "cluster_no",
        _nearest_center_index(np.array([center[1:] for center in sorted_centers])),
    )
