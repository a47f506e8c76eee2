"""Cluster currency pairs into risk classes using k-means on volatility and tail percentiles.

Each k-means iteration scans all pairs, so good initial centroids save passes. They are fitted on a coarse histogram
of the pairs, whose size is bounded by its grid, which makes multiple random restarts cheap.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tailgauge.datasets import open_datasets
from tailgauge.functions.quantiles import high_tail, low_tail
from tailgauge.market.returns import drop_null_returns
from tailgauge.storage.scratch import materialize

RISK_CLASSES = 4
FEWEST_RETURNS = 30
MEASURES = ["volatility", "percentile_5", "percentile_95"]
AXES = ["x", "y", "z"]

# Histogram bins widen away from the mean, so even a trillion pairs span fewer than 120 bins per axis.
CELL_WIDTH = 0.25
RANDOM_STARTS = 16
MOST_STEPS = 1000

# Round the means so that floating-point summation order does not affect the centroids.
DECIMALS = 10


def pair_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pairs into four risk classes, numbered by ascending volatility."""
    return cluster_pairs(risk_profiles(open_datasets(spark, data_dir).returns))


def risk_profiles(returns_df: DataFrame) -> DataFrame:
    """Compute full-history volatility and tail percentiles for each pair with at least 30 returns."""
    sorted_returns = F.sort_array(F.collect_list("daily_return"))
    return (
        drop_null_returns(returns_df)
        .groupBy("currency_pair")
        .agg(
            F.stddev_samp("daily_return").alias("volatility"),
            sorted_returns.alias("rising"),
        )
        .where(F.size("rising") >= FEWEST_RETURNS)
        .withColumns(
            {"percentile_5": low_tail("rising"), "percentile_95": high_tail("rising")}
        )
        .drop("rising")
    )


def cluster_pairs(
    profiles_df: DataFrame, num_clusters: int = RISK_CLASSES
) -> DataFrame:
    """Run k-means and add a `cluster` column.

    No cluster is empty. If there are fewer distinct profiles than `num_clusters`, each gets its own cluster.
    """
    points_df = _standardise(materialize(profiles_df))
    centroids = _initialise_centres(points_df, num_clusters)
    if not len(centroids):
        return points_df.select(*profiles_df.columns, F.lit(1).alias("cluster"))
    clusters = _summarise_clusters(points_df, centroids)
    for _ in _steps_until_converged():
        new_centroids = _update_centres(clusters, num_clusters)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        clusters = _summarise_clusters(points_df, new_centroids)
    sorted_clusters = sorted(
        clusters, key=lambda cluster: (cluster.volatility, cluster.nearest)
    )
    label = F.array_position(
        F.lit([cluster.nearest for cluster in sorted_clusters]), F.col("nearest")
    ).cast("int")
    return _assign_clusters(points_df, centroids).select(
        *profiles_df.columns, label.alias("cluster")
    )


def _steps_until_converged() -> Iterator[int]:
    yield from range(MOST_STEPS)
    raise ArithmeticError(f"k-means has not converged after {MOST_STEPS} steps")


def _standardise(profiles_df: DataFrame) -> DataFrame:
    stats = profiles_df.agg(
        *(F.struct(F.avg(m), F.stddev_pop(m), F.min(m) < F.max(m)) for m in MEASURES)
    ).first()
    return profiles_df.withColumns(
        {
            axis: (F.col(feature) - mean) / stddev if has_variance else F.lit(0.0)
            for feature, axis, (mean, stddev, has_variance) in zip(
                MEASURES, AXES, stats, strict=True
            )
        }
    )


def _assign_clusters(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def build_distance_struct(centroid: Column, index: Column) -> Column:
        squared_distance = sum(
            (F.col(axis) - centroid[i]) ** 2 for i, axis in enumerate(AXES)
        )
        return F.struct(squared_distance.alias("distance"), index.alias("nearest"))

    # Pass the centroids as a single literal so that every iteration reuses the same generated code.
    closest = F.array_min(F.transform(F.lit(centroids.tolist()), build_distance_struct))
    return points_df.withColumn("closest", closest).select(
        *points_df.columns, "closest.*"
    )


def _centroid() -> Column:
    return F.array(*(F.round(F.avg(axis), DECIMALS) for axis in AXES))


def _summarise_clusters(points_df: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Collect one summary row per non-empty cluster."""
    point = F.array(*AXES)
    outlier = F.when(
        F.min(point) != F.max(point), F.max(F.struct("distance", point.alias("point")))
    )
    agg_exprs = (
        _centroid().alias("mean"),
        F.avg("volatility").alias("volatility"),
        outlier.alias("outlier"),
    )
    return sorted(
        _assign_clusters(points_df, centroids)
        .groupBy("nearest")
        .agg(*agg_exprs)
        .collect()
    )


def _update_centres(clusters: list[Row], num_clusters: int) -> np.ndarray:
    """Return the cluster means. If a cluster is missing, seed one with the point farthest from its centroid."""
    centroids = [cluster.mean for cluster in clusters]
    outliers = [cluster.outlier for cluster in clusters if cluster.outlier]
    if len(centroids) < num_clusters and outliers:
        centroids.append(max(outliers).point)
    return np.array(centroids)


def _initialise_centres(points_df: DataFrame, k: int) -> np.ndarray:
    bin_exprs = (F.floor(F.asinh(axis) / CELL_WIDTH + 0.5) for axis in AXES)
    bins = sorted(
        points_df.groupBy(*bin_exprs)
        .agg(_centroid().alias("mean"), F.count("*").alias("pairs"))
        .collect()
    )
    means = np.array([row.mean for row in bins])
    weights = np.array([row.pairs for row in bins])
    if len(bins) <= k:
        return means
    fits = (
        _weighted_k_means(means, weights, k, np.random.default_rng(seed))
        for seed in range(RANDOM_STARTS)
    )
    return min(fits, key=lambda fit: fit[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from one k-means++ initialisation and return the weighted inertia and centroids."""

    def compute_squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * compute_squared_distances(
            points[seed_indices]
        ).min(axis=1)
    centroids = points[seed_indices]
    for _ in _steps_until_converged():
        labels = compute_squared_distances(centroids).argmin(axis=1)
        means = np.array(
            [
                np.average(points, axis=0, weights=weights * (labels == i))
                for i in np.unique(labels)
            ]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return weights @ compute_squared_distances(centroids).min(axis=1), centroids
