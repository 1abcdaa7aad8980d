"""Cluster each route's trips into directions, branches and short turns, without using run ids.

A trip's *profile* is a feature vector of its first, middle and last position. Spark first bins a
route's profiles on a fixed grid centered on their mean, which bounds the summary size regardless of
trip count. Weighted k-means then runs on each summary, and each trip is assigned its bin's cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions import arrays
from vehiclepaths.operators.joins import join_summary, repartition_by_keys
from vehiclepaths.schemas import ROUTE_KEY
from vehiclepaths.workspace import materialize

MAX_VARIANTS = 6

# An additional cluster must reduce inertia by more than this fraction of the single-cluster inertia.
_MIN_GAIN = 0.01
_AXES = [f"axis_{i}" for i in range(6)]
# Bin edges for every axis, in standard deviations of the route. Yields at most 9**6 bins.
_BIN_EDGES = (-6, -1.6, -0.8, -0.25, 0.25, 0.8, 1.6, 6)


def _run_kmeans(
    samples: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run weighted k-means to convergence and return the inertia, non-empty centroids and sample labels."""
    inertia = np.inf
    while True:
        nearest_centroid = (
            ((samples[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        labels = np.unique(nearest_centroid, return_inverse=True)[1]
        member_weights = np.eye(labels.max() + 1)[labels].T * weights
        centroids = member_weights @ samples / member_weights.sum(axis=1, keepdims=True)
        previous_inertia = inertia
        inertia = weights @ ((samples - centroids[labels]) ** 2).sum(axis=1)
        if inertia >= previous_inertia:
            return inertia, centroids, labels


def _cluster_route(summary: pd.DataFrame) -> pd.DataFrame:
    """Cluster one route's bins, adding one centroid at a time while inertia improves enough.

    Each new centroid is seeded at the bin with the largest unweighted or weighted squared error.
    """
    summary = summary.sort_values("box", ignore_index=True)
    weights = summary.trips.to_numpy(float)
    bin_means = summary[_AXES].to_numpy(float) / weights[:, None]
    inertia, centroids, labels = _run_kmeans(bin_means, weights, bin_means[:1])
    min_improvement = inertia * _MIN_GAIN
    while len(centroids) < MAX_VARIANTS:
        squared_errors = ((bin_means - centroids[labels]) ** 2).sum(axis=1)
        seeds = sorted({squared_errors.argmax(), (squared_errors * weights).argmax()})
        trials = [
            _run_kmeans(bin_means, weights, np.vstack([centroids, bin_means[seed]]))
            for seed in seeds
        ]
        best_trial = min(trials, key=lambda trial: trial[0])
        if inertia - best_trial[0] <= min_improvement:
            break
        inertia, centroids, labels = best_trial

    first_path_ids = [
        summary.first_path_id[labels == cluster].min()
        for cluster in range(len(centroids))
    ]
    clusters_by_size = np.lexsort((first_path_ids, -np.bincount(labels, weights)))
    return summary[[*ROUTE_KEY, "box"]].assign(
        variant_no=np.argsort(clusters_by_size)[labels] + 1
    )


def _binned_profiles(trips: DataFrame) -> DataFrame:
    """Return trip profiles with their bin id (`box`). Integer microdegrees keep sums order-independent."""
    track = F.col("track")
    positions = (
        track[0],
        F.get(track, F.shiftright(F.size(track), 1)),
        arrays.last(track),
    )
    axes = [
        (position[name] * 1e6).cast("bigint")
        for position in positions
        for name in ("lng", "lat")
    ]
    profiles = materialize(
        trips.select(
            "path_id",
            *ROUTE_KEY,
            *[axis.alias(name) for axis, name in zip(axes, _AXES)],
        )
    )

    def mean(value: Column) -> Column:
        return F.sum(value).cast("double") / F.count("*")

    decimal_axes = [F.col(axis).cast("decimal(10,0)") for axis in _AXES]
    variance = sum(
        mean(axis * axis) - F.pow(mean(axis), 2) for axis in decimal_axes
    ) / len(_AXES)
    route_stats = profiles.groupBy(*ROUTE_KEY).agg(
        *[
            mean(axis).cast("bigint").alias(f"mean_{name}")
            for axis, name in zip(decimal_axes, _AXES)
        ],
        F.sqrt(F.abs(variance)).alias("scale"),
    )
    centered = join_summary(profiles, route_stats, ROUTE_KEY).withColumns(
        {axis: F.col(axis) - F.col(f"mean_{axis}") for axis in _AXES}
    )

    def bin_index(value: Column) -> Column:
        return F.size(
            F.filter(
                F.lit(list(map(float, _BIN_EDGES))),
                lambda edge: edge * F.col("scale") < value,
            )
        )

    bin_id = F.aggregate(
        F.array(*_AXES),
        F.lit(0),
        lambda acc, value: acc * (len(_BIN_EDGES) + 1) + bin_index(value),
    )
    return materialize(centered.select(*profiles.columns, bin_id.alias("box")))


def cluster_variants(trips: DataFrame) -> DataFrame:
    """Assign each trip a deterministic `variant_no` within its route, from 1 by descending cluster size."""
    profiles = _binned_profiles(trips)
    summaries = profiles.groupBy(*ROUTE_KEY, "box").agg(
        F.count("*").alias("trips"),
        F.min("path_id").alias("first_path_id"),
        *[F.sum(axis).alias(axis) for axis in _AXES],
    )
    variants = (
        repartition_by_keys(summaries, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .applyInPandas(
            _cluster_route, "agency_id string, route_id string, box int, variant_no int"
        )
    )
    return profiles.join(variants, [*ROUTE_KEY, "box"]).select(
        "path_id", *ROUTE_KEY, "variant_no"
    )
