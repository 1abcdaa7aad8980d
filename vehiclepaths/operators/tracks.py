"""Path transformations shared by the reports: tracks, steps, time spans and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import PATH_TIMEOUT_S
from vehiclepaths.functions import arrays, geo, points
from vehiclepaths.schemas import PATH_KEY

FINGERPRINT = ("fingerprint_high", "fingerprint_low")
CONTENT_KEY = (*PATH_KEY, "local_date", "latest_ts", *FINGERPRINT)


def with_track(paths: DataFrame, min_points: int = 0) -> DataFrame:
    """Add `track` (see `points.clean_track`) and keep paths whose track has at least `min_points` points."""
    candidates = (
        paths.filter(F.size("coordinates") >= min_points) if min_points else paths
    )
    tracks = candidates.withColumn(
        "track", arrays.once(points.clean_track(F.col("coordinates")))
    )
    return tracks.filter(F.size("track") >= min_points) if min_points else tracks


def with_time_span(paths: DataFrame) -> DataFrame:
    """Add `start_ts` and `end_ts`, the minimum and maximum timestamps of each path's stored points."""
    timestamps = F.col("coordinates.ts")
    return paths.withColumns(
        {"start_ts": F.array_min(timestamps), "end_ts": F.array_max(timestamps)}
    )


def track_pairs(tracks: DataFrame, *columns: str) -> DataFrame:
    """Explode `track` into one row per point (`start`) with the next point (`end`, null for the last).

    An empty track produces one row with both set to null, so its path is not dropped.
    """
    track = F.col("track")
    pairs = F.arrays_zip(track.alias("start"), arrays.without_first(track).alias("end"))
    return tracks.select(*columns, F.inline_outer(pairs))


def measured_pairs(tracks: DataFrame, *columns: str) -> DataFrame:
    """Return `track_pairs` with each step's `seconds`, `meters` and `is_drivable` (false for position jumps)."""
    start, end = F.col("start"), F.col("end")
    return (
        track_pairs(tracks, *columns)
        .withColumn("seconds", end.ts - start.ts)
        .withColumn("meters", arrays.once(geo.distance_m(start, end)))
        .withColumn("is_drivable", points.is_drivable(F.struct("meters", "seconds")))
    )


def extract_steps(paths: DataFrame, *columns: str) -> DataFrame:
    """Return the `measured_pairs` whose points are at most `PATH_TIMEOUT_S` seconds apart."""
    return measured_pairs(with_track(paths), *columns).filter(
        F.col("seconds") <= PATH_TIMEOUT_S
    )


def with_fingerprint(paths: DataFrame) -> DataFrame:
    """Add the `FINGERPRINT` columns, a 128-bit hash of `coordinates` used to compare paths."""
    return paths.withColumns(
        {
            name: F.xxhash64(F.lit(seed), "coordinates")
            for seed, name in enumerate(FINGERPRINT)
        }
    )


def deduplicate_paths(
    fingerprinted_paths: DataFrame, *metrics: Column | str
) -> DataFrame:
    """Deduplicate paths that differ only in `path_id`, keeping the minimum of the ID and each metric.

    Retried writes create these duplicates. Metrics are computed first and coordinates are
    compared by fingerprint to avoid shuffling the coordinate arrays.
    """
    projected = fingerprinted_paths.select("path_id", *CONTENT_KEY, *metrics)
    min_exprs = [
        F.min(name).alias(name) for name in projected.columns if name not in CONTENT_KEY
    ]
    return projected.groupBy(*CONTENT_KEY).agg(*min_exprs).drop(*FINGERPRINT)
