"""Expressions over a path's points, an array of (`lng`, `lat`, `alt`, `ts`) structs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclepaths.defaults import MAX_SPEED_MPS, PATH_TIMEOUT_S, STATIONARY_THRESHOLD_M
from vehiclepaths.functions import arrays, geo


def row_point() -> Column:
    """Build a point from the row's `lng`, `lat` and `ts` columns. Altitude is 0, as feeds do not report it."""
    return F.struct("lng", "lat", F.lit(0.0).alias("alt"), "ts")


def zip_points(lng: Column, lat: Column, ts: Column) -> Column:
    """Zip per-field arrays into an array of points."""
    altitudes = F.array_repeat(F.lit(0.0), F.size(ts))
    return F.arrays_zip(
        lng.alias("lng"), lat.alias("lat"), altitudes.alias("alt"), ts.alias("ts")
    )


def _repair_if_not_increasing(
    points: Column, repair: Callable[[Column], Column]
) -> Column:
    """Apply `repair` only if timestamps are not strictly increasing, which is rare and cheap to check."""

    def repair_if_needed(raw: Column) -> Column:
        return F.when(raw.ts == F.array_distinct(F.sort_array(raw.ts)), raw).otherwise(
            repair(raw)
        )

    return arrays.bind(points, repair_if_needed)


def _sorted_by_time(points: Column) -> Column:
    indexed = F.transform(
        points,
        lambda point, i: F.struct(
            point.ts.alias("ts"), i.alias("i"), point.alias("point")
        ),
    )
    return F.sort_array(indexed).point


def sort_by_time(points: Column) -> Column:
    """Sort points by `ts`, preserving the order of ties."""
    return _repair_if_not_increasing(points, _sorted_by_time)


def one_per_instant(points: Column) -> Column:
    """Sort and deduplicate points by `ts`, keeping the first occurrence."""

    def deduplicate(sorted_points: Column) -> Column:
        return F.filter(
            sorted_points,
            lambda point, i: ~point.ts.eqNullSafe(F.get(sorted_points, i - 1).ts),
        )

    return _repair_if_not_increasing(
        points, lambda raw: arrays.bind(_sorted_by_time(raw), deduplicate)
    )


def clean_track(points: Column) -> Column:
    """Return a path's *track*: its plausible points, sorted and deduplicated by `ts`."""
    return one_per_instant(F.filter(points, geo.is_plausible))


def filter_drawable(points: Column) -> Column:
    """Drop points with a zero coordinate for map display, preserving the stored order."""
    return F.filter(points, lambda point: ~geo.has_zero(point))


def is_active(last_ts: Column, now: Column, timeout_s: int = PATH_TIMEOUT_S) -> Column:
    """Check whether a path whose last stored point is at `last_ts` can still be extended at `now`."""
    return last_ts + timeout_s > now


def steps(track: Column) -> Column:
    """Compute the (`meters`, `seconds`) between consecutive points of a track column."""

    def build_step(end: Column, i: Column) -> Column:
        start = F.get(track, i)
        return F.struct(
            geo.distance_m(start, end).alias("meters"),
            (end.ts - start.ts).alias("seconds"),
        )

    return F.transform(arrays.without_first(track), build_step)


def is_drivable(step: Column) -> Column:
    """Check whether the step's speed is at most `MAX_SPEED_MPS`."""
    return step.meters / step.seconds <= MAX_SPEED_MPS


def is_still(start: Column, end: Column) -> Column:
    """Check whether two consecutive points are within both the stationary threshold and the path timeout."""
    return geo.is_within(start, end, STATIONARY_THRESHOLD_M) & (
        end.ts - start.ts <= PATH_TIMEOUT_S
    )


def duration_s(track: Column) -> Column:
    """Return the seconds between a track's first and last points, or null if it is empty."""
    return arrays.last(track).ts - F.get(track, 0).ts
