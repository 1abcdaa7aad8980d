"""Infer a center line for each route and run from noisy trip tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import STATIONARY_THRESHOLD_M
from vehiclepaths.functions import arrays, geojson, points
from vehiclepaths.operators.groups import exact_percentiles
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import RUN_KEY
from vehiclepaths.workspace import materialize

SEGMENTS = 64

# A trip is full-length if it is within this relative tolerance of its run's median length. The median
# is weighted by distance driven, so that numerous short fragments do not dominate it.
_LENGTH_TOLERANCE = 0.1
_LENGTH_STEP_M = 10
_MEDIAN_ACCURACY = 200


def _remove_spikes(track: Column) -> Column:
    """Drop points that have no drivable step to or from an adjacent point."""

    def filter_reachable(drivable_flags: Column) -> Column:
        return F.filter(
            track, lambda _, i: F.get(drivable_flags, i - 1) | F.get(drivable_flags, i)
        )

    return arrays.bind(
        F.transform(points.steps(track), points.is_drivable), filter_reachable
    )


def _filter_full_length_trips(trips: DataFrame) -> DataFrame:
    """Keep trips close to their run's median length, adding per-step (`meters`) and cumulative (`along`) distances."""
    # Zero out stationary steps so that GPS jitter does not inflate the distance.
    meters = F.transform(
        points.steps(F.col("track")).meters,
        lambda step_m: F.when(step_m > STATIONARY_THRESHOLD_M, step_m).otherwise(0.0),
    )
    trips_with_length = materialize(
        trips.filter(F.col("run_id").isNotNull())
        .select(*RUN_KEY, arrays.once(_remove_spikes(F.col("track"))).alias("track"))
        .withColumn("meters", arrays.once(meters))
        .withColumn("along", arrays.once(arrays.running_totals(F.col("meters"))))
        .withColumn(
            "length",
            F.ceil(arrays.last(F.col("along")) / _LENGTH_STEP_M) * _LENGTH_STEP_M,
        )
        .filter(F.col("length") > 0)
    )
    median_lengths = exact_percentiles(
        trips_with_length,
        RUN_KEY,
        "length",
        {"length_m": 50},
        "driven_m",
        weight="length",
    )
    is_full_length = F.abs(F.col("length") / F.col("length_m") - 1) <= _LENGTH_TOLERANCE
    return join_summary(
        trips_with_length, median_lengths.drop("driven_m"), RUN_KEY
    ).filter(is_full_length)


def _resample_trips(trips: DataFrame, num_segments: int) -> DataFrame:
    """Split each trip into `num_segments` equal-length segments and interpolate its position at each boundary (`station`)."""
    track = F.col("track")
    start = F.col("start")
    end = F.col("end")
    steps = F.arrays_zip(
        track.alias("start"),
        arrays.without_first(track).alias("end"),
        "meters",
        "along",
    )
    start_offset = (F.col("along") - F.col("meters")) / F.col("part_m")
    end_offset = F.col("along") / F.col("part_m")
    # The epsilon prevents floating-point error from dropping a station that falls on a step boundary.
    first_station = F.ceil(start_offset - 1e-9)
    last_station = F.floor(end_offset + 1e-9)
    fraction = (F.col("station") - start_offset) / (end_offset - start_offset)
    return (
        trips.withColumn("part_m", arrays.last(F.col("along")) / num_segments)
        .select(*RUN_KEY, "length_m", "part_m", F.inline(steps))
        .filter((F.col("meters") > 0) & (first_station <= last_station))
        .withColumn("station", F.explode(F.sequence(first_station, last_station)))
        .withColumns(
            {
                axis: start[axis] + (end[axis] - start[axis]) * fraction
                for axis in ("lng", "lat")
            }
        )
    )


def infer_center_lines(trips: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each run's center line as `num_segments` + 1 [lng, lat] `positions` and as a GeoJSON `feature`.

    Full-length trips are resampled at equal fractions of their length, and the line follows the median
    position at each. It is robust to detours and mislabeled trips as long as they are a minority.
    """
    medians = [
        F.round(F.percentile_approx(axis, 0.5, _MEDIAN_ACCURACY), 6)
        for axis in ("lng", "lat")
    ]
    center_lines = (
        _resample_trips(_filter_full_length_trips(trips), num_segments)
        .groupBy("station", *RUN_KEY, "length_m")
        .agg(F.count("*").alias("trips"), F.array(*medians).alias("position"))
        .groupBy(*RUN_KEY, "length_m")
        .agg(
            F.min("trips").alias("trip_count"),
            F.sort_array(
                F.collect_list(F.struct("station", "position"))
            ).position.alias("positions"),
        )
    )
    coordinates = F.transform(
        "positions", lambda position: F.concat_ws(",", position.cast("array<string>"))
    )
    return center_lines.withColumn(
        "feature",
        geojson.line_feature(coordinates, F.struct(*RUN_KEY, "trip_count", "length_m")),
    )
