"""Infer each run's stop sequence and typical departure times from observed trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.analytics import network
from vehiclepaths.defaults import DAY_S, LOCAL_ZONE, MINUTE_S
from vehiclepaths.functions import arrays, clock, geo
from vehiclepaths.functions.geo import DISTRICT_GRID
from vehiclepaths.operators.groups import exact_percentiles
from vehiclepaths.schemas import RUN_KEY
from vehiclepaths.workspace import materialize

# Minimum support for a stop (in trips) or a departure time (in days), both as an absolute count and
# as a fraction of the count for the run's most frequently observed stop or departure.
MIN_OBSERVATIONS = 2
MIN_SHARE = 0.2

# Departures within this many minutes of a time count as the same scheduled departure.
_TOLERANCE_MINUTES = 3
_TERMINAL_RADIUS_M = 100
# A trip's last ping may be a full polling interval before its last stop.
_ARRIVAL_RADIUS_M = 500

_TRIP_KEY = (*RUN_KEY, "vehicle_id", "departed_ts")


def _with_departure(trips: DataFrame) -> DataFrame:
    """Add `departed_ts`, the timestamp of the last ping before a trip first left its starting location."""
    track = F.col("track")
    has_departed = F.transform(
        track, lambda point: geo.distance_m(track[0], point) > _TERMINAL_RADIUS_M
    )
    first_departed_idx = F.array_position(has_departed, True).cast("int") - 1
    return trips.withColumn("departed_ts", F.get(track, first_departed_idx - 1).ts)


def _has_min_support(count_col: str, partition_cols: Sequence[str]) -> Column:
    max_count = F.max(count_col).over(Window.partitionBy(*partition_cols))
    return (F.col(count_col) >= MIN_OBSERVATIONS) & (
        F.col(count_col) >= MIN_SHARE * max_count
    )


def _find_arrival_stops(departed_trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Find the stop nearest to each trip's last point. Vehicles sign off on arrival, so no dwell is recorded there."""
    end, stop = F.col("end"), geo.row_position()
    candidate_stops = stops.withColumn(
        "district",
        F.explode(geo.neighborhood_cell_ids(geo.cell_id(stop, DISTRICT_GRID))),
    )
    return (
        departed_trips.select(*_TRIP_KEY, arrays.last(F.col("track")).alias("end"))
        .withColumn("district", geo.cell_id(end, DISTRICT_GRID))
        .join(candidate_stops, ["district", "agency_id"])
        .filter(geo.is_within(end, stop, _ARRIVAL_RADIUS_M))
        .groupBy(*_TRIP_KEY, "end.ts")
        .agg(F.min_by("component", geo.distance_m(end, stop)).alias("component"))
    )


def _infer_stop_sequences(departed_trips: DataFrame) -> DataFrame:
    """Return the stops where each run's trips dwell or end, numbered by median `offset_s` from departure."""
    stationary_points = materialize(
        network.find_stationary_points(departed_trips, *_TRIP_KEY)
    )
    stop_points = stationary_points.join(
        network.find_stop_cells(stationary_points), ["agency_id", "node"]
    )
    centroid_cols = [F.round(F.avg(axis), 6).alias(axis) for axis in ("lng", "lat")]
    stops = materialize(
        stop_points.groupBy("agency_id", "component").agg(*centroid_cols)
    )
    stop_visits = (
        stop_points.select(*_TRIP_KEY, "ts", "component")
        .unionByName(_find_arrival_stops(departed_trips, stops))
        .groupBy(*_TRIP_KEY, "component")
        .agg(F.greatest(F.min("ts") - F.col("departed_ts"), F.lit(0)).alias("offset"))
    )
    return (
        exact_percentiles(
            stop_visits,
            (*RUN_KEY, "component"),
            "offset",
            {"offset_s": 50},
            count_as="trip_count",
        )
        .withColumn("is_stop", _has_min_support("trip_count", RUN_KEY))
        .filter("is_stop")
        .join(stops, ["agency_id", "component"])
        .withColumn(
            "stop_no",
            F.row_number().over(
                Window.partitionBy(*RUN_KEY).orderBy("offset_s", "lng", "lat")
            ),
        )
    )


def _find_recurring_departures(departed_trips: DataFrame, zone: str) -> DataFrame:
    """Find each run's weekday and weekend `departures`: minutes of the day around which trips leave on multiple days."""
    service_key = [*RUN_KEY, "is_weekend"]
    wall_clock_s = clock.wall_clock_seconds(F.col("departed_ts"), zone)
    minute_window = Window.partitionBy(service_key).orderBy("minute")
    tolerance_window = minute_window.rangeBetween(
        -_TOLERANCE_MINUTES, _TOLERANCE_MINUTES
    )
    peak_window = minute_window.rangeBetween(
        -2 * _TOLERANCE_MINUTES, 2 * _TOLERANCE_MINUTES
    )
    return (
        departed_trips.groupBy(
            *RUN_KEY,
            clock.is_weekend(F.col("departed_ts"), zone).alias("is_weekend"),
            clock.bucket(F.pmod(wall_clock_s, F.lit(DAY_S)), MINUTE_S).alias("minute"),
        )
        .agg(F.collect_set(clock.utc_date(wall_clock_s)).alias("dates"))
        .withColumn(
            "days",
            F.size(
                F.array_distinct(
                    F.flatten(F.collect_list("dates").over(tolerance_window))
                )
            ),
        )
        .withColumn("strength", F.struct("days", F.size("dates"), -F.col("minute")))
        .withColumn("is_peak", F.col("strength") == F.max("strength").over(peak_window))
        .withColumn("is_regular", _has_min_support("days", service_key))
        .filter(F.col("is_peak") & F.col("is_regular"))
        .groupBy(*RUN_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", "is_weekend"))).alias(
                "departures"
            )
        )
    )


def infer_timetable(trips: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one row per run and stop, with its sequence number and typical local service times (HH:mm).

    Stop times are the run's recurring departures plus the stop's median offset. As in printed
    timetables, times continue beyond 24:00 for trips that cross midnight.
    """
    trips_with_departure = _with_departure(trips.filter(F.col("run_id").isNotNull()))
    departed_trips = materialize(
        trips_with_departure.select(*_TRIP_KEY, "track")
    ).filter(F.col("departed_ts").isNotNull())

    def format_stop_time(departure: Column) -> Column:
        minute = departure.minute + F.round(F.col("offset_s") / MINUTE_S).cast("bigint")
        return F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)

    def build_stop_times(is_weekend: bool) -> Column:
        departures = F.filter(
            F.coalesce("departures", F.array()),
            lambda departure: departure.is_weekend == is_weekend,
        )
        return F.transform(departures, format_stop_time)

    return (
        _infer_stop_sequences(departed_trips)
        .join(_find_recurring_departures(departed_trips, zone), list(RUN_KEY), "left")
        .select(
            *RUN_KEY,
            "stop_no",
            "lng",
            "lat",
            "offset_s",
            "trip_count",
            build_stop_times(is_weekend=False).alias("weekday_times"),
            build_stop_times(is_weekend=True).alias("weekend_times"),
        )
    )
