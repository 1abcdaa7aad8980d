"""Reports on delivered service: volumes, fleet requirements, running times and trip flows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.defaults import HOUR_S, LOCAL_ZONE
from vehiclepaths.functions import arrays, clock, geo, points
from vehiclepaths.functions.geo import DISTRICT_GRID
from vehiclepaths.operators import tracks
from vehiclepaths.operators.groups import exact_percentiles, rollup_grain, sum_where
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.operators.ordered import with_neighbors
from vehiclepaths.schemas import ROUTE_KEY, RUN_KEY, VEHICLE_KEY
from vehiclepaths.workspace import materialize

# Paths with fewer points are fragments and are not representative of a full trip.
MIN_TRIP_POINTS = 3


def service_rollup(paths: DataFrame) -> DataFrame:
    """Aggregate trips, vehicles, service time and distance per route and day, with route, agency and grand totals."""
    path_metrics = (
        tracks.measured_pairs(
            tracks.with_track(tracks.with_fingerprint(paths)),
            "path_id",
            *tracks.CONTENT_KEY,
        )
        .groupBy("path_id", *tracks.CONTENT_KEY)
        .agg(
            sum_where(F.col("end").isNotNull(), "seconds").alias("seconds"),
            sum_where(F.col("is_drivable"), "meters").alias("meters"),
        )
    )
    trips = tracks.deduplicate_paths(path_metrics, "seconds", "meters")
    measures = {
        "path_count": F.count("*"),
        "vehicle_count": F.count_distinct("vehicle"),
        "service_s": F.sum("seconds"),
        "distance_m": F.sum("meters"),
    }
    return (
        trips.withColumn("vehicle", F.struct(*VEHICLE_KEY))
        .rollup(*ROUTE_KEY, "local_date")
        .agg(
            rollup_grain(), *[measure.alias(name) for name, measure in measures.items()]
        )
        .select("grain", *ROUTE_KEY, "local_date", *measures)
    )


def _with_previous_max_end(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge spans with the same start in each single-day group, and add the maximum end of all preceding spans.

    Each window partition holds at most one row per second, regardless of the number of paths.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, "start_ts")
        .agg(F.max("end_ts").alias("end_ts"))
        .withColumn("earlier_end", F.max("end_ts").over(preceding_window))
    )


def vehicle_utilization(paths: DataFrame) -> DataFrame:
    """Compute active time, longest break and overlap between paths for each vehicle and day."""
    vehicle_day_key = [*VEHICLE_KEY, "local_date"]
    spans = tracks.with_time_span(paths)
    start = F.col("start_ts")
    end = F.col("end_ts")
    zero = F.lit(0)
    totals = spans.groupBy(vehicle_day_key).agg(
        F.count("*").alias("path_count"),
        F.count_distinct("route_id").alias("route_count"),
        F.min(start).alias("first_ts"),
        F.max(end).alias("last_ts"),
        F.sum(end - start).alias("path_s"),
    )
    coverage = (
        _with_previous_max_end(spans, vehicle_day_key)
        .groupBy(vehicle_day_key)
        .agg(
            F.sum(F.greatest(end - F.greatest(start, "earlier_end"), zero)).alias(
                "busy_s"
            ),
            F.max(F.greatest(start - F.col("earlier_end"), zero)).alias(
                "longest_break_s"
            ),
        )
    )
    return totals.join(coverage, vehicle_day_key).select(
        *totals.drop("path_s").columns,
        "busy_s",
        (F.col("path_s") - F.col("busy_s")).alias("overlap_s"),
        "longest_break_s",
    )


def peak_vehicles(paths: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent vehicles per route and day, and when it was first reached."""
    route_day_key = [*ROUTE_KEY, "local_date"]
    end = F.col("end_ts")
    # Clip each span to start after the vehicle's earlier spans end, to avoid double-counting overlaps.
    clipped_start = F.greatest("start_ts", F.col("earlier_end") + 1)

    def build_event(ts: Column, delta: int, new_vehicles: Column) -> Column:
        return F.struct(
            ts.alias("ts"),
            F.lit(delta).alias("change"),
            new_vehicles.alias("newcomers"),
        )

    events = F.array(
        build_event(clipped_start, 1, F.col("earlier_end").isNull().cast("int")),
        build_event(end + 1, -1, F.lit(0)),
    )
    return (
        _with_previous_max_end(
            tracks.with_time_span(paths), [*route_day_key, "vehicle_id"]
        )
        .filter(clipped_start <= end)
        .select(*route_day_key, F.inline(events))
        .groupBy(*route_day_key, "ts")
        .agg(F.sum("change").alias("change"), F.sum("newcomers").alias("newcomers"))
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(route_day_key).orderBy("ts")),
        )
        .groupBy(route_day_key)
        .agg(
            F.max("under_way").alias("peak_vehicles"),
            F.min_by("ts", F.struct(-F.col("under_way"), "ts")).alias("peak_ts"),
            F.sum("newcomers").alias("vehicle_count"),
        )
    )


def run_time_percentiles(
    paths: DataFrame, band_hours: int = 3, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles of each run's running time, by time of day."""
    trips = tracks.deduplicate_paths(
        tracks.with_time_span(tracks.with_fingerprint(paths)).filter(
            F.size("coordinates") >= MIN_TRIP_POINTS
        ),
        clock.local_hour(F.col("start_ts"), zone, band_hours).alias("band_hour"),
        (F.col("end_ts") - F.col("start_ts")).alias("seconds"),
    )
    percentiles = {"p10_s": 10, "p50_s": 50, "p90_s": 90}
    return exact_percentiles(
        trips, (*RUN_KEY, "band_hour"), "seconds", percentiles, count_as="path_count"
    )


def route_transitions(paths: DataFrame, max_layover_s: int = HOUR_S) -> DataFrame:
    """Count route-to-route transitions between a vehicle's consecutive trips, with the mean layover time."""
    trips = materialize(
        tracks.deduplicate_paths(
            tracks.with_time_span(tracks.with_fingerprint(paths)), "start_ts", "end_ts"
        )
    )
    order_cols = ("start_ts", "end_ts", "path_id")
    layover_s = F.col("start_ts") - F.col("previous.end_ts")
    return (
        with_neighbors(
            trips,
            VEHICLE_KEY,
            order_cols,
            F.col("start_ts"),
            F.struct("route_id", "end_ts"),
        )
        .filter(layover_s.between(0, max_layover_s))
        .groupBy(
            "agency_id",
            F.col("previous.route_id").alias("from_route_id"),
            F.col("route_id").alias("to_route_id"),
        )
        .agg(
            F.count("*").alias("changeovers"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.avg(layover_s).alias("mean_pause_s"),
        )
    )


def origin_destination_flows(paths: DataFrame) -> DataFrame:
    """Count trips by origin and destination cell to identify terminals and short turns."""
    track = F.col("track")
    origin = geo.cell(track[0], DISTRICT_GRID)
    destination = geo.cell(arrays.last(track), DISTRICT_GRID)
    endpoint_cols = {
        "from_x": origin.cell_x,
        "from_y": origin.cell_y,
        "to_x": destination.cell_x,
        "to_y": destination.cell_y,
    }
    trips = tracks.with_track(
        tracks.with_fingerprint(paths), MIN_TRIP_POINTS
    ).withColumns(endpoint_cols)
    flows = materialize(
        tracks.deduplicate_paths(
            trips, *endpoint_cols, points.duration_s(track).alias("seconds")
        )
        .groupBy(*ROUTE_KEY, *endpoint_cols)
        .agg(
            F.count("*").alias("path_count"), F.avg("seconds").alias("mean_duration_s")
        )
    )
    totals = flows.groupBy(*ROUTE_KEY).agg(F.sum("path_count").alias("route_paths"))
    return join_summary(flows, totals, ROUTE_KEY).select(
        *ROUTE_KEY,
        *endpoint_cols,
        "path_count",
        (F.col("path_count") / F.col("route_paths")).alias("route_share"),
        "mean_duration_s",
    )
