"""Audit and repair the append-only path archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.defaults import LOCAL_ZONE, PATH_TIMEOUT_S
from vehiclepaths.functions import arrays, clock, geo, points
from vehiclepaths.operators import tracks
from vehiclepaths.operators.groups import first_per
from vehiclepaths.schemas import PATH_KEY, ROUTE_KEY
from vehiclepaths.workspace import materialize


def _time_deltas(times: Column) -> Column:
    return F.zip_with(
        times, arrays.without_first(times), lambda ts, next_ts: next_ts - ts
    )


def audit_paths(
    paths: DataFrame, timeout_s: int = PATH_TIMEOUT_S, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Report archived paths whose points or `local_date` would distort maps or daily queries."""
    coordinates = F.col("coordinates")
    times = F.col("coordinates.ts")
    issue_counts = {
        "zero_points": F.size(F.filter(coordinates, geo.has_zero)),
        "out_of_range_points": F.size(F.filter(coordinates, geo.is_out_of_range)),
        "backward_steps": F.size(
            F.filter(_time_deltas(times), lambda delta_s: delta_s < 0)
        ),
        "repeated_times": F.size(times) - F.size(F.array_distinct(times)),
        "long_gaps": F.size(
            F.filter(
                arrays.bind(F.sort_array(times), _time_deltas),
                lambda delta_s: delta_s > timeout_s,
            )
        ),
    }
    findings = F.struct(
        *[count.cast("bigint").alias(name) for name, count in issue_counts.items()],
        (F.col("local_date") != clock.local_date(times[0], zone)).alias("misdated"),
    )
    return (
        paths.select("path_id", arrays.once(findings).alias("findings"))
        .select("path_id", "findings.*")
        .filter(F.col("misdated") | (F.greatest(*issue_counts) > 0))
    )


def compact_paths(paths: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Deduplicate retried paths, replace their coordinates with the cleaned track and recompute `local_date`."""
    deduplicated = paths.groupBy(*PATH_KEY, "coordinates").agg(
        F.min("path_id").alias("path_id"),
        F.min_by("local_date", "path_id").alias("stored_date"),
        F.count("*").alias("copies"),
    )
    track = F.col("track")
    corrected_date = clock.local_date(track[0].ts, zone)
    return tracks.with_track(deduplicated, min_points=1).select(
        "path_id",
        *PATH_KEY,
        corrected_date.alias("local_date"),
        (corrected_date != F.col("stored_date")).alias("moved"),
        "copies",
        arrays.last(track).ts.alias("latest_ts"),
        track.alias("coordinates"),
    )


def _trips_by_slot(bucketed_paths: DataFrame, timeout_s: int) -> DataFrame:
    """Sessionize time slots, mapping each (`key`, `slot`) to a `trip` struct of id, date and fragment count."""
    slots = bucketed_paths.groupBy("key", "slot").agg(
        F.min(F.struct("start_ts", "path_id", "local_date")).alias("first"),
        F.max("end_ts").alias("end_ts"),
        F.count("*").alias("paths"),
    )
    slot_window = Window.partitionBy("key").orderBy("slot")
    expiry_ts = (
        F.max("end_ts").over(slot_window.rowsBetween(Window.unboundedPreceding, -1))
        + timeout_s
    )
    trip_window = Window.partitionBy("key", "trip_no")
    return (
        slots.withColumn("opens", F.col("first.start_ts") > expiry_ts)
        .withColumn("trip_no", F.count_if("opens").over(slot_window))
        .withColumns(
            {
                "first": F.min("first").over(trip_window),
                "fragments": F.sum("paths").over(trip_window),
            }
        )
        .select(
            "key",
            "slot",
            F.struct("first.path_id", "first.local_date", "fragments").alias("trip"),
        )
    )


def stitch_paths(paths: DataFrame, timeout_s: int = PATH_TIMEOUT_S) -> DataFrame:
    """Merge each trip's archived fragments and duplicates into a single path.

    Paths that share a key and start in the same `timeout_s` slot always belong to the same trip, so
    sessionization needs only one small row per slot. Points are exploded and shuffled only for
    multi-fragment trips, with map-side deduplication before that shuffle.
    """
    bucketed_paths = tracks.with_time_span(paths).withColumns(
        {"key": F.struct(*PATH_KEY), "slot": clock.bucket(F.col("start_ts"), timeout_s)}
    )
    trip_fragments = bucketed_paths.join(
        materialize(_trips_by_slot(bucketed_paths, timeout_s)), ["key", "slot"]
    )

    single_fragment_trips = trip_fragments.filter(F.col("trip.fragments") == 1).select(
        "key",
        "trip",
        arrays.once(points.one_per_instant(F.col("coordinates"))).alias("coordinates"),
    )
    exploded_points = (
        trip_fragments.filter(F.col("trip.fragments") > 1)
        .select(
            "key",
            "trip",
            "path_id",
            F.posexplode("coordinates").alias("position", "point"),
        )
        .withColumn("ts", F.col("point.ts"))
    )
    merged_trips = (
        first_per(exploded_points, ("ts", "trip", "key"), ("path_id", "position"))
        .groupBy("key", "trip")
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "point"))).point.alias(
                "coordinates"
            )
        )
    )
    return single_fragment_trips.unionByName(merged_trips).select(
        "trip.path_id",
        "key.*",
        "trip.local_date",
        "trip.fragments",
        F.col("coordinates")[0].ts.alias("first_ts"),
        arrays.last(F.col("coordinates")).ts.alias("latest_ts"),
        "coordinates",
    )


def route_day_buckets(paths: DataFrame) -> DataFrame:
    """Build a route-day index with lookup keys, path ids ordered by end time, and point and vehicle counts."""
    bucket_key = (*ROUTE_KEY, "local_date")
    by_vehicle = paths.groupBy(*bucket_key, "vehicle_id").agg(
        F.collect_list(F.struct("latest_ts", "path_id")).alias("finishes"),
        F.sum(F.size("coordinates.ts")).alias("points"),
    )
    return by_vehicle.groupBy(*bucket_key).agg(
        F.concat_ws("$", *ROUTE_KEY).alias("pk"),
        F.concat_ws("$", F.lit("paths"), "local_date").alias("sk"),
        F.sort_array(F.flatten(F.collect_list("finishes"))).path_id.alias("path_ids"),
        F.sum("points").alias("point_count"),
        F.count("*").alias("vehicle_count"),
    )
