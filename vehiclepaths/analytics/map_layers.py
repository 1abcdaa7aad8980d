"""Datasets for map clients: hourly slices, animation frames, heatmap tiles and a tile index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import HOUR_S, MINUTE_S, PATH_TIMEOUT_S
from vehiclepaths.functions import arrays, clock, geo
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators import tracks
from vehiclepaths.schemas import ROUTE_KEY, VEHICLE_KEY

HEATMAP_ZOOMS = (8, 10, 12, 14, 16)
INDEX_ZOOM = 14


def hourly_slices(paths: DataFrame) -> DataFrame:
    """Split tracks at hour boundaries. Each slice includes the next point so that rendered lines connect."""
    hourly_runs = arrays.split_runs(
        F.col("track"),
        lambda a, b: clock.bucket(a.ts, HOUR_S) == clock.bucket(b.ts, HOUR_S),
    )

    def build_slice(hour_points: Column, next_points: Column) -> Column:
        return F.struct(
            clock.bucket_start(hour_points[0].ts, HOUR_S).alias("hour_ts"),
            F.size(hour_points).cast("bigint").alias("own_points"),
            F.concat(
                hour_points, F.coalesce(F.slice(next_points, 1, 1), F.array())
            ).alias("coordinates"),
        )

    slices = arrays.bind(
        hourly_runs,
        lambda runs: F.zip_with(runs, arrays.without_first(runs), build_slice),
    )
    return (
        tracks.with_track(paths)
        .select("path_id", *ROUTE_KEY, F.inline(slices))
        .select("path_id", "hour_ts", *ROUTE_KEY, "own_points", "coordinates")
    )


def interpolate_frames(
    paths: DataFrame, frame_s: int = MINUTE_S, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Interpolate each vehicle's position at every multiple of `frame_s`, skipping gaps longer than `timeout_s`.

    When paths with the same vehicle id overlap, the lowest `path_id` takes precedence.
    """
    start = F.col("start")
    end = F.col("end")
    frame_ts = F.col("frame_ts")
    range_end_ts = F.when(end.ts - start.ts <= timeout_s, end.ts - 1).otherwise(
        start.ts
    )
    first_frame_ts = clock.bucket_start(start.ts + frame_s - 1, frame_s)
    frame_times = F.when(
        first_frame_ts <= range_end_ts,
        F.sequence(first_frame_ts, range_end_ts, F.lit(frame_s)),
    )
    is_interpolated = frame_ts != start.ts

    def interpolate(axis: str) -> Column:
        offset = (end[axis] - start[axis]) * (frame_ts - start.ts) / (end.ts - start.ts)
        return F.when(is_interpolated, start[axis] + offset).otherwise(start[axis])

    frame_cols = {
        "lng": interpolate("lng"),
        "lat": interpolate("lat"),
        "interpolated": is_interpolated,
    }
    return (
        tracks.track_pairs(tracks.with_track(paths), "path_id", *VEHICLE_KEY)
        .withColumn("frame_ts", F.explode(frame_times))
        .groupBy(*VEHICLE_KEY, "frame_ts")
        .agg(
            F.min("path_id").alias("path_id"),
            *[
                F.min_by(column, "path_id").alias(name)
                for name, column in frame_cols.items()
            ],
        )
    )


def density_tiles(pings: DataFrame, zooms: Sequence[int] = HEATMAP_ZOOMS) -> DataFrame:
    """Build a heatmap pyramid of report, vehicle and route counts per tile at each level in `zooms`.

    Reports are projected and counted once at the maximum zoom. Lower levels are derived by bit shifts.
    """
    max_zoom = max(zooms)
    tile = geo.tile(geo.row_position(), max_zoom)
    report_counts = (
        ping_rules.get_distinct_reports(pings, ("route_id", "lng", "lat"))
        .filter(geo.is_on_map(geo.row_position()))
        .groupBy(
            tile.tile_x.alias("x"), tile.tile_y.alias("y"), *VEHICLE_KEY, "route_id"
        )
        .agg(F.count("*").alias("reports"))
    )

    def scale_to_zoom(axis: str) -> Column:
        return F.call_function(
            "shiftright", F.col(axis), max_zoom - F.col("zoom")
        ).alias(f"tile_{axis}")

    return (
        report_counts.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", scale_to_zoom("x"), scale_to_zoom("y"))
        .agg(
            F.sum("reports").alias("report_count"),
            F.count_distinct(*VEHICLE_KEY).alias("vehicle_count"),
            F.count_distinct(*ROUTE_KEY).alias("route_count"),
        )
    )


def tile_visits(paths: DataFrame, zoom: int = INDEX_ZOOM) -> DataFrame:
    """Return one row per run of consecutive path points in a map tile, with entry and exit timestamps."""
    tiled_points = F.transform(
        F.filter("track", geo.is_on_map),
        lambda point: F.struct(
            point.ts.alias("ts"), geo.tile(point, zoom).alias("tile")
        ),
    )
    visit = F.col("visit")
    return (
        tracks.with_track(paths)
        .withColumn("tiled", arrays.once(tiled_points))
        .select(
            "path_id",
            F.explode(
                arrays.split_runs(F.col("tiled"), lambda a, b: a.tile == b.tile)
            ).alias("visit"),
        )
        .select(
            "path_id",
            visit[0].ts.alias("enter_ts"),
            arrays.last(visit).ts.alias("exit_ts"),
            visit[0].tile.tile_x.alias("tile_x"),
            visit[0].tile.tile_y.alias("tile_y"),
            F.size(visit).cast("bigint").alias("point_count"),
        )
    )
