"""Vehicle movement metrics: distances, speeds, dwell times and route deviations.

Per-path calculations run map-side to avoid shuffling individual points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.defaults import LOCAL_ZONE
from vehiclepaths.functions import arrays, clock, geo, points
from vehiclepaths.functions.geo import CELL, STREET_GRID
from vehiclepaths.operators import tracks
from vehiclepaths.operators.groups import sum_where
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import ROUTE_KEY
from vehiclepaths.workspace import materialize


def _mean_speed() -> Column:
    return F.sum("meters") / F.sum("seconds")


def path_points(paths: DataFrame) -> DataFrame:
    """Return one row per track point, with the step from the previous point and the cumulative distance."""
    null_step = F.array(F.lit(None))
    cumulative_m = F.concat(
        F.array(F.lit(0.0)), arrays.running_totals(F.col("steps.meters"))
    )
    rows = F.arrays_zip(
        F.col("track"),
        F.concat(null_step, F.col("steps")).alias("step"),
        cumulative_m.alias("along_m"),
    )
    return (
        tracks.with_track(paths, min_points=1)
        .withColumn("steps", arrays.once(points.steps(F.col("track"))))
        .select("path_id", F.posexplode(rows).alias("position", "row"))
        .select(
            "path_id",
            (F.col("position") + 1).alias("point_no"),
            "row.track.ts",
            "row.track.lng",
            "row.track.lat",
            F.col("row.step.seconds").alias("step_s"),
            F.col("row.step.meters").alias("step_m"),
            (F.col("row.step.meters") / F.col("row.step.seconds")).alias("speed_mps"),
            "row.along_m",
        )
    )


def path_metrics(paths: DataFrame) -> DataFrame:
    """Compute each trip's duration, length, average speed and bounding box.

    GPS jumps are counted but excluded from length and speed.
    """
    is_drivable = F.col("is_drivable")
    return (
        tracks.measured_pairs(tracks.with_track(paths), "path_id")
        .groupBy("path_id")
        .agg(
            F.count("start").alias("point_count"),
            F.min("start.ts").alias("start_ts"),
            (F.max("start.ts") - F.min("start.ts")).alias("duration_s"),
            F.count_if(~is_drivable).alias("jump_count"),
            sum_where(is_drivable, "meters").alias("length_m"),
            F.try_divide(
                sum_where(is_drivable, "meters"), sum_where(is_drivable, "seconds")
            ).alias("speed_mps"),
            F.min("start.lng").alias("min_lng"),
            F.min("start.lat").alias("min_lat"),
            F.max("start.lng").alias("max_lng"),
            F.max("start.lat").alias("max_lat"),
        )
    )


def dwell_episodes(paths: DataFrame, min_dwell_s: int = 120) -> DataFrame:
    """Return the location and duration of each stationary period of at least `min_dwell_s` within a trip."""
    episode = F.col("episode")
    return (
        tracks.with_track(paths)
        .select(
            "path_id",
            F.explode(arrays.split_runs(F.col("track"), points.is_still)).alias(
                "episode"
            ),
        )
        .filter(points.duration_s(episode) >= min_dwell_s)
        .select(
            "path_id",
            episode[0].ts.alias("start_ts"),
            points.duration_s(episode).alias("duration_s"),
            F.size(episode).cast("bigint").alias("point_count"),
            (arrays.total(episode.lng) / F.size(episode)).alias("lng"),
            (arrays.total(episode.lat) / F.size(episode)).alias("lat"),
        )
    )


def find_slowest_cells(
    paths: DataFrame, top_n: int = 10, min_steps: int = 20
) -> DataFrame:
    """Return each agency's `top_n` slowest street cells among those with at least `min_steps` steps."""
    speed_window = Window.partitionBy("agency_id").orderBy("speed_mps", *CELL)
    return (
        tracks.extract_steps(paths, "agency_id")
        .filter("is_drivable")
        .withColumn("cell", geo.cell(F.col("start"), STREET_GRID))
        .groupBy("agency_id", "cell.cell_x", "cell.cell_y")
        .agg(F.count("*").alias("step_count"), _mean_speed().alias("speed_mps"))
        .filter(F.col("step_count") >= min_steps)
        # Spark also applies the rank limit before the shuffle, so no partition receives all of an agency's cells.
        .select(
            "agency_id",
            F.row_number().over(speed_window).alias("slow_rank"),
            *CELL,
            "step_count",
            "speed_mps",
        )
        .filter(F.col("slow_rank") <= top_n)
    )


def speed_by_hour(paths: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute route speed by local hour for weekdays and weekends, and its ratio to the route's overall speed."""
    start_ts = F.col("start.ts")
    route_window = Window.partitionBy(*ROUTE_KEY)
    speed = F.col("meters") / F.col("seconds")
    overall_speed = F.sum("meters").over(route_window) / F.sum("seconds").over(
        route_window
    )
    return (
        tracks.extract_steps(paths, *ROUTE_KEY)
        .filter("is_drivable")
        .groupBy(
            *ROUTE_KEY,
            clock.is_weekend(start_ts, zone).alias("is_weekend"),
            clock.local_hour(start_ts, zone).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("step_count"),
            F.sum("meters").alias("meters"),
            F.sum("seconds").alias("seconds"),
        )
        .withColumns(
            {"speed_mps": speed, "relative_speed": F.try_divide(speed, overall_speed)}
        )
        .drop("meters", "seconds")
    )


def _find_isolated_cells(track_cells: DataFrame, min_vehicles: int) -> DataFrame:
    """Find cells whose neighborhood was visited by only one vehicle, per route with at least `min_vehicles`."""
    visits = materialize(
        track_cells.select(*ROUTE_KEY, "cell", "vehicle_id").distinct()
    )
    vehicle_counts = visits.groupBy(*ROUTE_KEY).agg(
        F.count_distinct("vehicle_id").alias("vehicles")
    )

    # Comparing the min and max id identifies single-vehicle cells without a distinct count.
    cells = visits.groupBy("cell", *ROUTE_KEY).agg(
        F.min("vehicle_id").alias("low"), F.max("vehicle_id").alias("high")
    )
    single_vehicle_cells = cells.filter(F.col("low") == F.col("high"))
    neighbor_cell = F.explode(geo.neighborhood_cell_ids(F.col("cell")))
    return (
        single_vehicle_cells.select(
            *ROUTE_KEY, F.col("cell").alias("center"), neighbor_cell.alias("cell")
        )
        .join(cells, ["cell", *ROUTE_KEY])
        .groupBy(F.col("center").alias("cell"), *ROUTE_KEY)
        .agg((F.min("low") == F.max("high")).alias("is_lonely"))
        .filter("is_lonely")
        .transform(
            join_summary,
            vehicle_counts.filter(F.col("vehicles") >= min_vehicles),
            ROUTE_KEY,
            "left_semi",
        )
    )


def find_off_route_paths(
    paths: DataFrame, min_vehicles: int = 3, min_consecutive_points: int = 3
) -> DataFrame:
    """Find paths with at least `min_consecutive_points` away from all streets used by the route's other vehicles."""
    track_cells = (
        tracks.with_track(paths)
        .select(
            "path_id",
            *ROUTE_KEY,
            "vehicle_id",
            F.size("track").cast("bigint").alias("point_count"),
            F.posexplode("track").alias("position", "point"),
        )
        .withColumn("cell", geo.cell_id(F.col("point"), STREET_GRID))
    )
    isolated_cells = materialize(_find_isolated_cells(track_cells, min_vehicles))
    path_cols = ("path_id", *ROUTE_KEY, "point_count")
    # Gaps and islands: position minus row number is constant within a run of consecutive points.
    island_id = F.col("position") - F.row_number().over(
        Window.partitionBy("path_id").orderBy("position")
    )
    return (
        track_cells.join(isolated_cells, ["cell", *ROUTE_KEY], "left_semi")
        .withColumn("stretch", island_id)
        .groupBy(*path_cols, "stretch")
        .agg(F.count("*").alias("points"), F.min("point.ts").alias("ts"))
        .groupBy(*path_cols)
        .agg(
            F.sum("points").alias("off_points"),
            F.max("points").alias("longest_stretch"),
            F.min("ts").alias("first_off_ts"),
        )
        .filter(F.col("longest_stretch") >= min_consecutive_points)
    )
