"""Queries on vehicle movement, map layers, delivered service and network topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vehiclepaths.analytics import (
    estimates,
    map_layers,
    movement,
    network,
    service,
    spacing,
)
from vehiclepaths.analytics.simplify import simplify_paths
from vehiclepaths.jobs import maintenance
from vehiclepaths.sources.tables import load
from vehiclepaths.workspace import new_folder


def path_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archive into one row per cleaned point, with distance traveled and speed."""
    return movement.path_points(load(spark, data_dir, "archived_paths"))


def path_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's duration, length, average speed and bounding box."""
    return movement.path_metrics(load(spark, data_dir, "archived_paths"))


def dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long vehicles were stationary during trips."""
    return movement.dwell_episodes(load(spark, data_dir, "archived_paths"))


def slow_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agency's ten slowest grid cells, as candidates for bus lanes or signal priority."""
    return movement.find_slowest_cells(load(spark, data_dir, "archived_paths"))


def route_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's speed by local hour for weekdays and weekends."""
    return movement.speed_by_hour(load(spark, data_dir, "archived_paths"))


def off_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detours and trips assigned to the wrong route."""
    return movement.find_off_route_paths(load(spark, data_dir, "archived_paths"))


def hourly_path_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split paths into hourly slices so a map can load a time range without reading full days."""
    return map_layers.hourly_slices(load(spark, data_dir, "archived_paths"))


def map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each vehicle's position at every minute boundary."""
    return map_layers.interpolate_frames(load(spark, data_dir, "archived_paths"))


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zoomable heat map of ping density."""
    return map_layers.density_tiles(load(spark, data_dir, "pings"))


def path_tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive by map tile and time."""
    return maintenance.build_tile_index(
        load(spark, data_dir, "archived_paths"), new_folder(spark, "tile-index")
    )


def path_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify paths by dropping points that have little effect on their shape."""
    return simplify_paths(load(spark, data_dir, "archived_paths"))


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered service by route and day, with route, agency and grand totals."""
    return service.service_rollup(load(spark, data_dir, "archived_paths"))


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's daily utilization: time on paths, breaks and overlaps."""
    return service.vehicle_utilization(load(spark, data_dir, "archived_paths"))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent vehicles per route and day, and when it occurred."""
    return service.peak_vehicles(load(spark, data_dir, "archived_paths"))


def run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's typical and upper-percentile running times by time of day."""
    return service.run_time_percentiles(load(spark, data_dir, "archived_paths"))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headways between consecutive vehicles of each run and the expected rider wait time."""
    return spacing.headways(load(spark, data_dir, "archived_paths"))


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often vehicles on the same run are bunched, per route and hour."""
    return spacing.bunching(load(spark, data_dir, "pings"))


def route_changeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vehicles' transitions and layover times between consecutive trips."""
    return service.route_transitions(load(spark, data_dir, "archived_paths"))


def trip_endpoint_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination."""
    return service.origin_destination_flows(load(spark, data_dir, "archived_paths"))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per route-day, route, agency and overall from stored sketches."""
    return maintenance.summarize_fleet(
        load(spark, data_dir, "pings"), new_folder(spark, "fleet-summaries")
    )


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with a large share of an agency's pings, such as hubs, terminals or stuck transmitters."""
    return estimates.find_heavy_hitter_cells(load(spark, data_dir, "pings"))


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stops and terminals by clustering recurring dwell locations."""
    return network.stop_clusters(load(spark, data_dir, "archived_paths"))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of routes that share streets."""
    return network.route_overlap(load(spark, data_dir, "archived_paths"))


def interlined_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes that share vehicles and can therefore propagate delays to each other."""
    return network.interlined_groups(load(spark, data_dir, "archived_paths"))


def route_transfer_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of transfers between each pair of an agency's routes."""
    return network.transfer_hops(load(spark, data_dir, "archived_paths"))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle travel time from each agency's hub to every reachable location."""
    return network.travel_time_reach(load(spark, data_dir, "archived_paths"))
