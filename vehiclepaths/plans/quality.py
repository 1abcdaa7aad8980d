"""Queries that validate and repair feeds, pings, the archive and the route catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vehiclepaths.analytics import (
    archive,
    estimates,
    feed_health,
    ping_quality,
    route_names,
)
from vehiclepaths.analytics.lookalikes import find_similar_paths
from vehiclepaths.jobs import maintenance
from vehiclepaths.sources.tables import load
from vehiclepaths.workspace import new_folder


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each vehicle response and count its invalid, zero-coordinate and duplicate items."""
    return feed_health.validate_responses(
        load(spark, data_dir, "vehicle_snapshots"), load(spark, data_dir, "agencies")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which an agency's vehicle feed returned no valid response."""
    return feed_health.detect_outages(load(spark, data_dir, "vehicle_snapshots"))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of each agency's vehicle items to detect schema drift."""
    return feed_health.profile_fields(load(spark, data_dir, "vehicle_snapshots"))


def ping_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving pings and pings dropped by each cleaning rule, per agency and day."""
    return ping_quality.daily_quality(load(spark, data_dir, "pings"))


def path_timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's path counts and sizes across timeout values."""
    return ping_quality.timeout_sweep(load(spark, data_dir, "pings"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated position outliers that appear as spikes on the map."""
    return ping_quality.position_jumps(load(spark, data_dir, "pings"))


def approx_report_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of report age at fetch time to help tune the streams' allowed lateness."""
    return estimates.report_age_quantiles(load(spark, data_dir, "pings"))


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived paths with invalid points or an incorrect partition date."""
    return archive.audit_paths(load(spark, data_dir, "archived_paths"))


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive with duplicates removed, points cleaned and local dates corrected."""
    return maintenance.compact_archive(
        load(spark, data_dir, "archived_paths"), new_folder(spark, "archive")
    )


def archive_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fragments and duplicates of each archived trip into a single path."""
    return archive.stitch_paths(load(spark, data_dir, "archived_paths"))


def route_day_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the archive for reads by route and day, and list the paths for each route and day."""
    return maintenance.partition_by_route_day(
        load(spark, data_dir, "archived_paths"), new_folder(spark, "route-days")
    )


def approx_lookalike_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that follow the same streets as a trip assigned to another route."""
    return find_similar_paths(load(spark, data_dir, "archived_paths"))


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each route was listed, with its name in each period."""
    return route_names.route_history(load(spark, data_dir, "route_snapshots"))


def paths_with_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived path to its catalog route name as of the path's end time."""
    return route_names.join_route_names_as_of_end(
        load(spark, data_dir, "archived_paths"),
        load(spark, data_dir, "route_snapshots"),
    )


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify routes with no service and served routes that are missing from the catalog."""
    return route_names.route_coverage(
        load(spark, data_dir, "routes"), load(spark, data_dir, "archived_paths")
    )
