"""Queries that build paths from pings and from queued messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.jobs import history, tracking
from vehiclepaths.operators import paths, tracker
from vehiclepaths.schemas import AGENCY_DATE_KEY, PATH_COLUMNS, PATH_KEY, VEHICLE_KEY
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources.feeds import filter_accepted
from vehiclepaths.sources.messages import decode
from vehiclepaths.sources.path_store import PathStore
from vehiclepaths.sources.tables import load
from vehiclepaths.workspace import new_folder


def _create_open_path_store(spark: SparkSession, data_dir: str) -> PathStore:
    store = PathStore(spark, new_folder(spark, "path-store"))
    store.open_paths.initialize(load(spark, data_dir, "open_paths"))
    return store


def _create_full_store(spark: SparkSession, data_dir: str) -> PathStore:
    store = PathStore(spark, new_folder(spark, "path-store"))
    run_in_parallel(
        spark,
        lambda: store.open_paths.initialize(load(spark, data_dir, "open_paths")),
        lambda: store.add_to_archive(load(spark, data_dir, "archived_paths")),
    )
    return store


def _load_queued_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(decode(load(spark, data_dir, "ping_messages")))


def _run_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracker.merge_tick(
        load(spark, data_dir, "open_paths"), _load_queued_pings(spark, data_dir)
    )


def _with_status(merged: DataFrame) -> DataFrame:
    return merged.withColumn(
        "status", F.when(F.col("is_open"), "open").otherwise("finished")
    )


def gap_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a path number to each cleaned ping using gap-based segmentation."""
    segments = paths.segment_by_gap(paths.clean_points(load(spark, data_dir, "pings")))
    return segments.select(*PATH_KEY, "ts", "lng", "lat", "path_no", "is_last")


def assignment_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a path number to each valid ping using assignment-based segmentation."""
    segments = paths.segment_arrivals(load(spark, data_dir, "pings"))
    return segments.select("ping_id", *PATH_KEY, "path_no", "is_last")


def path_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all landed pings into numbered paths using gap-based segmentation, without storing them."""
    return paths.assemble_paths(
        paths.segment_by_gap(paths.clean_points(load(spark, data_dir, "pings")))
    )


def gap_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the path history from all landed pings."""
    return history.backfill(load(spark, data_dir, "pings"), new_folder(spark, "paths"))


def assignment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the paths that a live tracker would have produced from the landed pings."""
    return paths.assignment_paths(load(spark, data_dir, "pings"))


def path_ordered_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed pings into a stored copy of the open paths in event-time order."""
    store = _create_open_path_store(spark, data_dir)
    return history.insert_late_pings(load(spark, data_dir, "pings"), store, load_no=1)


def incremental_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landed pings as one incremental load to a stored copy of the open paths."""
    updated = history.add_load(
        load(spark, data_dir, "pings"),
        _create_open_path_store(spark, data_dir),
        load_no=1,
    )
    return updated.select(
        *PATH_KEY,
        "path_no",
        "first_ts",
        "latest_ts",
        "stored_points",
        "new_points",
        "is_open",
    )


def path_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each open path is active at its agency's latest pending tick (null if there is no tick)."""
    ticks = tracker.get_latest_ticks(_load_queued_pings(spark, data_dir))
    flagged_paths = tracker.with_liveness(load(spark, data_dir, "open_paths"), ticks)
    return flagged_paths.select(
        *VEHICLE_KEY, F.col("last_now").alias("now"), "is_alive"
    )


def idle_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open paths with no valid ping in their agency's tick, and whether they stay open."""
    idle_paths = _run_tick(spark, data_dir).filter(
        F.col("outcome").isin("idle", "expired")
    )
    return idle_paths.select(*PATH_KEY, "latest_ts", "is_open")


def tick_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and finished paths after one tick, without storing them."""
    return _with_status(_run_tick(spark, data_dir)).select("status", *PATH_COLUMNS)


def tick_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending messages as one tick to a stored copy of the open paths."""
    merged = tracking.tick(
        load(spark, data_dir, "ping_messages"), _create_open_path_store(spark, data_dir)
    )
    return merged.drop("latest_ts")


def active_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one tick, overwriting the affected agencies' open paths, and read back all stored open paths."""
    store = _create_open_path_store(spark, data_dir)
    tracking.tick(load(spark, data_dir, "ping_messages"), store)
    return store.open_paths.read()


def path_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths and points per route and day in the stored archive after one tick has appended to it."""
    store = _create_full_store(spark, data_dir)
    tracking.tick(load(spark, data_dir, "ping_messages"), store)
    return (
        store.archive.read()
        .groupBy(*AGENCY_DATE_KEY, "route_id")
        .agg(
            F.count("*").alias("path_count"),
            F.sum(F.size("coordinates")).alias("point_count"),
        )
    )


def track_vehicle_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queue in one-minute ticks against a stored copy of the archive and open paths."""
    store = _create_full_store(spark, data_dir)
    tracked = _with_status(
        tracking.track(load(spark, data_dir, "ping_messages"), store)
    )
    return tracked.select(
        *VEHICLE_KEY,
        "path_no",
        "route_id",
        "run_id",
        "local_date",
        "status",
        "coordinates",
    )
