"""Queries that replay a stored table through a streaming job and return the job's output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vehiclepaths.defaults import HOUR_S
from vehiclepaths.functions import clock
from vehiclepaths.jobs import tracking
from vehiclepaths.schemas import (
    AGENCY_DATE_KEY,
    PATH_COLUMNS,
    PATH_KEY,
    PATH_SCHEMA,
    VEHICLE_KEY,
)
from vehiclepaths.sources.folders import empty_dataframe
from vehiclepaths.sources.messages import MessageTable, dedup_id
from vehiclepaths.sources.path_store import PathStore, path_table, read_paths
from vehiclepaths.sources.tables import load
from vehiclepaths.streaming import alerts, boards, ingest, paths, standing_jobs, tracker
from vehiclepaths.streaming.replay import Replay, assign_time_buckets
from vehiclepaths.streaming.watermarks import first_watermark_s

LATENESS_BLOCK_S = 6 * HOUR_S


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    time: str,
    job: Callable[..., DataStreamWriter],
) -> str:
    """Replay a table through a job, ordered by the `time` column, and return the job's output directory."""
    replay = Replay(spark, table)
    df = load(replay.spark, data_dir, table)
    replay.run_table(df.withColumn("load", assign_time_buckets(df, time)), table, job)
    return replay.output


def _replay_landed_pings(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    files_per_batch: int | None = None,
) -> Replay | None:
    """Replay the pings as landed JSON lines. Return None if there are no pings.

    Batch size does not affect the result. A backlog is processed fastest with all pending files in one batch.
    """
    replay = Replay(spark, "landed-pings")
    loads = replay.run_landed(
        load(spark, data_dir, "pings"), partial(job, files_per_batch=files_per_batch)
    )
    return replay if loads else None


def _read_stored_paths(store: PathStore) -> DataFrame:
    """Flush a store whose input has ended and return all its paths with an `is_open` flag."""
    tracking.flush(store)
    finished_paths = store.archive.read().select(
        *PATH_COLUMNS, F.lit(False).alias("is_open")
    )
    return finished_paths.unionByName(
        store.open_paths.read().withColumn("is_open", F.lit(True))
    )


def _with_first_ts(paths_df: DataFrame) -> DataFrame:
    first_ts = F.col("coordinates")[0].ts.alias("first_ts")
    return paths_df.select(
        *PATH_KEY, first_ts, "latest_ts", "local_date", "coordinates"
    )


def ping_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed JSON lines into a typed ping table."""
    replay = _replay_landed_pings(spark, data_dir, ingest.convert_landed_pings)
    return (
        ingest.converted_pings_table(spark, replay.output).read()
        if replay
        else empty_dataframe(spark, ingest.CONVERTED_PING_SCHEMA)
    )


def stream_paths(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the finished paths from the path stream. Each key's last path stays open and is excluded."""
    replay = _replay_landed_pings(spark, data_dir, paths.build_paths, files_per_batch)
    return _with_first_ts(
        read_paths(spark, replay.output, "json")
        if replay
        else empty_dataframe(spark, PATH_SCHEMA)
    )


def path_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths and points that the path stream appends to each agency and date partition."""
    return (
        stream_paths(spark, data_dir)
        .groupBy(*AGENCY_DATE_KEY)
        .agg(
            F.count("*").alias("path_count"),
            F.sum(F.size("coordinates")).alias("point_count"),
        )
    )


def stream_open_paths(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the open paths left in the path stream's state when its input ends."""
    replay = _replay_landed_pings(spark, data_dir, paths.build_paths, files_per_batch)
    return _with_first_ts(
        paths.read_open_paths(spark, replay.checkpoint)
        if replay
        else empty_dataframe(spark, PATH_SCHEMA)
    )


def stream_paths_idle_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build paths from pings in arrival order, emitting each path after an idle timeout."""
    output_dir = _replay_table(
        spark, data_dir, "pings", "fetched_ts", paths.flush_idle_paths
    )
    return _with_first_ts(path_table(spark, output_dir).read())


def stream_vehicle_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths that the continuous tracker closes on reassignment or idle timeout."""
    return tracker.tracked_paths_table(
        spark,
        _replay_table(spark, data_dir, "pings", "event_ts", tracker.track_vehicles),
    ).read()


def stream_queue_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message queue into a path store and return its finished and open paths."""
    replay = Replay(spark, "queue")
    messages = load(replay.spark, data_dir, "ping_messages")
    store = PathStore(spark, replay.output)
    store.open_paths.initialize(load(spark, data_dir, "open_paths"))
    batched_messages = messages.withColumn(
        "load", assign_time_buckets(messages, "sent_ts")
    )
    replay.run_table(batched_messages, "ping_messages", standing_jobs.track_messages)
    return _read_stored_paths(store).drop("latest_ts")


def stream_feed_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw responses through the queue and the tracker, and return the paths numbered per vehicle."""
    job = partial(
        standing_jobs.enqueue_and_track, agencies=load(spark, data_dir, "agencies")
    )
    output_dir = _replay_table(spark, data_dir, "vehicle_snapshots", "fetched_ts", job)
    messages = (
        MessageTable(spark, f"{output_dir}/messages")
        .read()
        .withColumnRenamed("group_id", "agency_id")
    )
    first_sent = messages.groupBy("agency_id", "dedup_id").agg(
        F.min("sent_ts").alias("opened_ts")
    )
    # A vehicle starts at most one path per minute, which bounds the window partition size.
    path_no = F.row_number().over(Window.partitionBy(*VEHICLE_KEY).orderBy("opened_ts"))
    return (
        _read_stored_paths(PathStore(spark, output_dir))
        .withColumn("dedup_id", dedup_id(F.col("coordinates")[0].ts))
        .join(first_sent, ["agency_id", "dedup_id"], "left")
        .select(
            *VEHICLE_KEY,
            path_no.alias("path_no"),
            "route_id",
            "run_id",
            "local_date",
            "is_open",
            "coordinates",
        )
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and late pings per six-hour batch and agency, using the default watermark delay."""
    pings = load(spark, data_dir, "pings")
    replay = Replay(spark, "late-pings")
    batch_start = clock.bucket_start(F.unix_seconds("fetched_ts"), LATENESS_BLOCK_S)
    # Unless multiple stateful operators are disabled, Spark applies each watermark one batch later.
    replay.spark.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", False)
    batched_pings = load(replay.spark, data_dir, "pings").withColumn(
        "load", batch_start
    )
    queries = replay.run_table(batched_pings, "pings", ingest.drop_late_pings)
    watermark_table = pa.table(
        {
            "batch_ts": list(queries),
            "watermark_ts": list(map(first_watermark_s, queries.values())),
        }
    )
    watermarks = spark.createDataFrame(
        watermark_table, "batch_ts bigint, watermark_ts bigint"
    )
    written_pings = (
        ingest.on_time_pings_table(spark, replay.output)
        .read()
        .withColumn("is_written", F.lit(True))
    )
    accepted_count = F.count_if("is_written")
    return (
        pings.withColumn("is_written", F.lit(False))
        .unionByName(written_pings)
        .groupBy(batch_start.alias("batch_ts"), "agency_id")
        .agg(
            accepted_count.alias("accepted_count"),
            (F.count_if(~F.col("is_written")) - accepted_count).alias("late_count"),
        )
        .join(watermarks, "batch_ts")
        .select("batch_ts", "agency_id", "watermark_ts", "accepted_count", "late_count")
    )


def stream_ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ping per report, deduplicated across batches and restarts."""
    job = partial(
        ingest.drop_repeated_pings,
        lateness_s=ingest.compute_lossless_lateness_s(load(spark, data_dir, "pings")),
    )
    deduplicated_pings = ingest.deduplicated_pings_table(
        spark, _replay_table(spark, data_dir, "pings", "fetched_ts", job)
    ).read()
    return deduplicated_pings.select(
        *PATH_KEY, "event_ts", "ping_id", "lng", "lat", "is_zero"
    )


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first queued message for each deduplication ID."""
    output_dir = _replay_table(
        spark, data_dir, "ping_messages", "sent_ts", ingest.drop_repeated_messages
    )
    deduplicated_messages = MessageTable(spark, output_dir).read()
    return deduplicated_messages.select(
        "dedup_id", F.col("message_id").cast("bigint"), "sent_ts", "group_id", "body"
    )


def stream_feed_to_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of raw vehicle responses into typed pings."""
    job = partial(ingest.parse_feed, agencies=load(spark, data_dir, "agencies"))
    parsed_df = ingest.parsed_feed_table(
        spark, _replay_table(spark, data_dir, "vehicle_snapshots", "fetched_ts", job)
    ).read()
    return parsed_df.filter(F.col("outcome") == "accepted").drop(
        "outcome", "problem", "raw"
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position, with its route name."""
    job = partial(boards.keep_latest_positions, routes=load(spark, data_dir, "routes"))
    return boards.read_positions(
        spark, _replay_table(spark, data_dir, "pings", "fetched_ts", job)
    )


def stream_route_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and vehicles per route over a sliding ten-minute window."""
    output_dir = _replay_table(
        spark, data_dir, "pings", "fetched_ts", boards.count_route_activity
    )
    return boards.read_route_activity(spark, output_dir)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a vehicle was missing from its feed for ten minutes, and when it reappeared."""
    return alerts.read_alerts(
        spark,
        _replay_table(spark, data_dir, "pings", "fetched_ts", alerts.watch_for_silence),
    )
