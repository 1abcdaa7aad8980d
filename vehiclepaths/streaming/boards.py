"""Tables for live service dashboards: latest vehicle positions and active vehicle counts per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vehiclepaths.defaults import HOUR_S, PATH_TIMEOUT_S
from vehiclepaths.functions import clock
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.groups import first_per
from vehiclepaths.schemas import PING_ARRIVAL_ORDER, ROUTE_KEY, VEHICLE_KEY
from vehiclepaths.sources.agency_tables import AgencyTable
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.streaming.standing_jobs import for_each_batch
from vehiclepaths.workspace import cached

WINDOW_DURATION_S = 600
SLIDE_DURATION_S = 300


def _positions_table(spark: SparkSession, output_dir: str) -> AgencyTable:
    schema = (
        "agency_id string, vehicle_id string, ping_id bigint, event_ts timestamp, fetched_ts timestamp, "
        "route_id string, run_id string, lng double, lat double, route_name string"
    )
    return AgencyTable(spark, output_dir, schema)


def keep_latest_positions(
    pings: DataFrame, routes: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert each vehicle's latest valid position and route name after every batch.

    Keeps the latest ping across stored and incoming rows, so arrival order and replays do not affect the result.
    """

    def upsert(batch: DataFrame) -> None:
        table = _positions_table(batch.sparkSession, output_dir)
        stored = table.read().drop("route_name")
        candidates = stored.unionByName(batch.select(stored.columns)).withColumn(
            "age", -F.unix_micros("event_ts")
        )
        latest = first_per(candidates, VEHICLE_KEY, ("age", *PING_ARRIVAL_ORDER))
        with cached(batch.select("agency_id").distinct()) as agencies:
            table.replace(latest.join(routes, list(ROUTE_KEY), "left"), agencies)

    return for_each_batch(ping_rules.filter_locatable(pings), checkpoint_dir, upsert)


def read_positions(
    spark: SparkSession, output_dir: str, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Read the stored positions. `is_live` flags vehicles that reported within `timeout_s` of the latest report."""
    positions = _positions_table(spark, output_dir).read().drop("fetched_ts")
    max_event_s = positions.select(F.max(F.unix_seconds("event_ts"))).scalar()
    return positions.withColumn(
        "is_live", F.unix_seconds("event_ts") + timeout_s > max_event_s
    )


def _activity_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    schema = "agency_id string, route_id string, window_ts bigint, ping_count bigint, vehicle_count bigint, day date"
    return PartitionedTable(spark, output_dir, schema, ["day"], cluster_by=ROUTE_KEY)


def _ping_counts_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of ping counts per batch, vehicle and window. A replayed batch appends duplicate rows."""
    schema = "agency_id string, route_id string, window_ts bigint, vehicle_id string, batch bigint, pings bigint"
    return PartitionedTable(
        spark,
        f"{output_dir}/_sightings",
        f"{schema}, hour bigint",
        ["hour"],
        cluster_by=ROUTE_KEY,
    )


def count_route_activity(
    pings: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Append exact ping and distinct vehicle counts for each route and sliding window affected by a batch.

    Each batch appends per-vehicle counts to a table partitioned by hour, then recomputes its windows from
    that table. This needs no streaming state or watermark, so arbitrarily late pings still update their windows.
    """
    window_key = [*ROUTE_KEY, "window_ts"]
    latest_start = clock.bucket_start(F.unix_seconds("event_ts"), SLIDE_DURATION_S)
    window_starts = F.explode(
        F.array(
            *[
                latest_start - offset
                for offset in range(0, WINDOW_DURATION_S, SLIDE_DURATION_S)
            ]
        )
    )

    def recompute_windows(batch: DataFrame, batch_id: int) -> None:
        counts_table = _ping_counts_table(batch.sparkSession, output_dir)
        ping_counts = (
            batch.withColumn("window_ts", window_starts)
            .groupBy(*window_key, "vehicle_id")
            .agg(F.count("*").alias("pings"))
        )
        metadata_cols = {
            "batch": F.lit(batch_id).cast("bigint"),
            "hour": clock.bucket(F.col("window_ts"), HOUR_S),
        }
        with cached(ping_counts.withColumns(metadata_cols)) as batch_counts:
            counts_table.append(batch_counts)
            window_counts = (
                counts_table.read_beside(batch_counts)
                .distinct()
                .groupBy(window_key)
                .agg(
                    F.sum("pings").alias("ping_count"),
                    F.count_distinct("vehicle_id").alias("vehicle_count"),
                )
                .join(
                    batch_counts.select(window_key).distinct(), window_key, "left_semi"
                )
                .withColumn("day", clock.utc_date(F.col("window_ts")))
            )
            _activity_table(batch.sparkSession, output_dir).append(window_counts)

    writer = pings.filter(ping_rules.is_assigned()).writeStream.foreachBatch(
        recompute_windows
    )
    return writer.option("checkpointLocation", checkpoint_dir)


def read_route_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each window's current counts. Counts never decrease, so the maximum is the latest, even after a replay."""
    max_counts = [F.max(name).alias(name) for name in ("ping_count", "vehicle_count")]
    return (
        _activity_table(spark, output_dir)
        .read()
        .groupBy(*ROUTE_KEY, "window_ts")
        .agg(*max_counts)
    )
