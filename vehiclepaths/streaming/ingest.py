"""Streaming ingestion: parse feed responses, drop late pings, and deduplicate pings and messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vehiclepaths.defaults import FILES_PER_BATCH, LATENESS_S, LOCAL_ZONE
from vehiclepaths.functions import geo
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.groups import first_per
from vehiclepaths.operators.joins import repartition_by_keys
from vehiclepaths.schemas import (
    AGENCY_DATE_KEY,
    MESSAGE_ARRIVAL_ORDER,
    PATH_KEY,
    PING_SCHEMA,
)
from vehiclepaths.sources import feeds
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.sources.landing import LandingArea
from vehiclepaths.sources.messages import MessageTable
from vehiclepaths.streaming.keyed_state import coalesce_batches
from vehiclepaths.streaming.standing_jobs import for_each_batch
from vehiclepaths.streaming.watermarks import WATERMARK_COLUMN, with_watermark
from vehiclepaths.workspace import cached

CONVERTED_PING_SCHEMA = (
    "agency_id string, vehicle_id string, route_id string, run_id string, lng double, lat double, "
    "event_ts timestamp, local_date date"
)


def parsed_feed_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of `parse_feed`. Its `outcome` is `accepted` or `quarantined`."""
    schema = f"snapshot_id bigint, seq int, {CONVERTED_PING_SCHEMA}, outcome string, problem string, raw string"
    return PartitionedTable(spark, output_dir, schema, ("outcome", *AGENCY_DATE_KEY))


def parse_feed(
    snapshots: DataFrame,
    agencies: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    zone: str = LOCAL_ZONE,
) -> DataStreamWriter:
    """Parse a stream of vehicle responses into typed pings, partitioned by agency and actual local date.

    Accepted and rejected records go to separate partitions of one sink, so each response is parsed
    once and both are committed together.
    """
    # Repartition because a batch consists of a few dense files, which would leave most cores idle.
    repartitioned = repartition_by_keys(snapshots, "snapshot_id")
    items = feeds.with_event_time(
        feeds.parse_vehicle_items(repartitioned, agencies), zone
    )
    outcome = F.when(F.col("problem").isNull(), "accepted").otherwise("quarantined")
    table = parsed_feed_table(snapshots.sparkSession, output_dir)
    return table.stream_writer(items.withColumn("outcome", outcome), checkpoint_dir)


def converted_pings_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of `convert_landed_pings`."""
    return PartitionedTable(spark, output_dir, CONVERTED_PING_SCHEMA)


def convert_landed_pings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Stream pings from a landing area to Parquet, which is much cheaper to scan."""
    pings = LandingArea(spark, input_dir).ping_stream(files_per_batch)
    return converted_pings_table(spark, output_dir).stream_writer(pings, checkpoint_dir)


def deduplicated_pings_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of `drop_repeated_pings`. Pings with a zero coordinate are partitioned separately."""
    return PartitionedTable(
        spark, output_dir, f"{PING_SCHEMA}, is_zero boolean", ("is_zero", "local_date")
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side so that heavily duplicated reports do not skew the streaming deduplication shuffle."""
    for batch in coalesce_batches(batches):
        indexed = pa.table(batch).append_column("row", [np.arange(len(batch))])
        first_rows = indexed.group_by(
            [*PATH_KEY, "event_ts"], use_threads=False
        ).aggregate([("row", "min")])
        yield batch.take(first_rows["row_min"].to_numpy())


def drop_repeated_pings(
    pings: DataFrame, output_dir: str, checkpoint_dir: str, lateness_s: int
) -> DataStreamWriter:
    """Drop incomplete pings and deduplicate the rest.

    State is retained only for `lateness_s`, and pings that far behind the latest event time are dropped.
    There is no default; use `compute_lossless_lateness_s` to derive a value from historical pings.
    """
    locally_deduplicated = pings.filter(ping_rules.is_complete()).mapInArrow(
        _deduplicate_within_batches, pings.schema
    )
    deduplicated = (
        with_watermark(locally_deduplicated, F.unix_seconds("event_ts"), lateness_s)
        .dropDuplicates([*PATH_KEY, "event_ts", WATERMARK_COLUMN])
        .withColumn("is_zero", geo.has_zero(geo.row_position()))
    )
    return deduplicated_pings_table(pings.sparkSession, output_dir).stream_writer(
        deduplicated, checkpoint_dir
    )


def compute_lossless_lateness_s(pings: DataFrame) -> int:
    """Return a watermark delay that drops none of `pings` in fetch order, based on the range of their fetch lag."""
    lag_s = F.unix_seconds("fetched_ts") - F.unix_seconds("event_ts")
    return (pings.agg(F.max(lag_s) - F.min(lag_s)).first()[0] or 0) + 1


def on_time_pings_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the output table of `drop_late_pings`."""
    return PartitionedTable(spark, output_dir, PING_SCHEMA, ["local_date"])


def drop_late_pings(
    pings: DataFrame, output_dir: str, checkpoint_dir: str, lateness_s: int = LATENESS_S
) -> DataStreamWriter:
    """Keep only pings newer than the watermark, which is shared across all agencies.

    Only stateful operators enforce a watermark, so this deduplicates on the unique id, which drops only late rows.
    """
    on_time = with_watermark(
        pings, F.unix_seconds("event_ts"), lateness_s
    ).dropDuplicates(["ping_id", WATERMARK_COLUMN])
    return on_time_pings_table(pings.sparkSession, output_dir).stream_writer(
        on_time, checkpoint_dir
    )


def drop_repeated_messages(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    memory_days: int | None = None,
) -> DataStreamWriter:
    """Append the first message for each `dedup_id` to a message table.

    Deduplicates against the output table, so replays are idempotent and no message is lost to a watermark.
    Ids are looked up in the whole table unless `memory_days` limits the scan to that many days before
    the send date. Redeliveries keep their original send time, so they are detected however late they arrive.
    """

    def append_new_messages(batch: DataFrame) -> None:
        table = MessageTable(batch.sparkSession, output_dir)
        with cached(
            first_per(batch, ["dedup_id"], MESSAGE_ARRIVAL_ORDER)
        ) as deduplicated:
            existing = (
                table.read()
                if memory_days is None
                else table.read_around(deduplicated, memory_days)
            )
            table.append(deduplicated.join(existing, "dedup_id", "left_anti"))

    return for_each_batch(messages, checkpoint_dir, append_new_messages)
