"""Ingest raw vehicle feed responses as landed JSON lines or queue messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import LOCAL_ZONE
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import feeds, folders, messages
from vehiclepaths.sources.landing import LandingArea
from vehiclepaths.sources.quarantine import Quarantine
from vehiclepaths.workspace import cached, materialize


def land_feed(
    snapshots: DataFrame,
    agencies: DataFrame,
    output_dir: str,
    needs_ping: bool = False,
    strict: bool = False,
) -> LandingArea:
    """Land items from allowlisted agencies in `<output_dir>/pings` and write the rest to `quarantine`.

    Any item with an event time is accepted, so downstream jobs can apply their own filters. With
    `needs_ping`, items missing a vehicle, route or position are also rejected. With `strict`, any
    rejection raises before anything is written.
    """
    spark = snapshots.sparkSession
    landing = LandingArea(spark, f"{output_dir}/pings")
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    with cached(
        feeds.parse_vehicle_items(
            snapshots, agencies, needs_header=True, needs_ping=needs_ping
        )
    ) as items:
        if strict:
            feeds.raise_on_rejected_rows(items)
        run_in_parallel(
            spark,
            lambda: quarantine.add_vehicle_items(items),
            lambda: landing.land(feeds.filter_accepted(items)),
        )
    return landing


def enqueue_feed(
    snapshots: DataFrame,
    agencies: DataFrame,
    output_dir: str,
    agency_id: str | None = None,
    zone: str = LOCAL_ZONE,
    strict: bool = False,
) -> DataFrame:
    """Send one message per valid item to `<output_dir>/messages`, optionally filtered to one agency.

    Unknown agencies, malformed bodies and incomplete items go to `<output_dir>/quarantine`, or
    raise if `strict`. Returns all messages for these responses, including any sent by earlier runs.
    """
    spark = snapshots.sparkSession
    if agency_id is not None:
        snapshots = snapshots.filter(F.col("agency_id") == agency_id)
    queue = messages.MessageTable(spark, f"{output_dir}/messages")
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    items = materialize(
        feeds.parse_vehicle_items(snapshots, agencies).drop("item", "header_s")
    )
    if strict:
        feeds.raise_on_rejected_rows(items)
    encoded = messages.encode(feeds.filter_accepted(items), zone)
    run_in_parallel(
        spark, lambda: quarantine.add_vehicle_items(items), lambda: queue.send(encoded)
    )
    return encoded


def enqueue_and_receive(
    snapshots: DataFrame, agencies: DataFrame, output_dir: str
) -> DataFrame:
    """Run `enqueue_feed`, then read back all queued messages within this batch's `sent_ts` range."""
    sent = enqueue_feed(snapshots, agencies, output_dir)
    sent_micros = F.unix_micros("sent_ts")
    min_micros, max_micros = sent.agg(F.min(sent_micros), F.max(sent_micros)).first()
    queued = messages.MessageTable(
        snapshots.sparkSession, f"{output_dir}/messages"
    ).read_around(sent, days_back=0)
    return queued.filter(
        F.col("sent_ts").between(
            *[F.timestamp_micros(F.lit(bound)) for bound in (min_micros, max_micros)]
        )
    )


def partition_pings_by_service_date(
    pings: DataFrame, output_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write all pings with their local time, partitioned by agency and local `service_date`."""
    return folders.overwrite_table(
        ping_rules.with_local_time(pings, zone),
        output_dir,
        ("agency_id", "service_date"),
    )
