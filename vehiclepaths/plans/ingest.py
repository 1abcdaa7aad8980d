"""Queries for ingesting raw feeds and messages and for cleaning pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.functions import clock
from vehiclepaths.jobs import ingest, routes
from vehiclepaths.operators import catalog, pings
from vehiclepaths.schemas import MESSAGE_ATTRIBUTES, PATH_KEY, ROUTE_KEY, VEHICLE_KEY
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import feeds, messages
from vehiclepaths.sources.quarantine import Quarantine
from vehiclepaths.sources.tables import load
from vehiclepaths.workspace import materialize, new_folder

_ITEM_KEY = ("snapshot_id", "seq")


def _load_feed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "vehicle_snapshots"), load(spark, data_dir, "agencies")


def _load_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.filter_accepted(
        feeds.parse_vehicle_items(*_load_feed_tables(spark, data_dir))
    )


def vehicle_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from parseable vehicle responses, with their fields and any validation error."""
    items = feeds.parse_vehicle_items(load(spark, data_dir, "vehicle_snapshots"))
    return items.filter(F.col("seq").isNotNull()).select(
        *_ITEM_KEY, *PATH_KEY, "lng", "lat", "seconds_since_report", "problem"
    )


def agency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each vehicle response comes from an allowed agency."""
    return feeds.with_admitted_flag(*_load_feed_tables(spark, data_dir)).select(
        "snapshot_id", "agency_id", "admitted"
    )


def ping_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid items from allowed agencies, using the ping table's column names."""
    return _load_valid_items(spark, data_dir).select(
        *_ITEM_KEY, *PATH_KEY, "lng", "lat"
    )


def ping_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each valid item's event time from the poller clock (exact) and the server clock (whole seconds)."""
    age_s = F.col("seconds_since_report")
    return _load_valid_items(spark, data_dir).select(
        *_ITEM_KEY,
        clock.report_timestamp(F.col("fetched_ts"), age_s).alias("poller_event_ts"),
        F.timestamp_seconds(clock.report_epoch_seconds(F.col("header_s"), age_s)).alias(
            "server_event_ts"
        ),
    )


def land_vehicle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vehicle feeds to the landing zone and return the written lines."""
    return ingest.land_feed(
        *_load_feed_tables(spark, data_dir), new_folder(spark, "landing")
    ).lines()


def ping_landing_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the vehicle feeds, read them back with the fixed schema and summarize each partition."""
    landed = ingest.land_feed(
        *_load_feed_tables(spark, data_dir), new_folder(spark, "landing")
    ).pings()
    return landed.groupBy("agency_id", "local_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(pings.is_complete()).alias("complete_pings"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def ping_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid item in the queue's message format without sending it."""
    encoded = messages.encode(_load_valid_items(spark, data_dir))
    return encoded.select(
        F.col("message_id").cast("string").alias("message_key"),
        "sent_ts",
        "group_id",
        "dedup_id",
        "message_attributes",
        "body",
    )


def enqueue_ping_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the vehicle feeds in a message table and return the messages."""
    enqueued = ingest.enqueue_feed(
        *_load_feed_tables(spark, data_dir), new_folder(spark, "queue")
    )
    return enqueued.select(
        *_ITEM_KEY,
        F.col("message_id").cast("string").alias("message_key"),
        "group_id",
        "dedup_id",
        *[f"message_attributes.{name}" for name in MESSAGE_ATTRIBUTES],
        "event_ts",
        "body",
    )


def ping_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct queued message into a typed ping, or report why decoding failed."""
    queued = load(spark, data_dir, "ping_messages")
    decoded = materialize(
        messages.decode(
            queued.groupBy(queued.columns).agg(F.count("*").alias("deliveries"))
        )
    )
    Quarantine(spark, new_folder(spark, "quarantine")).add_messages(decoded)
    return decoded.select(
        "message_id",
        "deliveries",
        "problem",
        *PATH_KEY,
        "local_date",
        "lng",
        "lat",
        "event_ts",
    )


def ping_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition all pings by local service date and flag those that changed partition."""
    repartitioned = ingest.partition_pings_by_service_date(
        load(spark, data_dir, "pings"), new_folder(spark, "local-pings")
    )
    return repartitioned.select(
        "ping_id",
        "agency_id",
        "utc_offset_hours",
        "local_time",
        "service_date",
        (F.col("service_date") != F.col("local_date")).alias("refiled"),
    )


def zero_coordinate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings whose coordinates are both non-null and nonzero."""
    return pings.drop_zero_positions(load(spark, data_dir, "pings"))


def ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated pings with the number of times each report was received."""
    columns = ("ping_id", *PATH_KEY, "event_ts", "lng", "lat")
    return pings.clean_pings(
        load(spark, data_dir, "pings").select(*columns, "fetched_ts")
    ).select(*columns, "copies")


def ping_bucket_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to one ping per vehicle and refresh interval, matching the queue's deduplication."""
    columns = ("ping_id", "route_id", "run_id", "event_ts", "lng", "lat")
    downsampled = pings.downsample(
        load(spark, data_dir, "pings").select(*VEHICLE_KEY, *columns, "fetched_ts")
    )
    return downsampled.select(*VEHICLE_KEY, "bucket_no", *columns)


def _load_route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.filter_accepted(
        feeds.parse_route_responses(load(spark, data_dir, "route_snapshots"))
    )


def route_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all route items from parseable route responses."""
    return catalog.extract_route_items(_load_route_responses(spark, data_dir)).select(
        *_ITEM_KEY, *ROUTE_KEY, "route_name"
    )


def route_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes from each agency's latest parseable response."""
    latest_responses = catalog.get_latest_responses(
        _load_route_responses(spark, data_dir)
    )
    return catalog.extract_routes(latest_responses).select(*ROUTE_KEY, "route_name")


def route_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored copy of the route catalog and return the full catalog."""
    store_dir = new_folder(spark, "catalog")
    routes.import_catalog(load(spark, data_dir, "routes"), store_dir)
    return routes.refresh_catalog(load(spark, data_dir, "route_snapshots"), store_dir)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected responses, items and messages by agency, day and reason to monitor feed quality."""
    items = feeds.parse_vehicle_items(*_load_feed_tables(spark, data_dir))
    responses = feeds.parse_route_responses(load(spark, data_dir, "route_snapshots"))
    decoded = messages.decode(load(spark, data_dir, "ping_messages"))
    quarantine = Quarantine(spark, new_folder(spark, "quarantine"))
    run_in_parallel(
        spark,
        lambda: quarantine.add_vehicle_items(items),
        lambda: quarantine.add_route_responses(responses),
        lambda: quarantine.add_messages(decoded),
    )
    return quarantine.report()
