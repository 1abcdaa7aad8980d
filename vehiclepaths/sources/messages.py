"""Encode, decode and store pings as queue messages with a `[lng, lat, ts]` body and five string attributes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.defaults import LOCAL_ZONE, MICROS_PER_S, NO_RUN, REFRESH_INTERVAL_S
from vehiclepaths.functions import arrays, clock, geojson, json_values
from vehiclepaths.schemas import MESSAGE_ATTRIBUTES, MESSAGE_CONTENT_SCHEMA
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.sources.tables import stream_files

# Wide enough for any snapshot id followed by any item index.
MESSAGE_ID_TYPE = "decimal(30,0)"
_POSITIONS_PER_RESPONSE = 10**10

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_NUMBER_PATTERN = f"{_WHITESPACE_PATTERN}{json_values.NUMBER}{_WHITESPACE_PATTERN}"
_NUMBER_TRIPLE_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[({_NUMBER_PATTERN},{_NUMBER_PATTERN},{_NUMBER_PATTERN})\]{_WHITESPACE_PATTERN}\z"


def dedup_id(seconds: Column, interval_s: int = REFRESH_INTERVAL_S) -> Column:
    """Build the deduplication id shared by all of a vehicle's reports within one refresh interval."""
    return F.concat_ws(
        ":", "agency_id", "vehicle_id", clock.bucket(seconds, interval_s)
    )


def encode(
    items: DataFrame, zone: str = LOCAL_ZONE, interval_s: int = REFRESH_INTERVAL_S
) -> DataFrame:
    """Encode each accepted feed item as a message.

    `message_id` is derived from the snapshot id and item index, so it is stable across retries and
    increases in feed order. Reports from the same vehicle and refresh interval share a `dedup_id`.
    """
    seconds = F.unix_seconds("event_ts")
    exact_seconds = (
        F.unix_micros("event_ts").cast("decimal(20,0)") / MICROS_PER_S
    ).cast("decimal(20,6)")
    message_id = F.col("snapshot_id").cast(
        "decimal(19,0)"
    ) * _POSITIONS_PER_RESPONSE + F.col("seq")
    attributes = F.struct(
        "agency_id",
        "route_id",
        "vehicle_id",
        geojson.run_label().alias("run_id"),
        clock.local_date(seconds, zone).cast("string").alias("local_iso_date"),
    )
    event_ts = clock.report_timestamp(
        F.col("fetched_ts"), F.col("seconds_since_report")
    )
    return items.withColumn("event_ts", event_ts).select(
        "snapshot_id",
        "seq",
        "event_ts",
        message_id.cast(MESSAGE_ID_TYPE).alias("message_id"),
        F.col("fetched_ts").alias("sent_ts"),
        F.col("agency_id").alias("group_id"),
        dedup_id(seconds, interval_s).alias("dedup_id"),
        attributes.alias("message_attributes"),
        F.concat(
            F.lit("["), F.concat_ws(",", "lng", "lat", exact_seconds), F.lit("]")
        ).alias("body"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Replace the body and attributes with typed ping columns, or with `problem` and `raw` if invalid.

    `problem` is the first failed check among `bad_body`, `missing_attribute` and `bad_date`.
    `event_ts` preserves fractional seconds, while `ts` truncates them.
    """
    numbers = F.split(
        F.nullif(F.regexp_extract("body", _NUMBER_TRIPLE_PATTERN, 1), F.lit("")), ","
    )
    attributes = F.col("message_attributes")
    lng, lat, seconds = (F.col("_numbers")[i] for i in range(3))
    local_date = clock.parse_iso_date(attributes.local_iso_date)
    rejection_reason = (
        F.when(~clock.fits_timestamp(seconds), "bad_body")
        .when(
            F.concat(*[attributes[name] for name in MESSAGE_ATTRIBUTES]).isNull(),
            "missing_attribute",
        )
        .when(local_date.isNull(), "bad_date")
    )
    ping = F.struct(
        attributes.agency_id.alias("agency_id"),
        attributes.vehicle_id.alias("vehicle_id"),
        attributes.route_id.alias("route_id"),
        F.nullif(attributes.run_id, F.lit(NO_RUN)).alias("run_id"),
        local_date.alias("local_date"),
        lng.alias("lng"),
        lat.alias("lat"),
        F.timestamp_micros(clock.to_micros(seconds)).alias("event_ts"),
        seconds.cast("bigint").alias("ts"),
    )
    envelope_cols = [
        name for name in messages.columns if name not in ("body", "message_attributes")
    ]
    is_valid = F.col("problem").isNull()
    return (
        messages.withColumn("_numbers", arrays.once(numbers.cast("array<double>")))
        .withColumn("problem", rejection_reason)
        .withColumn("_ping", arrays.once(F.when(is_valid, ping)))
        .select(
            *envelope_cols,
            "problem",
            F.when(~is_valid, F.to_json(F.struct("message_attributes", "body"))).alias(
                "raw"
            ),
            "_ping.*",
        )
    )


def stream_messages(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a `MessageTable` directory or a queue export with plain bigint ids."""
    return stream_files(
        spark,
        input_dir,
        f"message_id {MESSAGE_ID_TYPE}, {MESSAGE_CONTENT_SCHEMA}",
        files_per_batch,
    )


def read_messages(
    spark: SparkSession, path: str, since: date | None = None
) -> DataFrame:
    """Read a `MessageTable` or queue export from the UTC date `since` onward, pruning earlier partitions."""
    messages = spark.read.parquet(path)
    sent_date = F.col("sent_date") if "sent_date" in messages.columns else _sent_date()
    return messages.filter(sent_date >= since) if since else messages


def _sent_date() -> Column:
    return clock.utc_date(F.unix_seconds("sent_ts"))


class MessageTable:
    """A table of messages partitioned by the UTC date they were sent."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"message_id {MESSAGE_ID_TYPE}, {MESSAGE_CONTENT_SCHEMA}, sent_date date"
        )
        self._table = PartitionedTable(
            spark, path, schema, ("sent_date",), cluster_by=("group_id", "sent_ts")
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_around(self, messages: DataFrame, days_back: int) -> DataFrame:
        """Read only the partitions for the send dates of `messages` and the `days_back` days before each."""
        sent_dates = messages.agg(F.collect_set(_sent_date())).first()[0]
        return self._table.read(
            {
                day - timedelta(offset)
                for day in sent_dates
                for offset in range(days_back + 1)
            }
        )

    def append(self, messages: DataFrame) -> None:
        self._table.append(self._filed(messages))

    def send(self, messages: DataFrame) -> None:
        """Append the messages whose `message_id` has not been sent before."""
        response_key = F.struct("group_id", "sent_ts")
        unsent = self._table.claim(
            self._filed(messages),
            ["message_id"],
            response_key,
            clock.epoch_hour("sent_ts"),
        )
        self._table.append(unsent)

    @staticmethod
    def _filed(messages: DataFrame) -> DataFrame:
        return messages.withColumns(
            {
                "message_id": F.col("message_id").cast(MESSAGE_ID_TYPE),
                "sent_date": _sent_date(),
            }
        )
