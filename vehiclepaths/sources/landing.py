"""Landing area for feed items, stored as JSON Lines partitioned by agency and response date.

Each line holds the raw feed item, including unknown fields, plus `event_ts` in epoch seconds and
`_origin`, which identifies the line and defines arrival order. Ids that would not round-trip as
numbers, such as `12.50`, are stored as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.defaults import FILES_PER_BATCH
from vehiclepaths.functions import clock, json_values
from vehiclepaths.schemas import AGENCY_DATE_KEY
from vehiclepaths.sources.feeds import NUMBER_FIELDS, TEXT_FIELDS
from vehiclepaths.sources.folders import PartitionedTable, restore_empty_agency_id
from vehiclepaths.sources.tables import stream_files

ORIGIN = "_origin"
ORIGIN_FIELDS = ("fetched_micros", "source_id", "seq")

_PARTITION_SCHEMA = "agency_id string, local_date date"
_LINE_SCHEMA = (
    "id string, route_id string, run_id string, longitude variant, latitude variant, event_ts bigint, "
    f"{ORIGIN} struct<fetched_micros:bigint,source_id:bigint,seq:int>"
)


def _origin(source_id_col: str, seq: Column) -> Column:
    values = (F.unix_micros("fetched_ts"), F.col(source_id_col), seq)
    return F.struct(*[value.alias(name) for name, value in zip(ORIGIN_FIELDS, values)])


def lines_from_items(items: DataFrame) -> DataFrame:
    """Serialize accepted feed items as landing lines, deriving event time and partition from the date header."""
    origin = _origin("snapshot_id", F.col("seq"))
    metadata_fields = F.create_map(
        F.lit("event_ts"),
        clock.report_epoch_seconds(
            F.col("header_s"), F.col("seconds_since_report")
        ).cast("variant"),
        F.lit(ORIGIN),
        F.to_variant_object(origin),
    )
    item_fields = F.map_filter(
        json_values.as_type(F.col("item"), "map<string,variant>"),
        lambda name, _: ~name.isin("event_ts", ORIGIN),
    )
    return items.select(
        "agency_id",
        clock.utc_date(F.col("header_s")).alias("local_date"),
        origin.alias(ORIGIN),
        F.to_json(F.map_concat(item_fields, metadata_fields)).alias("line"),
    )


def ping_line() -> Column:
    """Serialize a row of the ping table as a landing line."""
    fields = [
        F.col(column).alias(name)
        for name, column in {**TEXT_FIELDS, **NUMBER_FIELDS}.items()
    ]
    return F.to_json(
        F.struct(
            *fields,
            F.unix_seconds("event_ts").alias("event_ts"),
            _origin("ping_id", F.lit(0)).alias(ORIGIN),
        )
    )


def _lines_to_pings(lines: DataFrame) -> DataFrame:
    return lines.select(
        "agency_id",
        F.col("id").alias("vehicle_id"),
        "route_id",
        "run_id",
        json_values.as_number(F.col("longitude")).alias("lng"),
        json_values.as_number(F.col("latitude")).alias("lat"),
        F.timestamp_seconds(
            F.when(clock.fits_timestamp(F.col("event_ts")), F.col("event_ts"))
        ).alias("event_ts"),
        "local_date",
        ORIGIN,
    )


class LandingArea:
    """A landing directory whose lines are written as text and read as JSON."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = PartitionedTable(
            spark, path, f"line string, {_PARTITION_SCHEMA}", file_format="text"
        )
        self._json = PartitionedTable(
            spark, path, f"{_LINE_SCHEMA}, {_PARTITION_SCHEMA}", file_format="json"
        )

    def land(self, items: DataFrame) -> None:
        """Append the accepted feed items that are not already in the landing area."""
        fetch_hour = clock.epoch_hour(F.timestamp_micros(f"{ORIGIN}.fetched_micros"))
        self._text.append(
            self._json.claim(
                lines_from_items(items), [ORIGIN], f"{ORIGIN}.source_id", fetch_hour
            )
        )

    def lines(self) -> DataFrame:
        """Read the raw lines with their snapshot id, item index, vehicle and event time."""
        return (
            self._text.read()
            .withColumn("fields", F.from_json("line", _LINE_SCHEMA))
            .select(
                F.col(f"fields.{ORIGIN}.source_id").alias("snapshot_id"),
                f"fields.{ORIGIN}.seq",
                *AGENCY_DATE_KEY,
                F.col("fields.id").alias("vehicle_id"),
                "fields.event_ts",
                "line",
            )
        )

    def pings(self) -> DataFrame:
        """Read the lines as pings, ignoring fields outside the fixed schema."""
        return _lines_to_pings(self._json.read())

    def ping_stream(self, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
        """Stream the lines as pings. If `files_per_batch` is None, each batch reads all available files."""
        lines = stream_files(
            self._json.spark,
            self._json.path,
            self._json.schema,
            files_per_batch,
            "json",
        )
        return _lines_to_pings(restore_empty_agency_id(lines))
