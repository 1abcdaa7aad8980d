"""Parse raw vehicle and route feed responses, in batch or streaming mode.

Invalid input is returned as a row with a `problem` and its `raw` text, so a job can quarantine it and continue.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import LOCAL_ZONE
from vehiclepaths.functions import arrays, clock, json_values
from vehiclepaths.operators.joins import join_summary, repartition_by_keys

# Mappings from a vehicle item's JSON fields to output column names.
TEXT_FIELDS = {"id": "vehicle_id", "route_id": "route_id", "run_id": "run_id"}
NUMBER_FIELDS = {
    "longitude": "lng",
    "latitude": "lat",
    "seconds_since_report": "seconds_since_report",
}


def _with_parsed_body(
    snapshots: DataFrame, fields: str, text_keys: Collection[str]
) -> DataFrame:
    body = (
        json_values.quote_fractions(F.col("body"), text_keys)
        if text_keys
        else F.col("body")
    )
    return snapshots.withColumn(
        "document", arrays.once(json_values.parse_object(body, fields))
    )


def _repartition_for_parsing(snapshots: DataFrame) -> DataFrame:
    """Repartition batch input with few partitions. Bodies compress so well that one split can take minutes to parse."""
    num_cores = snapshots.sparkSession.sparkContext.defaultParallelism
    if snapshots.isStreaming or snapshots.rdd.getNumPartitions() * 2 > num_cores:
        return snapshots
    return repartition_by_keys(snapshots, "snapshot_id")


def with_admitted_flag(snapshots: DataFrame, agencies: DataFrame | None) -> DataFrame:
    """Add `admitted`: whether the agency has an exact match in the `agencies` allowlist. None allows all."""
    if agencies is None:
        return snapshots.withColumn("admitted", F.lit(True))
    allowed_agencies = (
        agencies.select("agency_id").distinct().withColumn("admitted", F.lit(True))
    )
    return join_summary(snapshots, allowed_agencies, ["agency_id"], "left").fillna(
        {"admitted": False}
    )


def parse_vehicle_responses(
    snapshots: DataFrame,
    agencies: DataFrame | None = None,
    text_keys: Collection[str] = tuple(TEXT_FIELDS),
) -> DataFrame:
    """Add each response's `items`, as variants, and its rejection reason, `problem`.

    The reason is `unknown_agency` (only if `agencies` is given), `bad_body` if the body is not a
    JSON object, `no_items` if it has no items array, and null otherwise. Numbers under `text_keys`
    keep their original formatting, becoming strings where numeric parsing would lose it.
    """
    flagged_df = with_admitted_flag(_repartition_for_parsing(snapshots), agencies)
    items = F.col("document.items")
    rejection_reason = (
        F.when(~F.col("admitted"), "unknown_agency")
        .when(F.col("document").isNull(), "bad_body")
        .when(items.isNull(), "no_items")
    )
    parsed_df = _with_parsed_body(flagged_df, "items:array<variant>", text_keys)
    return parsed_df.select(
        *snapshots.columns, items, rejection_reason.alias("problem")
    )


def item_fields(item: Column) -> Column:
    """Extract the known fields of a vehicle item as a struct, or null if the item is not an object.

    IDs are read as strings regardless of their JSON type. The other fields must be JSON numbers.
    """
    raw_fields = [f"{name}:string" for name in TEXT_FIELDS] + [
        f"{name}:variant" for name in NUMBER_FIELDS
    ]

    def to_typed_struct(raw: Column) -> Column:
        text_cols = [raw[name].alias(column) for name, column in TEXT_FIELDS.items()]
        numeric_cols = [
            json_values.as_number(raw[name]).alias(column)
            for name, column in NUMBER_FIELDS.items()
        ]
        return F.when(raw.isNotNull(), F.struct(*text_cols, *numeric_cols))

    return arrays.bind(
        json_values.as_type(item, f"struct<{','.join(raw_fields)}>"), to_typed_struct
    )


def item_rejection_reason(fields: Column, needs_ping: bool = True) -> Column:
    """Return why an item has no event time or, with `needs_ping`, is not a complete ping. Null if it is valid."""
    rejection_reason = F.when(fields.isNull(), "not_an_object").when(
        fields.seconds_since_report.isNull(), "bad_age"
    )
    if not needs_ping:
        return rejection_reason
    return (
        rejection_reason.when(fields.vehicle_id.isNull(), "no_vehicle")
        .when(fields.route_id.isNull(), "no_route")
        .when(fields.lng.isNull() | fields.lat.isNull(), "bad_position")
    )


def _event_time_overflows(age_s: Column, needs_ping: bool) -> Column:
    """Check whether an item's event time overflows a timestamp (for pings) or a bigint (for landed JSON lines)."""
    fetched_s = F.unix_seconds("fetched_ts")
    poller_event_s, server_event_s = (
        clock.report_epoch_seconds(response_s, age_s)
        for response_s in (fetched_s, F.coalesce("header_s", fetched_s))
    )
    if not needs_ping:
        return server_event_s.isNull()
    return ~(
        clock.fits_timestamp(age_s)
        & clock.fits_timestamp(poller_event_s)
        & clock.fits_timestamp(server_event_s)
    )


def parse_vehicle_items(
    snapshots: DataFrame,
    agencies: DataFrame | None = None,
    needs_header: bool = False,
    needs_ping: bool = True,
) -> DataFrame:
    """Explode accepted responses into one row per item. Each rejected response yields one row with null `seq`.

    `seq` is the item's array index, `item` the whole item and `header_s` the server time in epoch
    seconds. With `needs_header`, a response without a parseable date header is rejected.
    """
    is_rejected = F.col("problem").isNotNull()
    responses = parse_vehicle_responses(snapshots, agencies).withColumn(
        "header_s", clock.parse_http_date(F.col("date_header"))
    )
    if needs_header:
        responses = responses.withColumn(
            "problem",
            F.coalesce("problem", F.when(F.col("header_s").isNull(), "bad_header")),
        )
    response_cols = ("snapshot_id", "agency_id", "fetched_ts", "header_s")
    overflow_reason = F.when(
        _event_time_overflows(F.col("fields.seconds_since_report"), needs_ping),
        "bad_age",
    )
    return (
        responses.withColumn("raw", F.when(is_rejected, F.col("body")))
        .select(
            *response_cols,
            "problem",
            "raw",
            F.posexplode(
                F.when(is_rejected, F.array(F.lit(None).cast("variant"))).otherwise(
                    F.col("items")
                )
            ).alias("seq", "item"),
        )
        .withColumn("fields", arrays.once(item_fields(F.col("item"))))
        .select(
            *response_cols,
            F.when(~is_rejected, F.col("seq")).alias("seq"),
            "item",
            "fields.*",
            F.coalesce(
                "problem",
                item_rejection_reason(F.col("fields"), needs_ping),
                overflow_reason,
            ).alias("problem"),
            "raw",
        )
        .withColumn("raw", F.when(is_rejected, F.coalesce("raw", F.to_json("item"))))
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the parsed rows that were not rejected, without the `problem` and `raw` columns."""
    return df.filter(F.col("problem").isNull()).drop("problem", "raw")


def raise_on_rejected_rows(df: DataFrame) -> None:
    """Raise ValueError on the first rejected row of a parsed feed, for jobs that fail fast instead of skipping it."""
    rejected_row = (
        df.filter(F.col("problem").isNotNull())
        .select("snapshot_id", "agency_id", "problem")
        .first()
    )
    if rejected_row:
        raise ValueError(
            f"Response {rejected_row.snapshot_id} of agency {rejected_row.agency_id!r}: {rejected_row.problem}"
        )


def with_event_time(items: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `event_ts`, at second precision, and its `local_date`. Rejected rows get the response timestamp.

    The report age is subtracted from the server time, or from the fetch time if the header cannot be parsed.
    """
    response_s = F.coalesce("header_s", F.unix_seconds("fetched_ts"))
    age_s = F.when(F.col("problem").isNull(), F.col("seconds_since_report")).otherwise(
        0
    )
    event_s = clock.report_epoch_seconds(response_s, age_s)
    return items.withColumns(
        {
            "event_ts": F.timestamp_seconds(event_s),
            "local_date": clock.local_date(event_s, zone),
        }
    )


def parse_route_responses(snapshots: DataFrame) -> DataFrame:
    """Parse each route feed response into `routes`, an array of (`id`, `display_name`), or a `problem`.

    An object without `items` is an empty catalog. A null or non-array `items` is rejected as `bad_items`.
    """
    items = F.col("document.items")
    parsed_routes = json_values.as_type(
        items, "array<struct<id:string,display_name:string>>"
    )
    rejection_reason = F.when(F.col("document").isNull(), "bad_body").when(
        F.col("routes").isNull(), "bad_items"
    )
    return (
        _with_parsed_body(snapshots, "items:variant", ("id", "display_name"))
        .withColumn(
            "routes",
            arrays.once(F.when(items.isNull(), F.array()).otherwise(parsed_routes)),
        )
        .select(
            "snapshot_id",
            "agency_id",
            "fetched_ts",
            "routes",
            rejection_reason.alias("problem"),
            F.when(rejection_reason.isNotNull(), F.col("body")).alias("raw"),
        )
    )
