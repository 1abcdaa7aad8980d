"""Monitor vehicle feeds for invalid responses, outages and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MICROS_PER_S, PATH_TIMEOUT_S
from vehiclepaths.functions import arrays, clock, geo, json_values
from vehiclepaths.operators.groups import sum_where
from vehiclepaths.operators.ordered import with_neighbors
from vehiclepaths.sources import feeds
from vehiclepaths.workspace import materialize

# Feeds are polled once a minute, so a gap this long means at least two missed polls.
OUTAGE_S = 150


def validate_responses(snapshots: DataFrame, agencies: DataFrame) -> DataFrame:
    """Return each response's status and its counts of valid, zero-coordinate, null-run and duplicate items.

    Items are counted with array functions on the response row to avoid shuffling them.
    """
    items = F.when(F.col("problem").isNull(), F.col("items")).otherwise(F.array())
    valid_items = F.filter(
        F.transform(items, feeds.item_fields),
        lambda fields: feeds.item_rejection_reason(fields).isNull(),
    )
    valid_col = F.col("valid")
    counts = {
        "item_count": F.size(items),
        "valid_items": F.size(valid_col),
        "zero_items": F.size(F.filter(valid_col, geo.has_zero)),
        "runless_items": F.size(valid_col) - F.size(F.array_compact(valid_col.run_id)),
        "repeated_items": F.size(valid_col)
        - F.size(F.array_distinct(valid_col.vehicle_id)),
    }
    return (
        feeds.parse_vehicle_responses(snapshots, agencies)
        .withColumn("valid", arrays.once(valid_items))
        .select(
            "snapshot_id",
            F.coalesce("problem", F.lit("ok")).alias("status"),
            clock.parse_http_date(F.col("date_header")).isNotNull().alias("header_ok"),
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
        )
    )


def detect_outages(
    snapshots: DataFrame, outage_s: int = OUTAGE_S, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Find gaps longer than `outage_s` between an agency's successful responses and count the failures in each."""
    is_success = F.col("problem").isNull()
    polls = materialize(
        feeds.parse_vehicle_responses(snapshots, text_keys=())
        .groupBy("agency_id", "fetched_ts")
        .agg(F.bool_or(is_success).alias("is_good"), F.count("*").alias("responses"))
    )
    success_ts = F.when(F.col("is_good"), F.col("fetched_ts"))
    gaps = (
        with_neighbors(
            polls,
            ["agency_id"],
            ["fetched_ts"],
            F.unix_seconds("fetched_ts"),
            success_ts,
        )
        .groupBy("agency_id", F.col("previous").alias("last_good_ts"))
        .agg(
            F.max(success_ts).alias("next_good_ts"),
            sum_where(~F.col("is_good"), "responses").alias("failed_responses"),
        )
    )

    def gap_exceeds(seconds: int) -> Column:
        return (
            F.unix_micros("next_good_ts") - F.unix_micros("last_good_ts")
            > seconds * MICROS_PER_S
        )

    return gaps.filter(gap_exceeds(outage_s)).withColumn(
        "splits_paths", gap_exceeds(timeout_s)
    )


def profile_fields(snapshots: DataFrame) -> DataFrame:
    """Profile each agency's top-level item fields: JSON type, frequency, and first and last seen times."""
    # Also count each item once under a null field name to get the agency total in the same pass.
    total_sentinel = F.array(F.lit(None))
    fields = F.transform(
        F.map_entries(json_values.as_type(F.col("item"), "map<string,variant>")),
        lambda entry: F.struct(
            entry.key.alias("field_name"),
            json_values.type_name(entry.value).alias("json_type"),
        ),
    )
    field_counts = materialize(
        feeds.parse_vehicle_responses(snapshots, text_keys=())
        .select("agency_id", "fetched_ts", F.explode("items").alias("item"))
        .select("agency_id", "fetched_ts", F.inline(F.concat(fields, total_sentinel)))
        .groupBy("agency_id", "field_name", "json_type")
        .agg(
            F.count("*").alias("item_count"),
            F.min("fetched_ts").alias("first_seen"),
            F.max("fetched_ts").alias("last_seen"),
        )
    )
    totals = field_counts.filter(F.col("field_name").isNull()).select(
        "agency_id", F.col("item_count").alias("items")
    )
    return (
        field_counts.filter(F.col("field_name").isNotNull())
        .join(totals, "agency_id")
        .select(
            "agency_id",
            "field_name",
            "json_type",
            "item_count",
            (F.col("item_count") / F.col("items")).alias("item_share"),
            "first_seen",
            "last_seen",
            F.col("field_name")
            .isin(*feeds.TEXT_FIELDS, *feeds.NUMBER_FIELDS)
            .alias("is_known"),
        )
    )
