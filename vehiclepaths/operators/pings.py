"""Cleaning rules for pings (vehicle position reports)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import HOUR_S, LOCAL_ZONE, REFRESH_INTERVAL_S
from vehiclepaths.functions import clock, geo
from vehiclepaths.operators.groups import first_per
from vehiclepaths.schemas import PATH_KEY, PING_ARRIVAL_ORDER, VEHICLE_KEY


def is_assigned() -> Column:
    """Return whether the ping has both a vehicle ID and a route ID."""
    return F.col("vehicle_id").isNotNull() & F.col("route_id").isNotNull()


def is_complete() -> Column:
    """Return whether the ping has a vehicle ID, a route ID and a position. `run_id` may be null."""
    return is_assigned() & F.col("lng").isNotNull() & F.col("lat").isNotNull()


def with_epoch_seconds(pings: DataFrame) -> DataFrame:
    """Add `ts`, the event time in epoch seconds, matching the format stored in paths."""
    return pings.withColumn("ts", F.unix_seconds("event_ts"))


def drop_zero_positions(
    pings: DataFrame, how: Literal["either", "both"] = "either"
) -> DataFrame:
    """Drop pings with an invalid position: either or both coordinates are 0, depending on `how`."""
    is_invalid = {"either": geo.has_zero, "both": geo.is_origin}[how]
    return pings.filter(~is_invalid(geo.row_position()))


def deduplicate_pings(
    pings: DataFrame, arrival_order: Sequence[str] = PING_ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate complete pings, keeping the earliest arrival and counting occurrences in `copies`.

    Feeds repeat a vehicle's last report until it sends a new one. The deduplication key is
    vehicle, route, run and event time; it does not include the position.
    """
    valid_pings = pings.filter(is_complete() & F.col("event_ts").isNotNull())
    return first_per(
        valid_pings, ("event_ts", *PATH_KEY), arrival_order, count_as="copies"
    )


def clean_pings(
    pings: DataFrame, arrival_order: Sequence[str] = PING_ARRIVAL_ORDER
) -> DataFrame:
    """Return complete, deduplicated pings with nonzero coordinates, ready for building paths.

    Deduplication runs first, so a report is dropped entirely if its first copy has a zero coordinate.
    """
    return drop_zero_positions(deduplicate_pings(pings, arrival_order))


def downsample(pings: DataFrame, interval_s: int = REFRESH_INTERVAL_S) -> DataFrame:
    """Keep the first complete ping to arrive per vehicle and refresh interval, unless it is at (0, 0)."""
    bucketed = pings.filter(is_complete()).withColumn(
        "bucket_no", clock.bucket(F.unix_seconds("event_ts"), interval_s)
    )
    return drop_zero_positions(
        first_per(bucketed, ("bucket_no", *VEHICLE_KEY), PING_ARRIVAL_ORDER), "both"
    )


def filter_locatable(pings: DataFrame) -> DataFrame:
    """Keep pings that have a vehicle ID, a route ID and a plausible position."""
    return pings.filter(is_assigned() & geo.is_plausible(geo.row_position()))


def get_distinct_reports(pings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first locatable ping to arrive per vehicle and `ts`, including `columns`."""
    projected = with_epoch_seconds(filter_locatable(pings)).select(
        "ts", *VEHICLE_KEY, *PING_ARRIVAL_ORDER, *columns
    )
    return first_per(projected, ("ts", *VEHICLE_KEY), PING_ARRIVAL_ORDER)


def with_local_time(pings: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the event's `utc_offset_hours`, `local_time` and `service_date` in `time_zone`."""
    epoch_seconds = F.unix_seconds("event_ts")
    local_seconds = F.col("_wall")
    return (
        pings.withColumn("_wall", clock.wall_clock_seconds(epoch_seconds, time_zone))
        .withColumns(
            {
                "utc_offset_hours": ((local_seconds - epoch_seconds) / HOUR_S).cast(
                    "int"
                ),
                "local_time": clock.format_wall_clock(local_seconds),
                "service_date": clock.utc_date(local_seconds),
            }
        )
        .drop("_wall")
    )
