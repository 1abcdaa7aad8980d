"""Apply queued pings to each vehicle's open path.

A *tick* is a micro-batch of one agency's messages. Its processing time, `now`, is the end of the
minute in which its last message was sent. Time is always derived from the data, so replaying a
backlog produces the same paths as live processing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MINUTE_S, PATH_TIMEOUT_S
from vehiclepaths.functions import arrays, clock, points
from vehiclepaths.operators.groups import last_per
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.operators.paths import concat_fragments, segment_by_assignment
from vehiclepaths.operators.pings import drop_zero_positions
from vehiclepaths.schemas import (
    MESSAGE_ARRIVAL_ORDER,
    PATH_COLUMNS,
    PATH_KEY,
    VEHICLE_KEY,
)

_PATH_FIELDS = [name for name in PATH_COLUMNS if name not in VEHICLE_KEY]


def _with_processing_time(pings: DataFrame) -> DataFrame:
    return pings.withColumn(
        "now", clock.bucket_start(F.unix_seconds("sent_ts"), MINUTE_S) + MINUTE_S
    )


def get_latest_ticks(pings: DataFrame) -> DataFrame:
    """Return the latest tick time, `last_now`, for each agency that has decoded messages."""
    return (
        _with_processing_time(pings)
        .groupBy("agency_id")
        .agg(F.max("now").alias("last_now"))
    )


def _one_point_paths(pings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Convert each group's last ping to a single-point path. Skip groups whose last ping is at (0, 0)."""
    projected = _with_processing_time(pings).select(
        "now", *MESSAGE_ARRIVAL_ORDER, *PATH_KEY, "local_date", "lng", "lat", "ts"
    )
    return drop_zero_positions(
        last_per(projected, group_keys, MESSAGE_ARRIVAL_ORDER), "both"
    ).select(
        "now",
        *PATH_KEY,
        "local_date",
        F.col("ts").alias("latest_ts"),
        F.array(points.row_point()).alias("coordinates"),
    )


def with_liveness(
    open_paths: DataFrame, ticks: DataFrame, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Add `last_now` and `is_alive` as of each agency's tick. Both are null if the agency has no tick."""
    last_ts = arrays.last(F.col("coordinates")).ts
    return join_summary(open_paths, ticks, ["agency_id"], "left").withColumn(
        "is_alive", points.is_active(last_ts, F.col("last_now"), timeout_s)
    )


def merge_tick(
    open_paths: DataFrame, pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Apply each agency's decoded messages as a single tick and return every path with its `outcome`.

    A stored path is `extended` or `replaced` if its vehicle has a new ping, `idle` or `expired`
    if it has none, and `untouched` if its agency has no tick. A ping that does not extend a
    stored path creates a new one with the outcome `started`.
    """
    stored = with_liveness(open_paths, get_latest_ticks(pings), timeout_s).select(
        *VEHICLE_KEY, "is_alive", F.struct(*_PATH_FIELDS).alias("old")
    )
    incoming = _one_point_paths(pings, VEHICLE_KEY).select(
        *VEHICLE_KEY, F.struct(*_PATH_FIELDS).alias("new")
    )

    old = F.col("old")
    new = F.col("new")
    is_alive = F.col("is_alive")
    should_extend = (
        is_alive & (old.route_id == new.route_id) & old.run_id.eqNullSafe(new.run_id)
    )
    old_outcome = (
        F.when(is_alive.isNull(), "untouched")
        .when(should_extend, "extended")
        .when(new.isNotNull(), "replaced")
        .when(is_alive, "idle")
        .otherwise("expired")
    )
    extended = old.withField(
        "latest_ts", F.greatest(old.latest_ts, new.latest_ts)
    ).withField("coordinates", F.concat(old.coordinates, new.coordinates))
    outcomes = F.array(
        F.struct(
            old_outcome.alias("outcome"),
            F.when(should_extend, extended).otherwise(old).alias("path"),
        ),
        F.struct(
            F.lit("started").alias("outcome"),
            F.when(should_extend, None).otherwise(new).alias("path"),
        ),
    )
    return (
        stored.join(incoming, list(VEHICLE_KEY), "full")
        .select(*VEHICLE_KEY, F.inline(outcomes))
        .filter(F.col("path").isNotNull())
        .select(
            *VEHICLE_KEY,
            "outcome",
            (~F.col("outcome").isin("replaced", "expired")).alias("is_open"),
            "path.*",
        )
    )


def run_ticks(
    open_paths: DataFrame, pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Apply decoded messages in one-minute ticks and return all existing and new paths.

    No loop over ticks is needed. A path that has expired at one tick is also expired at every
    later tick, so the result depends only on each ping's own tick and the agency's last tick.
    """
    # Stored paths have a null `now`, so they sort before the new pings.
    fragments = (
        _one_point_paths(pings, ("now", *VEHICLE_KEY))
        .unionByName(open_paths.select(*PATH_COLUMNS), allowMissingColumns=True)
        .withColumn("ts", arrays.last(F.col("coordinates")).ts)
    )
    paths = (
        segment_by_assignment(fragments, ["now"], F.col("now"), timeout_s)
        .groupBy(*PATH_KEY, "path_no", "is_last")
        .agg(
            F.max("now").alias("extended_at"),
            F.min_by("local_date", F.struct("now")).alias("local_date"),
            F.max("latest_ts").alias("latest_ts"),
            concat_fragments("now").alias("coordinates"),
        )
    )
    is_expired = ~F.col("is_alive") & ~F.col("extended_at").eqNullSafe(
        F.col("last_now")
    )
    return with_liveness(paths, get_latest_ticks(pings), timeout_s).select(
        *PATH_COLUMNS,
        "path_no",
        (F.col("is_last") & ~is_expired.eqNullSafe(True)).alias("is_open"),
    )
