"""Alerts for vehicles that have stopped appearing in their feed."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vehiclepaths.defaults import LATENESS_S, PATH_TIMEOUT_S
from vehiclepaths.functions import clock
from vehiclepaths.schemas import VEHICLE_KEY
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.streaming.keyed_state import apply_with_state, check_or_set_timeout

_STATE_SCHEMA = "seen_s bigint, route_id string, is_raised boolean"
_EVENT_SCHEMA = "seen_s bigint, route_id string, returned_s bigint"


def _update_silence_state(
    silence_s: int, pings: np.ndarray | None, state: GroupState
) -> list[tuple]:
    """Update a vehicle's state, emitting an event when its inactivity reaches `silence_s` and when it returns."""
    last_seen_s, route_id, alert_raised = (
        state.get if state.exists else (None, None, False)
    )
    events = []
    if pings is not None:
        for ping_s, ping_route_id in zip(pings["seen_s"].tolist(), pings["route_id"]):
            if last_seen_s is not None and ping_s - last_seen_s >= (
                1 if alert_raised else silence_s
            ):
                events.append((last_seen_s, route_id, ping_s))
            if last_seen_s is None or ping_s > last_seen_s:
                last_seen_s = ping_s
                route_id = ping_route_id
                alert_raised = False
    if not alert_raised and check_or_set_timeout(state, last_seen_s + silence_s):
        events.append((last_seen_s, route_id, None))
        alert_raised = True
    state.update((last_seen_s, route_id, alert_raised))
    return events


def _event_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    schema = (
        "agency_id string, vehicle_id string, last_seen_ts timestamp, returned_ts timestamp, route_id string, "
        "seen_date date"
    )
    return PartitionedTable(spark, output_dir, schema, ["seen_date"])


def watch_for_silence(
    pings: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness_s: int = LATENESS_S,
    silence_s: int = PATH_TIMEOUT_S,
) -> DataStreamWriter:
    """Write an event when a vehicle is absent from its feed for `silence_s`, and another when it returns."""
    vehicle_pings = pings.filter(F.col("vehicle_id").isNotNull()).select(
        *VEHICLE_KEY,
        F.unix_seconds("fetched_ts").alias("seen_s"),
        (-F.col("ping_id")).alias("last_first"),
        "route_id",
    )
    events = apply_with_state(
        vehicle_pings,
        VEHICLE_KEY,
        ("seen_s", "last_first"),
        partial(_update_silence_state, silence_s),
        state_schema=_STATE_SCHEMA,
        output_schema=_EVENT_SCHEMA,
        lateness_s=lateness_s,
        one_per_instant=True,
        timeout=GroupStateTimeout.EventTimeTimeout,
    )
    timestamped_events = events.withColumns(
        {
            "last_seen_ts": F.timestamp_seconds("seen_s"),
            "returned_ts": F.timestamp_seconds("returned_s"),
            "seen_date": clock.utc_date(F.col("seen_s")),
        }
    )
    return _event_table(pings.sparkSession, output_dir).stream_writer(
        timestamped_events, checkpoint_dir
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per alert. `returned_ts` is null while the vehicle is still missing."""
    return (
        _event_table(spark, output_dir)
        .read()
        .groupBy(*VEHICLE_KEY, "last_seen_ts", "route_id")
        .agg(F.max("returned_ts").alias("returned_ts"))
        .select(*VEHICLE_KEY, "last_seen_ts", "returned_ts", "route_id")
    )
