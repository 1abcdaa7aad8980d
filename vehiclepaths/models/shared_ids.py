"""Split pings from vehicles that share an id into a separate path per vehicle.

An id is *shared* if it repeatedly appears at two distant locations in the same poll. Each of its pings
is then linked to the reachable track that best matches on distance and reporting interval. Pings are
deduplicated first and linked independently per route, run and hour, so each UDF call holds only about
an hour of pings from that run's vehicles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import (
    HOUR_S,
    LOCAL_ZONE,
    MAX_SPEED_MPS,
    PATH_TIMEOUT_S,
    REFRESH_INTERVAL_S,
)
from vehiclepaths.functions import clock, geo
from vehiclepaths.operators import graphs
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.groups import first_per
from vehiclepaths.operators.joins import join_summary, repartition_by_keys
from vehiclepaths.operators.paths import collect_points
from vehiclepaths.schemas import PATH_KEY, PING_ARRIVAL_ORDER, VEHICLE_KEY
from vehiclepaths.workspace import materialize

# Minimum count and fraction of polls showing two locations, set above what a single vehicle's GPS errors produce.
MIN_SPLIT_POLLS = 3
MIN_SPLIT_SHARE = 0.05
_MIN_SEPARATION_M = 200

# Each vehicle reports at a regular interval. Each second of deviation adds this many meters to a link's cost.
_OFF_INTERVAL_PENALTY_M = 50
# Safety margin for planar projection error.
_SPEED_MARGIN = 0.95


def find_shared_ids(pings: DataFrame) -> DataFrame:
    """Return the (`agency_id`, `vehicle_id`) pairs used by more than one vehicle."""
    position = geo.row_position()
    is_split = geo.distance_m(F.min(position), F.max(position)) > _MIN_SEPARATION_M
    polls = (
        ping_rules.filter_locatable(pings)
        .groupBy("fetched_ts", *VEHICLE_KEY)
        .agg(is_split.alias("is_split"))
    )
    is_shared = F.count_if("is_split") >= F.greatest(
        F.lit(MIN_SPLIT_POLLS), MIN_SPLIT_SHARE * F.count("*")
    )
    return (
        polls.groupBy(*VEHICLE_KEY)
        .agg(is_shared.alias("is_shared"))
        .where("is_shared")
        .select(*VEHICLE_KEY)
    )


def _find_predecessors(
    ts: np.ndarray, positions: np.ndarray, timeout_s: int
) -> np.ndarray:
    """Return each ping's predecessor index (its own if none), given sorted timestamps and positions as x + iy.

    Pings one reporting interval apart are matched greedily by cost, then unmatched pings two intervals apart,
    and so on. This stops a vehicle that just signed on from taking over a track whose next ping is on time.
    """
    indices = np.arange(len(ts))
    predecessors = indices.copy()
    has_successor = np.zeros(len(ts), bool)
    for expected_gap_s in range(
        REFRESH_INTERVAL_S, timeout_s + REFRESH_INTERVAL_S, REFRESH_INTERVAL_S
    ):
        track_ends, track_starts = (
            indices[~has_successor],
            indices[predecessors == indices],
        )
        low, high = (
            np.searchsorted(
                ts[track_starts],
                ts[track_ends] + expected_gap_s + sign * REFRESH_INTERVAL_S / 2,
            )
            for sign in (-1, 1)
        )
        src = np.repeat(track_ends, high - low)
        dst = track_starts[
            np.arange(len(src)) + np.repeat(high - np.cumsum(high - low), high - low)
        ]
        seconds = ts[dst] - ts[src]
        meters = np.abs(positions[dst] - positions[src])
        feasible = np.flatnonzero(
            (seconds <= timeout_s) & (meters < _SPEED_MARGIN * MAX_SPEED_MPS * seconds)
        )
        cost = meters + _OFF_INTERVAL_PENALTY_M * np.abs(seconds - expected_gap_s)
        for link in feasible[np.argsort(cost[feasible], kind="stable")]:
            if not has_successor[src[link]] and predecessors[dst[link]] == dst[link]:
                predecessors[dst[link]], has_successor[src[link]] = src[link], True
    return predecessors


def split_shared_id_paths(
    pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build paths per physical vehicle, route and run for the ids from `find_shared_ids`, keyed by `first_ping_id`.

    Every distinct valid ping belongs to exactly one path, and every step is drivable.
    """

    def link_pings(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "ping_id"], ignore_index=True)
        positions = geo.METERS_PER_DEGREE * (
            pdf.lng * np.cos(np.radians(pdf.lat.median())) + 1j * pdf.lat
        )
        predecessors = _find_predecessors(
            pdf.ts.to_numpy(), positions.to_numpy(), timeout_s
        )
        links = pdf[["agency_id", "ts"]].assign(
            a=pdf.ping_id.to_numpy()[predecessors], b=pdf.ping_id
        )
        return links[(pdf.ts // HOUR_S == pdf.hour) & (links.a != links.b)]

    shared_id_pings = join_summary(
        ping_rules.with_epoch_seconds(ping_rules.filter_locatable(pings)),
        find_shared_ids(pings),
        VEHICLE_KEY,
    )
    selected = shared_id_pings.select(
        "ts", "lng", "lat", *PATH_KEY, *PING_ARRIVAL_ORDER
    )
    deduped_pings = materialize(
        first_per(selected, ("ts", "lng", "lat", *VEHICLE_KEY), PING_ARRIVAL_ORDER)
    )

    # Hourly buckets overlap their neighbors. If two buckets give a ping a successor, keep the earlier link.
    hours = F.sequence(
        *[
            clock.bucket(F.col("ts") + offset_s, HOUR_S)
            for offset_s in (-timeout_s, timeout_s)
        ]
    )
    links = (
        repartition_by_keys(
            deduped_pings.withColumn("hour", F.explode(hours)), "hour", *PATH_KEY
        )
        .groupBy("hour", *PATH_KEY)
        .applyInPandas(link_pings, "agency_id string, ts bigint, a bigint, b bigint")
    )
    components = graphs.connected_components(first_per(links, ["a"], ("ts", "b")))
    return (
        deduped_pings.join(
            components.select(F.col("node").alias("ping_id"), "component"),
            "ping_id",
            "left",
        )
        .groupBy(F.coalesce("component", "ping_id").alias("component"), *PATH_KEY)
        .agg(
            F.min_by("ping_id", "ts").alias("first_ping_id"),
            clock.local_date(F.min("ts"), zone).alias("local_date"),
            F.max("ts").alias("latest_ts"),
            collect_points(["ts"]).alias("coordinates"),
        )
        .drop("component")
    )
