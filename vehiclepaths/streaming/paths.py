"""Build paths from streaming pings under the gap rule.

A path can be closed in two ways. `build_paths` waits for the key's next ping and keeps the latest
path open for a live map. `flush_idle_paths` waits for the watermark instead, which also lets a
very late ping merge two segments.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vehiclepaths.defaults import FILES_PER_BATCH, LATENESS_S, PATH_TIMEOUT_S
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.paths import collect_points
from vehiclepaths.schemas import PATH_KEY, PING_ARRIVAL_ORDER
from vehiclepaths.sources.landing import ORIGIN, ORIGIN_FIELDS, LandingArea
from vehiclepaths.sources.path_store import outcome_table, path_table
from vehiclepaths.streaming.keyed_state import (
    POINT_ARRAYS_SCHEMA,
    apply_with_state,
    to_point_arrays,
    unpack_key,
    zip_point_arrays,
)
from vehiclepaths.streaming.watermarks import (
    WATERMARK_OFFSET_S,
    WATERMARK_COLUMN,
    with_watermark,
)

MAX_REPORT_AGE_S = 1800

_PATH_STATE_SCHEMA = f"first_day bigint, {POINT_ARRAYS_SCHEMA}"


def _update_path_state(
    timeout_s: int, lateness_s: int, pings: np.ndarray, state: GroupState
) -> list[tuple]:
    """Merge a key's new pings into its open path, and return any late pings and finished paths.

    Pings are deduplicated here because `dropDuplicates` would keep an arbitrary row, not the first.
    """
    day, lng, lat, ts, recent_ts = state.get if state.exists else (0, [], [], [], [])
    late_rows = []
    if recent_ts:
        pings = pings[~np.isin(pings["ts"], recent_ts)]
        is_late = pings["ts"] <= max(recent_ts) - lateness_s
        late_rows = [
            ("late", int(ping["day"][0]), *to_point_arrays(ping))
            for ping in pings[is_late, None]
        ]
        pings = pings[~is_late]
    seen_ts = np.append(np.array(recent_ts, np.int64), pings["ts"])
    recent_ts = seen_ts[seen_ts > seen_ts.max() - max(lateness_s, 1)].tolist()
    pings = pings[(pings["lng"] != 0) & (pings["lat"] != 0)]
    if not len(pings):
        state.update((day, lng, lat, ts, recent_ts))
        return late_rows

    merged = np.zeros(len(ts) + len(pings), pings.dtype)
    merged[len(ts) :] = pings
    for name, stored in (("day", day), ("lng", lng), ("lat", lat), ("ts", ts)):
        merged[name][: len(ts)] = stored
    merged = merged[np.argsort(merged["ts"])]

    # Clamp timestamps so that pings from before the open path's end are merged into it regardless of age.
    clamped_ts = np.maximum(merged["ts"], ts[-1]) if ts else merged["ts"]
    segments = np.split(merged, np.flatnonzero(np.diff(clamped_ts) > timeout_s) + 1)
    *finished_paths, open_path = (
        (int(segment["day"][0]), *to_point_arrays(segment)) for segment in segments
    )
    state.update((*open_path, recent_ts))
    return late_rows + [("finished", *path) for path in finished_paths]


def _select_path_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        *extra_columns,
        *PATH_KEY,
        F.date_from_unix_date(F.col("first_day").cast("int")).alias("local_date"),
        F.array_max("ts").alias("latest_ts"),
        zip_point_arrays().alias("coordinates"),
    )


def stream_path_outcomes(
    pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Build paths from a stream of landed pings, emitting each as `finished` once a later ping closes it.

    A ping is `late` if an earlier batch had a ping for the same key that is at least `lateness_s` newer.
    It can no longer be deduplicated, so it is emitted with that `outcome` as a single-point path.
    Lateness is independent of other vehicles' progress. The state holds one open path for every key
    ever seen, whereas `stream_idle_paths` evicts the state of idle keys.
    """
    valid_df = ping_rules.with_epoch_seconds(
        pings.filter(ping_rules.is_complete() & F.col("event_ts").isNotNull())
    ).select(
        *PATH_KEY,
        "ts",
        # Records landed by other tools have no origin metadata and are treated as arriving simultaneously.
        *[
            F.coalesce(f"{ORIGIN}.{name}", F.lit(0)).cast("bigint").alias(name)
            for name in ORIGIN_FIELDS
        ],
        F.unix_date("local_date").cast("bigint").alias("day"),
        "lng",
        "lat",
    )
    outcomes_df = apply_with_state(
        valid_df,
        PATH_KEY,
        ("ts", *ORIGIN_FIELDS),
        partial(_update_path_state, timeout_s, lateness_s),
        state_schema=f"{_PATH_STATE_SCHEMA}, remembered array<bigint>",
        output_schema=f"outcome string, {_PATH_STATE_SCHEMA}",
        lateness_s=lateness_s,
        one_per_instant=True,
        timeout=GroupStateTimeout.NoTimeout,
    )
    return _select_path_columns(outcomes_df, "outcome")


def build_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    lateness_s: int = LATENESS_S,
    timeout_s: int = PATH_TIMEOUT_S,
) -> DataStreamWriter:
    """Stream from a landing area and append finished paths as JSON lines, partitioned by agency and date.

    Read the paths with `read_paths`, and the late pings written in the same commit with
    `read_late_pings`. Each batch's progress report counts both in the `outcomes` observed metrics.
    """
    outcomes_df = stream_path_outcomes(
        LandingArea(spark, input_dir).ping_stream(files_per_batch),
        timeout_s,
        lateness_s,
    )
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("finished", "late")
    ]
    return outcome_table(spark, output_dir).stream_writer(
        outcomes_df.observe("outcomes", *counts), checkpoint_dir
    )


def read_late_pings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the pings that arrived too late for a `build_paths` stream. A backfill adds them to their paths."""
    late_df = outcome_table(spark, output_dir).read().filter(F.col("outcome") == "late")
    return late_df.select(*PATH_KEY, "local_date", F.inline("coordinates")).drop("alt")


def read_open_paths(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the open paths from a `build_paths` stream's state store, as of its latest batch."""
    state_df = spark.read.format("statestore").load(checkpoint_dir)
    return _select_path_columns(
        unpack_key(
            state_df.select("key.key", "value.groupState.*").filter(F.size("ts") > 0),
            PATH_KEY,
        )
    )


def stream_idle_paths(
    pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S, max_age_s: int = MAX_REPORT_AGE_S
) -> DataFrame:
    """Sessionize pings arriving in fetch order, emitting each path once no ping can extend it.

    Pings whose event time is `max_age_s` or more from their fetch time are filtered out. The rest lag
    the latest event by less than the watermark delay of `2 * max_age_s`, so none are dropped as late.
    """
    age_s = F.unix_seconds("fetched_ts") - F.unix_seconds("event_ts")
    valid_df = pings.filter(ping_rules.is_complete() & (F.abs(age_s) < max_age_s))
    watermarked_df = with_watermark(
        valid_df, F.unix_seconds("event_ts"), 2 * max_age_s
    ).select(
        *PATH_KEY,
        F.col(WATERMARK_COLUMN).alias("event_ts"),
        *PING_ARRIVAL_ORDER,
        "lng",
        "lat",
        "local_date",
    )
    return (
        ping_rules.clean_pings(watermarked_df)
        .withColumn("ts", F.unix_seconds("event_ts") - WATERMARK_OFFSET_S)
        .groupBy(*PATH_KEY, F.session_window("event_ts", f"{timeout_s} seconds"))
        .agg(
            F.min_by("local_date", "ts").alias("local_date"),
            F.max("ts").alias("latest_ts"),
            collect_points(["ts"]).alias("coordinates"),
        )
        .drop("session_window")
    )


def flush_idle_paths(
    pings: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    timeout_s: int = PATH_TIMEOUT_S,
) -> DataStreamWriter:
    """Append each path from `stream_idle_paths` once, partitioned by agency and date, and evict its state."""
    return path_table(pings.sparkSession, output_dir).stream_writer(
        stream_idle_paths(pings, timeout_s), checkpoint_dir
    )
