"""Track one open path per vehicle continuously, under the assignment rule.

A placeholder ID shared by a whole fleet is a hot key whose assignment changes with almost every ping.
To limit skew, each batch is first split into time blocks, and paths contained within a block are finished
independently. Only each block's first and last paths are sent to the task that holds the vehicle's state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vehiclepaths.defaults import LATENESS_S, LOCAL_ZONE, PATH_TIMEOUT_S
from vehiclepaths.functions import clock
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.schemas import PATH_SCHEMA, VEHICLE_KEY
from vehiclepaths.session import get_fixed_partition_count
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.streaming.keyed_state import (
    POINT_ARRAYS_SCHEMA,
    POINT_FIELDS,
    apply_with_state,
    check_or_set_timeout,
    to_point_arrays,
    zip_point_arrays,
)

_PATH_STATE_SCHEMA = f"first_ping_id bigint, assignment string, {POINT_ARRAYS_SCHEMA}"
_SORT_COLUMNS = ("ts", "fetched_micros", "ping_id")

BLOCK_S = 60
# Segments with fewer pings do not justify the overhead of a separate state function call.
MIN_SPLIT_OFF = 200
PINGS_PER_BATCH = 100_000
GROUPS_PER_TASK = 32


def _split_off_whole_paths(
    timeout_s: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a segment ID (`stretch`) to the pings between the first and last path breaks in a vehicle's block.

    Streaming DataFrames do not support sorting, so each group of complete blocks is sorted here.
    """
    if not (input_batches := list(batches)):
        return
    pings = pa.Table.from_batches(input_batches).sort_by(
        [(name, "ascending") for name in (*VEHICLE_KEY, *_SORT_COLUMNS)]
    )

    def detect_changes(*columns: str) -> np.ndarray:
        return np.any(
            [
                pc.not_equal(pings[name][1:], pings[name][:-1]).to_numpy()
                for name in columns
            ],
            axis=0,
        )

    ts = pings["ts"].to_numpy()
    is_new_block = detect_changes(*VEHICLE_KEY) | (np.diff(ts // BLOCK_S) != 0)
    break_indices = np.flatnonzero(
        (detect_changes("assignment") | (np.diff(ts) >= timeout_s)) & ~is_new_block
    )
    _, first_indices, break_counts = np.unique(
        np.cumsum(is_new_block)[break_indices], return_index=True, return_counts=True
    )
    spans = (
        np.column_stack(
            [
                break_indices[first_indices],
                break_indices[first_indices + break_counts - 1],
            ]
        )
        + 1
    )
    segment_ids = np.full(len(ts), None)
    follows_segment = np.zeros(len(ts), bool)
    for start, end in spans[spans[:, 1] - spans[:, 0] >= MIN_SPLIT_OFF]:
        segment_ids[start:end], follows_segment[end] = str(ts[start]), True
    segment_id_array = pa.array(segment_ids, pa.string())
    segment_columns = {
        "stretch": segment_id_array,
        "is_whole": segment_id_array.is_valid(),
        "follows_stretch": follows_segment,
    }
    yield from pa.table(
        {**dict(zip(pings.column_names, pings.columns)), **segment_columns}
    ).to_batches(PINGS_PER_BATCH)


def _with_segments(rows: DataFrame, timeout_s: int) -> DataFrame:
    """Apply `_split_off_whole_paths` to small groups, leaving a task's other pings in Spark, which can spill to disk."""

    def label_segments(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _split_off_whole_paths(timeout_s, iter(group.to_batches()))
        )

    block_hash = F.xxhash64(*VEHICLE_KEY, clock.bucket(F.col("ts"), BLOCK_S))
    groups = rows.groupBy(
        F.pmod(block_hash, F.lit(get_fixed_partition_count(rows.sparkSession)))
        * GROUPS_PER_TASK
        + F.pmod(F.xxhash64(*VEHICLE_KEY), F.lit(GROUPS_PER_TASK))
    )
    segment_schema = "stretch string, is_whole boolean, follows_stretch boolean"
    return groups.applyInArrow(
        label_segments, f"{rows.schema.toNullable().toDDL()}, {segment_schema}"
    )


def _split_into_paths(pings: np.ndarray, timeout_s: int) -> list[tuple]:
    assignment = pings["assignment"]
    is_break = (
        (assignment[1:] != assignment[:-1])
        | (np.diff(pings["ts"]) >= timeout_s)
        | pings["follows_stretch"][1:]
    )
    paths = np.split(pings, np.flatnonzero(is_break) + 1)
    return [
        (int(path["ping_id"][0]), path["assignment"][0], *to_point_arrays(path))
        for path in paths
    ]


def _merge_if_continuous(
    open_path: tuple, new_path: tuple, timeout_s: int
) -> list[tuple]:
    """Merge the batch's first path into the open path if it is a continuation; otherwise return both."""
    first_ping_id, assignment, lng, lat, ts = open_path
    _, new_assignment, new_lng, new_lat, new_ts = new_path
    if assignment != new_assignment or abs(new_ts[0] - ts[-1]) >= timeout_s:
        return [open_path, new_path]
    return [(first_ping_id, assignment, lng + new_lng, lat + new_lat, ts + new_ts)]


def _track_vehicle(
    timeout_s: int, pings: np.ndarray | None, state: GroupState
) -> list[tuple]:
    paths = [] if pings is None else _split_into_paths(pings, timeout_s)
    if pings is not None and pings["is_whole"][0]:
        return paths
    if state.exists:
        paths[:1] = (
            _merge_if_continuous(state.get, paths[0], timeout_s)
            if paths
            else [state.get]
        )
    *_, last_path_ts = paths[-1]
    if check_or_set_timeout(state, last_path_ts[-1] + timeout_s):
        state.remove()
    else:
        state.update(paths.pop())
    return paths


def stream_finished_paths(
    pings: DataFrame,
    timeout_s: int = PATH_TIMEOUT_S,
    lateness_s: int = LATENESS_S,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return a stream of paths closed by a route or run change, or by an inactivity timeout.

    The watermark drives timeouts, so an idle vehicle's path is emitted and its state evicted without another ping.
    An out-of-order ping is not dropped: it extends the open path or starts a new one.
    """
    valid_df = ping_rules.drop_zero_positions(
        pings.filter(ping_rules.is_complete()), "both"
    )
    input_df = ping_rules.with_epoch_seconds(valid_df).select(
        *VEHICLE_KEY,
        F.unix_micros("fetched_ts").alias("fetched_micros"),
        "ping_id",
        F.to_json(F.struct("route_id", "run_id")).alias("assignment"),
        *POINT_FIELDS,
    )
    finished_df = apply_with_state(
        _with_segments(input_df, timeout_s),
        (*VEHICLE_KEY, "stretch"),
        _SORT_COLUMNS,
        partial(_track_vehicle, timeout_s),
        state_schema=_PATH_STATE_SCHEMA,
        output_schema=_PATH_STATE_SCHEMA,
        lateness_s=lateness_s,
        one_per_instant=False,
        timeout=GroupStateTimeout.EventTimeTimeout,
    )
    return finished_df.withColumn(
        "assignment", F.from_json("assignment", "route_id string, run_id string")
    ).select(
        "first_ping_id",
        *VEHICLE_KEY,
        "assignment.*",
        clock.local_date(F.col("ts")[0], zone).alias("local_date"),
        F.array_max("ts").alias("latest_ts"),
        zip_point_arrays().alias("coordinates"),
    )


def tracked_paths_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table that `track_vehicles` appends to."""
    return PartitionedTable(spark, output_dir, f"first_ping_id bigint, {PATH_SCHEMA}")


def track_vehicles(
    pings: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness_s: int = LATENESS_S,
    timeout_s: int = PATH_TIMEOUT_S,
) -> DataStreamWriter:
    """Append the output of `stream_finished_paths` to a table partitioned by agency and date."""
    paths_df = stream_finished_paths(pings, timeout_s, lateness_s)
    return tracked_paths_table(pings.sparkSession, output_dir).stream_writer(
        paths_df, checkpoint_dir
    )
