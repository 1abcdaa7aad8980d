"""`applyInPandasWithState` with a map-side combine before the shuffle.

Structured Streaming has no partial aggregation for custom state, so every row of a hot key would be
shuffled to one task. Here each input task first serializes a key's rows into a single value,
deduplicating them where the job allows. This also avoids most of the pandas columns that Spark builds
per key, which cost more than the state logic itself.

The global watermark only drives timeouts. Rows behind the watermark are never dropped, so a key
whose files arrive late loses no data.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from vehiclepaths.functions import points
from vehiclepaths.streaming.watermarks import (
    WATERMARK_OFFSET_S,
    WATERMARK_COLUMN,
    with_watermark,
)

# State functions store and emit a path's points as parallel arrays.
POINT_FIELDS = ("lng", "lat", "ts")
POINT_ARRAYS_SCHEMA = "lng array<double>, lat array<double>, ts array<bigint>"

TARGET_BATCH_ROWS = 10_000


def to_point_arrays(pings: np.ndarray) -> tuple[list, ...]:
    """Convert pings to parallel lists matching `POINT_ARRAYS_SCHEMA`."""
    return tuple(pings[name].tolist() for name in POINT_FIELDS)


def zip_point_arrays() -> Column:
    """Zip the `POINT_ARRAYS_SCHEMA` columns into a single array of coordinates."""
    return points.zip_points(*map(F.col, POINT_FIELDS))


def unpack_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Expand the JSON `key` column, also used in the state store, into its original string columns."""
    parsed_key = F.from_json("key", ", ".join(f"{name} string" for name in key_columns))
    return df.withColumn("key", parsed_key).select("key.*", *df.drop("key").columns)


def check_or_set_timeout(state: GroupState, deadline_s: int) -> bool:
    """Return whether the watermark has reached `deadline_s`. If not, set the key to time out when it does."""
    deadline_ms = (deadline_s + WATERMARK_OFFSET_S) * 1000
    if deadline_ms <= state.getCurrentWatermarkMs():
        return True
    # A timeout fires only once the watermark is strictly past it.
    state.setTimeoutTimestamp(deadline_ms - 1)
    return False


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches until they reach `TARGET_BATCH_ROWS`, so the combine is effective at any batch size."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= TARGET_BATCH_ROWS:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


@dataclass(frozen=True)
class _RowSerializer:
    order: Sequence[str]
    one_per_instant: bool

    def _arrangement(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return row indices sorted by key and `order`, deduplicated by key and event time if `one_per_instant`."""
        indices = np.lexsort([*(rows[name] for name in reversed(self.order)), keys])
        if self.one_per_instant:
            return indices[
                _group_start_mask(keys[indices])
                | _group_start_mask(rows[self.order[0]][indices])
            ]
        return indices

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            encoded_keys = batch["key"].dictionary_encode()
            values = batch.drop_columns("key")
            rows = np.asarray(
                np.rec.fromarrays(
                    list(map(np.asarray, values.columns)), names=values.column_names
                )
            )
            indices = self._arrangement(rows, encoded_keys.indices.to_numpy())
            keys = encoded_keys.indices.to_numpy()[indices]
            group_starts = np.flatnonzero(_group_start_mask(keys))
            groups = np.split(rows[indices], group_starts[1:])
            yield pa.record_batch(
                {
                    "key": encoded_keys.dictionary.take(keys[group_starts]),
                    "newest": [group[self.order[0]][-1] for group in groups],
                    "rows": list(map(pickle.dumps, groups)),
                }
            )

    def unpack(self, pdf_iter: Iterator[pd.DataFrame]) -> np.ndarray:
        """Deserialize one key's rows from all input tasks and return them in sort order."""
        rows = np.concatenate(
            [
                pickle.loads(payload)
                for pdf in pdf_iter
                for payload in pdf["rows"].values
            ]
        )
        return rows[self._arrangement(rows, np.zeros(len(rows)))]


def apply_with_state(
    df: DataFrame,
    key_columns: Sequence[str],
    sort_columns: Sequence[str],
    update_fn: Callable[[np.ndarray | None, GroupState], list[tuple]],
    *,
    state_schema: str,
    output_schema: str,
    lateness_s: int,
    one_per_instant: bool,
    timeout: str,
) -> DataFrame:
    """Call `update_fn` per key and micro-batch, and return its output rows with the string key columns.

    The first of `sort_columns` is the event time in epoch seconds. `update_fn` receives a key's sorted
    rows as a structured NumPy array, or None on a timeout. If `one_per_instant` is set, rows are
    deduplicated by event time, keeping the first.
    """
    serializer = _RowSerializer(sort_columns, one_per_instant)
    result_schema = StructType.fromDDL(f"key string, {output_schema}")
    result_columns = pd.Index(result_schema.names)
    # Python flushes state updates only with a full output batch, so keys with no output emit a null placeholder row.
    placeholder_pdf = pd.DataFrame(
        [[None] * len(result_schema)], columns=result_columns, dtype=object
    )

    def process_group(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if output_rows := update_fn(
            None if state.hasTimedOut else serializer.unpack(pdf_iter), state
        ):
            yield pd.DataFrame(
                [key + row for row in output_rows], columns=result_columns, dtype=object
            )
        else:
            yield placeholder_pdf

    keyed_df = df.withColumn("key", F.to_json(F.struct(*key_columns))).drop(
        *key_columns
    )
    packed_df = keyed_df.mapInArrow(
        serializer.pack, "key string, newest bigint, rows binary"
    )
    watermarked_df = with_watermark(packed_df, F.col("newest"), lateness_s)
    # Timeouts require an event-time column, but Spark drops rows where it is late, so set it to the maximum value.
    max_event_time = F.lit(np.iinfo(np.int64).max).alias(
        WATERMARK_COLUMN, metadata=watermarked_df.schema[WATERMARK_COLUMN].metadata
    )
    result_df = (
        watermarked_df.select("key", max_event_time, "rows")
        .groupBy("key")
        .applyInPandasWithState(
            process_group, result_schema, state_schema, "append", timeout
        )
    )
    return unpack_key(result_df.where(F.col("key").isNotNull()), key_columns)
