"""Simplify paths for display with the Douglas-Peucker algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vehiclepaths.functions.geo import METERS_PER_DEGREE
from vehiclepaths.operators import tracks
from vehiclepaths.schemas import POINTS_TYPE

TOLERANCE_M = 25.0


def _segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute point-to-segment distances, with coordinates given as complex numbers x + iy."""
    direction = end - start
    projection = ((point - start) * direction.conj()).real / np.maximum(
        np.abs(direction) ** 2, 1e-18
    )
    return np.abs(point - start - np.clip(projection, 0, 1) * direction)


def kept_points(
    coords: np.ndarray, offsets: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Run vectorized Douglas-Peucker on multiple polylines and return a mask of the points to keep.

    Each pass handles one recursion level. Polyline i starts at `offsets[i]`.
    """
    keep_mask = np.zeros(len(coords), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    pending_idx = np.flatnonzero(~keep_mask)
    while len(pending_idx):
        anchors = np.flatnonzero(keep_mask)
        next_anchor = np.searchsorted(anchors, pending_idx)
        error = _segment_distance(
            coords[pending_idx],
            coords[anchors[next_anchor - 1]],
            coords[anchors[next_anchor]],
        )

        _, segment_starts, segment_ids = np.unique(
            next_anchor, return_index=True, return_inverse=True
        )
        max_error = np.maximum.reduceat(error, segment_starts)[segment_ids]
        farthest_idx = np.flatnonzero((error == max_error) & (error > tolerance_m))
        split_idx = farthest_idx[
            np.unique(segment_ids[farthest_idx], return_index=True)[1]
        ]
        keep_mask[pending_idx[split_idx]] = True
        pending_idx = pending_idx[(max_error > tolerance_m) & ~keep_mask[pending_idx]]
    return keep_mask


def _simplify_batches(
    tolerance_m: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["track"].value_lengths().to_numpy().astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        points = batch["track"].flatten()
        lng = points.field("lng").to_numpy()
        lat = points.field("lat").to_numpy()
        lng_scale = np.repeat(np.cos(np.radians(lat[offsets[:-1]])), sizes)

        keep_mask = kept_points(
            METERS_PER_DEGREE * (lng * lng_scale + 1j * lat), offsets, tolerance_m
        )
        simplified_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[offsets]
        yield pa.record_batch(
            {
                "path_id": batch["path_id"],
                "track_points": sizes,
                "kept_points": np.diff(simplified_offsets),
                "coordinates": pa.ListArray.from_arrays(
                    pa.array(simplified_offsets, pa.int32()), points.filter(keep_mask)
                ),
            }
        )


def simplify_paths(paths: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Simplify each non-empty track, dropping points within `tolerance_m` of the simplified line.

    The recursion cannot be expressed in SQL, so it runs on Arrow batches. No shuffle is required.
    """
    return (
        tracks.with_track(paths, min_points=1)
        .select("path_id", "track")
        .mapInArrow(
            partial(_simplify_batches, tolerance_m),
            f"path_id bigint, track_points bigint, kept_points bigint, coordinates {POINTS_TYPE}",
        )
    )
