"""Map-match trips to a street graph inferred from the trips themselves.

Pings arrive a minute apart, so a single trip's line cuts corners. Different trips report at different
locations, so together they cover the streets. Their pings are merged on a fine grid into graph nodes
(*knots*). Each ping is snapped to its node, and each step is routed through the nodes in between. Edge
cost is squared length, so the shortest path follows closely spaced nodes around a corner.

Steps are deduplicated before routing. Each task holds the nodes of one tile (`square`) plus a buffer,
which bounds its size regardless of traffic volume, and runs many searches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.analytics.simplify import TOLERANCE_M, kept_points
from vehiclepaths.defaults import PATH_TIMEOUT_S
from vehiclepaths.functions import geo
from vehiclepaths.operators import tracks
from vehiclepaths.operators.graphs import min_component_labels
from vehiclepaths.operators.joins import join_summary, repartition_by_keys
from vehiclepaths.operators.paths import concat_fragments
from vehiclepaths.schemas import PATH_KEY
from vehiclepaths.workspace import materialize

# Cells per degree, about 40 m on a side. The lengths below are measured in these cells.
NODE_GRID = 2500
TILE_SIZE = 128
MAX_EDGE_CELLS = 5
# Longer steps are too ambiguous to route and remain straight lines.
MAX_STEP_CELLS = 48
# Maximum ratio of routed to straight-line distance. Longer paths are assumed to follow a different street.
MAX_DETOUR = 2.0
# Size of the cost table shared by a batch of searches, with one entry per (search, node).
COSTS_PER_BATCH = 2_000_000

# In square meters, and well above the floating-point error in a path's cost.
_MIN_COST_SAVING = 1e-3
_NEIGHBOR_OFFSETS = np.array(
    sorted(
        product(range(-MAX_EDGE_CELLS, MAX_EDGE_CELLS + 1), repeat=2),
        key=lambda offset: np.hypot(*offset),
    )[1:]
)
# Spark sorts fastest with the highest-cardinality key first.
_TILE_KEY = ("square", "agency_id")
_NODE_KEY = ("knot", "agency_id")
_TURNS_SCHEMA = "array<struct<lng:double,lat:double,share:double>>"


def _tile_id(x: Column, y: Column) -> Column:
    return geo.pack_cell(F.floor(x / TILE_SIZE), F.floor(y / TILE_SIZE))


def _build_pruned_edges(
    x: np.ndarray, y: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edge endpoints, pruning edges with a cheaper two-hop alternative, which no shortest path uses."""

    def edge_cost(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.abs(positions[end] - positions[start]) ** 2

    stride = np.ptp(y) + 2 * MAX_EDGE_CELLS + 1
    cell = (x - x.min() + MAX_EDGE_CELLS) * stride + (y - y.min() + MAX_EDGE_CELLS)
    offsets = _NEIGHBOR_OFFSETS @ [stride, 1]
    node_by_cell = np.full(cell.max() + offsets.max() + 1, -1)
    node_by_cell[cell] = np.arange(len(cell))
    neighbors = node_by_cell[cell[:, None] + offsets[offsets > 0]]
    a = np.nonzero(neighbors >= 0)[0]
    b = neighbors[neighbors >= 0]
    for offset in offsets:
        via_nodes = node_by_cell[cell + offset][a]
        if len(candidates := np.flatnonzero(via_nodes >= 0)):
            start, via, end = a[candidates], via_nodes[candidates], b[candidates]
            in_range = (
                np.maximum(np.abs(x[end] - x[via]), np.abs(y[end] - y[via]))
                <= MAX_EDGE_CELLS
            )
            dominated = candidates[
                in_range
                & (
                    edge_cost(start, via) + edge_cost(via, end)
                    < edge_cost(start, end) - _MIN_COST_SAVING
                )
            ]
            a = np.delete(a, dominated)
            b = np.delete(b, dominated)
    return a, b


class _StreetGraph:
    """Street graph for one tile, with a row of `neighbors` and `costs` per node. Padding slots have infinite cost."""

    def __init__(self, x: np.ndarray, y: np.ndarray, positions: np.ndarray):
        a, b = _build_pruned_edges(x, y, positions)
        self.size = len(positions)
        self.component = min_component_labels(a, b, self.size)
        start, end = np.divmod(
            np.sort(np.append(a * self.size + b, b * self.size + a)), self.size
        )
        slot = np.arange(len(start)) - np.searchsorted(start, start)
        self.degree = np.bincount(start, minlength=self.size)
        self.neighbors = np.zeros((self.size, slot.max(initial=0) + 1), int)
        self.costs = np.full(self.neighbors.shape, np.inf)
        self.neighbors[start, slot], self.costs[start, slot] = (
            end,
            np.abs(positions[end] - positions[start]) ** 2,
        )

    def cheapest_ways(
        self, sources: np.ndarray, targets: np.ndarray, direct_costs: np.ndarray
    ) -> Iterator[tuple]:
        """Yield shortest paths in batches of (step indices, concatenated path nodes, path offsets).

        Each target is also reachable directly from its source at `direct_costs`. There is one search per
        source and target component, so a disconnected target does not delay termination for the others.
        """
        search_ids = np.unique(
            sources * self.size + self.component[targets], return_inverse=True
        )[1]
        batch_ids, search_ids = np.divmod(
            search_ids, max(1, COSTS_PER_BATCH // self.size)
        )
        order = np.lexsort([search_ids, batch_ids])
        for start, end in pairwise(np.append(0, np.bincount(batch_ids).cumsum())):
            step_idx = order[start:end]
            steps = search_ids[step_idx], sources[step_idx], targets[step_idx]
            yield step_idx, *self._walk_back(
                *steps, *self._search(*steps, direct_costs[step_idx])
            )

    def _search(
        self,
        search_ids: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        direct_costs: np.ndarray,
    ) -> tuple:
        """Return each node's minimum cost and predecessor, both indexed by `search_id * size + node`.

        Relaxes the edges of improved nodes until no new cost is below the search's highest target cost.
        """
        search_starts = np.flatnonzero(np.diff(search_ids, prepend=-1))
        min_costs = np.full(len(search_starts) * self.size, np.inf)
        predecessors = np.empty(len(search_starts) * self.size, np.int32)
        target_idx = search_ids * self.size + targets
        source_idx = np.unique(
            (search_ids * self.size + sources)[
                self.component[sources] == self.component[targets]
            ]
        )
        min_costs[target_idx], predecessors[target_idx], min_costs[source_idx] = (
            direct_costs,
            sources,
            0,
        )
        frontier = np.append(source_idx, target_idx)
        while len(frontier):
            base_idx = frontier // self.size * self.size
            node = frontier - base_idx
            degree = self.degree[node]
            row = np.repeat(np.arange(len(node)), degree)
            edge_idx = (
                np.arange(len(row))
                + (node * self.costs.shape[1] + degree - degree.cumsum())[row]
            )
            new_costs = min_costs[frontier][row] + self.costs.take(edge_idx)
            neighbor_idx = base_idx[row] + self.neighbors.take(edge_idx)
            improved = np.flatnonzero(new_costs < min_costs[neighbor_idx])
            new_costs = new_costs[improved]
            prev_node = node[row[improved]]
            neighbor_idx = neighbor_idx[improved]
            np.minimum.at(min_costs, neighbor_idx, new_costs)
            best_idx = np.flatnonzero(new_costs == min_costs[neighbor_idx])
            predecessors[neighbor_idx[best_idx]] = prev_node[best_idx]
            cost_bound = np.maximum.reduceat(min_costs[target_idx], search_starts)[
                neighbor_idx // self.size
            ]
            frontier = neighbor_idx.compress(
                (predecessors[neighbor_idx] == prev_node) & (new_costs < cost_bound)
            )
        return min_costs, predecessors

    def _walk_back(
        self,
        search_ids: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        min_costs: np.ndarray,
        before: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reconstruct paths from the predecessors in `before`, breaking ties by lowest neighbor cost, then lowest index."""
        step_idx, node = np.arange(len(targets)), targets
        backtrace = [(step_idx, node)]
        lengths = np.ones(len(targets), int)
        while len(step_idx):
            base_idx = search_ids[step_idx] * self.size
            neighbors = self.neighbors.take(node, axis=0)
            node_cost = min_costs[base_idx + node, None]
            neighbor_costs = min_costs[base_idx[:, None] + neighbors]
            prev_node = before[base_idx + node]
            neighbor_costs[
                (neighbor_costs + self.costs.take(node, axis=0) != node_cost)
                | (neighbor_costs == node_cost)
            ] = np.inf
            best_idx = np.arange(len(step_idx)), neighbor_costs.argmin(axis=1)
            node = np.where(
                (prev_node == sources[step_idx]) | np.isinf(neighbor_costs[best_idx]),
                prev_node,
                neighbors[best_idx],
            )
            backtrace.append((step_idx, node))
            lengths[step_idx] += 1
            is_active = node != sources[step_idx]
            step_idx = step_idx[is_active]
            node = node[is_active]
        offsets = np.append(0, lengths.cumsum())
        path_nodes = np.empty(offsets[-1], int)
        for depth, (step_idx, node) in enumerate(backtrace, 1):
            path_nodes[offsets[step_idx + 1] - depth] = node
        return path_nodes, offsets


def _route_steps(steps: pa.Table, knots: pa.Table) -> pa.Table:
    """Route the steps and return those with `turns`, giving each turn's fractional distance along the path as `share`."""
    steps, fields = steps.drop_columns("square").combine_chunks(), (
        "lng",
        "lat",
        "share",
    )
    if not len(steps):
        return steps.append_column(
            "turns",
            pa.array([], pa.list_(pa.struct(dict.fromkeys(fields, pa.float64())))),
        )
    knots = knots.sort_by("knot")
    node_ids, x, y, lng, lat = (
        knots[name].to_numpy() for name in ("knot", *geo.CELL, "lng", "lat")
    )
    positions = geo.METERS_PER_DEGREE * (lng * np.cos(np.radians(lat[0])) + 1j * lat)
    sources, targets = (
        np.searchsorted(node_ids, steps[name].to_numpy())
        for name in ("knot", "next_knot")
    )
    displacement = positions[targets] - positions[sources]
    direct_costs = np.hypot(displacement.real, displacement.imag) ** 2

    routed_batches = []
    for step_idx, path_nodes, offsets in _StreetGraph(x, y, positions).cheapest_ways(
        sources, targets, direct_costs
    ):
        keep_mask = kept_points(positions[path_nodes], offsets, TOLERANCE_M)
        counts = np.add.reduceat(keep_mask, offsets[:-1])
        # One row of vertices per simplified path, padded by repeating the last vertex.
        vertex_idx = np.minimum(np.arange(counts.max()), counts[:, None] - 1)
        vertices = path_nodes[keep_mask][
            (counts.cumsum() - counts)[:, None] + vertex_idx
        ]
        cumulative_m = np.abs(np.diff(positions[vertices])).cumsum(axis=1)
        has_turns = (counts > 2) & (
            cumulative_m[:, -1] <= MAX_DETOUR * np.sqrt(direct_costs[step_idx])
        )
        path_idx, segment_idx = np.nonzero(
            has_turns[:, None] & (vertex_idx[:, 1:] < counts[:, None] - 1)
        )
        turn_nodes = vertices[path_idx, segment_idx + 1]
        turns = pa.StructArray.from_arrays(
            [
                lng[turn_nodes],
                lat[turn_nodes],
                cumulative_m[path_idx, segment_idx] / cumulative_m[path_idx, -1],
            ],
            fields,
        )
        turn_offsets = pa.array(
            np.append(0, (counts[has_turns] - 2).cumsum()), pa.int32()
        )
        routed_batches.append(
            steps.take(step_idx[has_turns]).append_column(
                "turns", pa.ListArray.from_arrays(turn_offsets, turns)
            )
        )
    return pa.concat_tables(routed_batches)


def _infer_turns(steps: DataFrame, knots: DataFrame) -> DataFrame:
    (x, y), (next_x, next_y) = geo.unpack_cell(F.col("knot")), geo.unpack_cell(
        F.col("next_knot")
    )
    is_routable = F.greatest(F.abs(next_x - x), F.abs(next_y - y)).between(
        2, MAX_STEP_CELLS
    )
    distinct_steps = (
        steps.filter(is_routable).select("agency_id", "knot", "next_knot").distinct()
    )
    buffer_offsets = (-TILE_SIZE // 2, TILE_SIZE // 2)
    tiles = F.explode(
        F.array(
            *[
                _tile_id(x + dx, y + dy)
                for dx in buffer_offsets
                for dy in buffer_offsets
            ]
        )
    )
    return (
        repartition_by_keys(
            distinct_steps.withColumn("square", _tile_id(x, y)), *_TILE_KEY
        )
        .groupBy(*_TILE_KEY)
        .cogroup(
            repartition_by_keys(
                knots.select("*", x, y, tiles.alias("square")), *_TILE_KEY
            ).groupBy(*_TILE_KEY)
        )
        .applyInArrow(
            _route_steps,
            f"agency_id string, knot bigint, next_knot bigint, turns {_TURNS_SCHEMA}",
        )
    )


def match_to_streets(paths: DataFrame) -> DataFrame:
    """Snap each path that has a track to the street graph and insert points at turns, counted in `added_points`.

    Timestamps of inserted points are interpolated by distance. Undrivable steps and reporting gaps remain straight lines.
    """
    is_continuous = F.col("is_drivable") & (F.col("seconds") <= PATH_TIMEOUT_S)
    key_cols = ("path_id", *PATH_KEY, "local_date")
    steps = materialize(
        tracks.measured_pairs(tracks.with_track(paths, min_points=1), *key_cols).select(
            *key_cols,
            "start",
            "seconds",
            geo.cell_id(F.col("start"), NODE_GRID).alias("knot"),
            F.when(is_continuous, geo.cell_id(F.col("end"), NODE_GRID)).alias(
                "next_knot"
            ),
        )
    )
    centroid_cols = [
        F.round(F.avg(f"start.{axis}"), 6).alias(axis) for axis in ("lng", "lat")
    ]
    nodes = materialize(steps.groupBy("agency_id", "knot").agg(*centroid_cols))

    def to_track_point(waypoint: Column) -> Column:
        ts = F.col("start.ts") + F.round(
            waypoint.share * F.coalesce("seconds", F.lit(0))
        ).cast("bigint")
        return F.struct(
            waypoint.lng.alias("lng"),
            waypoint.lat.alias("lat"),
            "start.alt",
            ts.alias("ts"),
        )

    waypoints = F.concat(
        F.array(F.struct("lng", "lat", F.lit(0.0).alias("share"))),
        F.coalesce("turns", F.array()),
    )
    snapped = steps.join(nodes, list(_NODE_KEY))
    return (
        join_summary(
            snapped, _infer_turns(steps, nodes), [*_NODE_KEY, "next_knot"], "left"
        )
        .select(
            *key_cols,
            "start.ts",
            F.transform(waypoints, to_track_point).alias("coordinates"),
        )
        # A path's points are scattered across partitions, so map-side partial aggregation would only add a sort.
        .repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(
            F.sum(F.size("coordinates") - 1).alias("added_points"),
            concat_fragments("ts").alias("coordinates"),
        )
    )
