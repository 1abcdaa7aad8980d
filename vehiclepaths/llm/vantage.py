"""Exact Hamming-distance neighbor search over 64-bit fingerprints, using vantage-point trees.

Each node routes points within `radius` of its vantage point to the inner child and the rest to the outer
child. By the triangle inequality, any neighbor of an inner point is within `radius + reach` of the vantage
point, so that boundary band is replicated to the inner child. Every neighbor pair is then contained in
one child, so no comparisons across children are needed (Yianilos, 1993).

Distances from any vantage point concentrate around 32 bits, so a 3-bit band would replicate 29% of the
points at every level. However, a pair that differs in 3 bits differs in at most 1 bit in one of its halves.
Each half therefore gets its own tree, whose nodes may measure distance on that half with a 1-bit band.

The top levels of each tree are built from a sample and partition all points into overlapping shards. The
sample only affects shard balance. Each task builds the remaining subtree for its shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vehiclepaths.llm.sampling import bounded_sample, random_position
from vehiclepaths.operators.graphs import min_component_labels
from vehiclepaths.operators.joins import repartition_by_keys

POINTS_PER_SHARD = 20_000
MAX_SAMPLE = 1 << 20
SAMPLE_PER_SHARD = 64
MAX_TOP_NODES = 1 << 17

LEAF_POINTS = 384
PROBE_POINTS = 192
NUM_VANTAGE_CANDIDATES = 8
# A split must reduce a node's pairwise comparisons to below this fraction.
MAX_SPLIT_COST_RATIO = 0.9
PAIR_BATCH_SIZE = 1 << 20
MAX_BUFFERED_BATCHES = 16

ALL_BITS = (1 << 64) - 1


class HammingBound(NamedTuple):
    """A bound on the pairs a tree searches for: they differ in at most `reach` of the bits in `mask`."""

    mask: int
    reach: int


class Split(NamedTuple):
    vantage: int
    radius: int
    bound: HammingBound

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.bound.mask)
        return (
            points[distance <= self.radius + self.bound.reach],
            points[distance > self.radius],
        )


# Maps each internal node to its split and its inner child's id. The outer child has the next id.
Tree = dict[int, tuple[Split, int]]


def tree_bounds(max_distance: int) -> list[tuple[HammingBound, HammingBound]]:
    """Return the bounds for each tree. Every pair within `max_distance` satisfies at least one tree's bounds."""
    num_trees = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(tree_id, 64, num_trees))
        for tree_id in range(num_trees)
    ]
    return [
        (
            HammingBound(mask, max_distance // num_trees),
            HammingBound(ALL_BITS, max_distance),
        )
        for mask in masks
    ]


def _find_best_split(
    points: np.ndarray, bounds: tuple[HammingBound, ...], rng: np.random.Generator
) -> Split | None:
    """Find the split that minimizes pairwise comparisons, trying all radii for a few random vantage points."""
    sample = rng.choice(points, min(len(points), PROBE_POINTS), replace=False)
    candidates = sample[:NUM_VANTAGE_CANDIDATES]
    best_split = None
    best_cost = MAX_SPLIT_COST_RATIO * len(sample) ** 2
    for bound in bounds:
        distances = np.bitwise_count((candidates[:, None] ^ sample) & bound.mask)
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65 + bound.reach) for row in distances], axis=1
        )
        costs = (
            cumulative_counts[:, bound.reach :] ** 2
            + (len(sample) - cumulative_counts[:, :65]) ** 2
        )
        index, radius = np.unravel_index(costs.argmin(), costs.shape)
        if costs[index, radius] < best_cost:
            best_split = Split(int(candidates[index]), int(radius), bound)
            best_cost = costs[index, radius]
    return best_split


def _build_top_tree(sample: np.ndarray, bounds: tuple[HammingBound, ...]) -> Tree:
    """Repeatedly split the largest leaf until each holds one shard's share of the sample."""
    rng = np.random.default_rng(0)
    tree: Tree = {}
    leaves = [(-len(sample), 0, sample)]
    while leaves and len(tree) < MAX_TOP_NODES:
        _, node, points = heapq.heappop(leaves)
        if len(points) > SAMPLE_PER_SHARD and (
            split := _find_best_split(points, bounds, rng)
        ):
            inner_child = 2 * len(tree) + 1
            tree[node] = split, inner_child
            for child, subset in enumerate(split.sides(points), inner_child):
                heapq.heappush(leaves, (-len(subset), child, subset))
    return tree


def _route_to_leaves(
    tree: Tree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf id with the points routed to that leaf."""
    stack = [(0, points)]
    while stack:
        node, points = stack.pop()
        if node in tree:
            split, inner_child = tree[node]
            stack += [
                (child, subset)
                for child, subset in enumerate(split.sides(points), inner_child)
                if len(subset)
            ]
        else:
            yield node, points


def _split_into_leaves(
    points: np.ndarray, bounds: tuple[HammingBound, ...]
) -> Iterator[np.ndarray]:
    """Partition the points depth-first, yielding leaves that are small enough or too dense to split."""
    rng = np.random.default_rng(0)
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) > LEAF_POINTS and (
            split := _find_best_split(points, bounds, rng)
        ):
            stack += split.sides(points)
        else:
            yield points


def _find_leaf_edges(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Compare all pairs in a leaf and return at most one edge per point, preserving connected components."""
    labels = np.arange(len(points))
    batch_size = max(1, PAIR_BATCH_SIZE // len(points))
    for start in range(0, len(points), batch_size):
        is_neighbor = (
            np.bitwise_count(points[start : start + batch_size, None] ^ points[start:])
            <= max_distance
        )
        if np.count_nonzero(is_neighbor) > len(is_neighbor):
            a, b = np.nonzero(is_neighbor)
            labels = min_component_labels(
                labels[a + start], labels[b + start], len(points)
            )[labels]
    return np.stack([points, points[labels]])[:, points != points[labels]]


def find_neighbor_edges(
    points: DataFrame,
    max_distance: int,
    shard_points: int = POINTS_PER_SHARD,
    max_sample_size: int = MAX_SAMPLE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `points` must have distinct fingerprints in the bigint column `node`. Each shard holds about
    `shard_points` of them, or more if `max_sample_size` is too small to define that many shards.
    """
    bounds_by_tree = tree_bounds(max_distance)
    sample_size = min(
        max_sample_size, points.count() * SAMPLE_PER_SHARD // shard_points
    )
    sample = bounded_sample(
        points, sample_size, random_position(0, "node"), "node"
    ).toArrow()["node"]
    trees = [
        _build_top_tree(sample.to_numpy().view(np.uint64), bounds)
        for bounds in bounds_by_tree
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := [
            batch["node"].to_numpy() for batch in islice(batches, MAX_BUFFERED_BATCHES)
        ]:
            for tree_id, tree in enumerate(trees):
                leaf_ids, leaves = zip(
                    *_route_to_leaves(tree, np.concatenate(buffered).view(np.uint64))
                )
                nodes = np.concatenate(leaves).view(np.int64)
                shard_ids = np.repeat(leaf_ids, [len(leaf) for leaf in leaves])
                yield pa.record_batch(
                    {
                        "tree": np.full(len(nodes), tree_id),
                        "shard": shard_ids,
                        "node": nodes,
                    }
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        leaves = _split_into_leaves(
            np.sort(shard["node"].to_numpy()).view(np.uint64),
            bounds_by_tree[shard["tree"][0].as_py()],
        )
        a, b = np.hstack([_find_leaf_edges(leaf, max_distance) for leaf in leaves])
        return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64)})

    sharded_df = repartition_by_keys(points.select("node"), "node").mapInArrow(
        route_to_shards, "tree bigint, shard bigint, node bigint"
    )
    return (
        repartition_by_keys(sharded_df, "tree", "shard")
        .groupBy("tree", "shard")
        .applyInArrow(find_shard_edges, "a bigint, b bigint")
    )
