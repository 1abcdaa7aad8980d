"""Graph algorithms over edge tables. Each graph is scoped to one `agency_id`.

All algorithms run to convergence regardless of graph diameter. Each iteration is checkpointed to
the shared workspace, so losing an executor requires recomputing at most one iteration.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions import bitsets
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.workspace import materialize, materialize_counted

EDGES_PER_TASK = 1_000_000


def min_component_labels(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label nodes 0 to `node_count` - 1 with the smallest node in their component, given edges (`a`, `b`)."""
    parent = np.arange(node_count)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _contract_local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a shard of edges to the lowest-ranked node in its local component."""
    endpoints = pd.DataFrame(
        {
            "rank": np.concatenate([edges.rank_a, edges.rank_b]),
            "node": np.concatenate([edges.a, edges.b]),
        }
    )
    nodes = endpoints.drop_duplicates("node").sort_values(
        ["rank", "node"], ignore_index=True
    )
    a, b = pd.Index(nodes.node).get_indexer(endpoints.node).reshape(2, -1)
    representatives = nodes.iloc[min_component_labels(a, b, len(nodes))].reset_index(
        drop=True
    )
    return pd.DataFrame(
        {
            "agency_id": edges.agency_id.iat[0],
            "node": nodes.node,
            "rank": representatives["rank"],
            "leader": representatives.node,
        }
    )


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    shard_counts = edges.groupBy("agency_id").agg(
        F.ceil(F.count("*") / edges_per_task).alias("shares")
    )
    return (
        join_summary(edges, shard_counts, ["agency_id"])
        .select(
            *edges.columns,
            F.pmod(F.xxhash64("a", "b"), F.col("shares")).alias("share"),
            *[
                F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ],
        )
        .groupBy("agency_id", "share")
        .applyInPandas(
            _contract_local_components,
            f"agency_id string, node {node_type}, rank bigint, leader {node_type}",
        )
        .groupBy("agency_id", "node")
        .agg(F.min(F.struct("rank", "leader")).leader.alias("leader"))
    )


def _relabel(rows: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = rows.join(
        representatives.withColumnRenamed("node", column), ["agency_id", column], "left"
    )
    return joined.withColumn(column, F.coalesce("leader", column)).select(rows.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, a representative node id.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each agency's edges are hashed
    into shards of bounded size, each shard contracts its local components, and the edges between
    contracted nodes feed the next iteration. A graph that fits in one shard needs one iteration.
    """
    edges = materialize(edges.select("agency_id", "a", "b"))
    components = None
    for seed in count():
        representatives = materialize(
            _find_representatives(edges, seed, edges_per_task)
        )
        components = (
            representatives.withColumnRenamed("leader", "component")
            if components is None
            else materialize(_relabel(components, "component", representatives))
        )
        contracted = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges, edge_count = materialize_counted(
            contracted.where(F.col("a") != F.col("b")).distinct()
        )
        if not edge_count:
            return components


def hop_counts(edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from every `source` to every other `node` over undirected edges (`a`, `b`).

    Node ids must be contiguous from 0. Uses multi-source breadth-first search (Then et al., 2014) with
    64 sources per bitset word, so each iteration joins edges with words rather than source-node pairs.
    An edge leads at most one level back, so each iteration reads the last two levels and writes only the next.
    """
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    edges = materialize(
        edges.select("agency_id", F.inline(both_directions)).withColumnRenamed(
            "a", "node"
        )
    )
    group_keys = ["agency_id", "node", "word"]
    initial_bitset = {
        "word": bitsets.word_index(F.col("node")),
        "sources": bitsets.bit_mask(F.col("node")),
    }
    levels = [edges.select("agency_id", "node").distinct().withColumns(initial_bitset)]
    unseen_sources = F.bit_or("sources").bitwiseAND(F.bitwise_not(F.bit_or("seen")))
    for hops in count(1):
        candidates = (
            levels[-1]
            .join(edges, ["agency_id", "node"])
            .select(
                "agency_id",
                F.col("b").alias("node"),
                "word",
                "sources",
                F.lit(0).alias("seen"),
            )
        )
        recent_levels = [
            level.select(*group_keys, "sources", F.col("sources").alias("seen"))
            for level in levels[-2:]
        ]
        frontier = (
            reduce(DataFrame.union, recent_levels, candidates)
            .groupBy(group_keys)
            .agg(unseen_sources.alias("sources"))
        )
        level, frontier_size = materialize_counted(
            frontier.where(F.col("sources") != 0)
        )
        levels.append(level.withColumn("hops", F.lit(hops)))
        if not frontier_size:
            break
    source = F.explode(bitsets.decode_word(F.col("word"), F.col("sources")))
    return reduce(DataFrame.union, levels[1:]).select(
        "agency_id", source.alias("source"), "node", "hops"
    )


def _relax_region(known: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm over one region's edges, starting from its `fresh` nodes.

    Returns the nodes whose cost decreased. Those in other regions are marked `fresh` for the next iteration.
    """
    adjacency = defaultdict(list)
    for a, b, cost in zip(edges.a, edges.b, edges.cost):
        adjacency[a].append((b, cost))
    min_costs = dict(zip(known.node, known.total))
    improved_nodes = set()
    queue = sorted(zip(known.total[known.fresh], known.node[known.fresh]))
    while queue:
        path_cost, node = heapq.heappop(queue)
        for neighbor, cost in adjacency[node] if path_cost == min_costs[node] else ():
            if path_cost + cost < min_costs.get(neighbor, math.inf):
                min_costs[neighbor] = path_cost + cost
                improved_nodes.add(neighbor)
                heapq.heappush(queue, (path_cost + cost, neighbor))
    updates = edges.drop_duplicates("b").loc[lambda rows: rows.b.isin(improved_nodes)]
    return pd.DataFrame(
        {
            "agency_id": updates.agency_id,
            "region": updates.region_b,
            "node": updates.b,
            "total": updates.b.map(min_costs),
            "fresh": updates.leaves,
        }
    )


def shortest_costs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum `total` cost from each agency's source to every reachable `node`.

    `edges` are directed (`a`, `b`, `cost`) and include the endpoint regions `region_a` and
    `region_b`; `sources` are (`node`, `region`). Nodes and regions are bigint, and the caller must
    keep regions small enough for one task. Each iteration relaxes entire regions, so the iteration
    count scales with the number of regions a shortest path crosses rather than its number of edges.
    """
    region_keys = ["agency_id", "region"]
    edges = edges.withColumn(
        "leaves", F.col("region_a") != F.col("region_b")
    ).withColumnRenamed("region_a", "region")
    known_costs = materialize(
        sources.select(
            *region_keys,
            "node",
            F.lit(0).cast("bigint").alias("total"),
            F.lit(True).alias("fresh"),
        )
    )
    while True:
        active_regions = known_costs.where("fresh").select(region_keys).distinct()
        updates = (
            known_costs.join(active_regions, region_keys, "left_semi")
            .groupBy(region_keys)
            .cogroup(
                edges.join(active_regions, region_keys, "left_semi").groupBy(
                    region_keys
                )
            )
            .applyInPandas(_relax_region, known_costs.schema)
        )
        min_costs = (
            known_costs.withColumn("fresh", F.lit(False))
            .unionByName(updates)
            .groupBy(*region_keys, "node")
            .agg(F.min(F.struct("total", "fresh")).alias("best"))
            .select(*region_keys, "node", "best.*")
        )
        known_costs, pending_count = materialize_counted(min_costs, F.col("fresh"))
        if not pending_count:
            return known_costs.select("agency_id", "node", "total")
