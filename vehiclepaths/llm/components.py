"""Cluster near-duplicate pairs into connected components, regardless of graph diameter."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.operators.graphs import min_component_labels
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.workspace import materialize, materialize_counted

LINKS_PER_TASK = 250_000


def _find_local_roots(edges: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Map each `node` to its root (`leader`): the node of lowest random rank connected to it within any edge bucket."""

    def find_bucket_roots(bucket: pa.Table) -> pa.Table:
        endpoints = np.concatenate([bucket["a"].to_numpy(), bucket["b"].to_numpy()])
        ranks, first_idx, inverse_idx = np.unique(
            pd.util.hash_array(endpoints ^ seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        root_idx = min_component_labels(*inverse_idx.reshape(2, -1), len(ranks))
        return pa.table(
            {
                "node": endpoints[first_idx],
                "rank": ranks[root_idx],
                "leader": endpoints[first_idx][root_idx],
            }
        )

    return (
        edges.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(n_buckets)))
        .applyInArrow(find_bucket_roots, "node bigint, rank bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "next"), column, "left")
    return joined.withColumn(column, F.coalesce("next", column)).select(df.columns)


def _contract_graph(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Map every connected `node` to the root (`leader`) of its component.

    Each iteration hashes the edges into buckets of bounded size, contracts the components in each, and
    passes the remaining edges to the next iteration. Iterations are materialized to shared storage.
    """
    assignments = None
    for seed in count():
        edges, n_edges = materialize_counted(
            edges.where(F.col("a") != F.col("b")).distinct()
        )
        n_buckets = max(1, math.ceil(n_edges / links_per_task))
        roots = materialize(_find_local_roots(edges, n_buckets, seed))
        assignments = (
            roots
            if assignments is None
            else materialize(_relabel_nodes(assignments, "leader", roots))
        )
        if n_buckets == 1:
            return assignments
        edges = _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)


def with_component_id(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add `component_id` to each (`node`, `id`): the minimum `id` in its connected component, including its own.

    `node` is a unique bigint, and `edges` (`a`, `b`) are undirected pairs of nodes. An `id` may be
    of any orderable type and need not be unique; nulls are ignored.
    """
    assignments = _contract_graph(edges.select("a", "b"), links_per_task)
    component_ids = (
        assignments.join(nodes, "node")
        .groupBy("leader")
        .agg(F.min("id").alias("component_id"))
    )
    labels = join_summary(assignments, component_ids, ["leader"]).select(
        "node", "component_id"
    )
    return nodes.join(labels, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
