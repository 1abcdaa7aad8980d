from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    brute_force_components,
    create_documents_df,
    edge_case_rows,
    generate_text,
    sort_rows,
)
from vehiclepaths.llm import simhash, vantage
from vehiclepaths.llm.components import with_component_id


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return sort_rows(zip(ids, fingerprints, brute_force_components(ids, edges)))


def collect_clusters(docs, **options) -> list[tuple]:
    rows = simhash.near_duplicate_classes(docs, **options).collect()
    return sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    rows = [
        (10 * seed + edit, f"{generate_text(seed, 400)} {generate_text(edit, edit)}")
        for seed in range(30)
        for edit in range(8)
    ]
    expected = expected_clusters(rows)
    assert 30 < len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert (
        collect_clusters(create_documents_df(spark, rows), shard_points=64) == expected
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_clusters(odd_docs) == expected_clusters(edge_case_rows())


def test_deduplication_keeps_one_full_row_per_cluster(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert sort_rows(row[:3] for row in deduplicated_df.collect()) == sort_rows(
        edge_case_rows()[i] for i in (0, 3, 5, 6, 8, 9, 10, 11)
    )


def test_empty_input_produces_no_clusters(no_docs):
    assert (
        collect_clusters(no_docs)
        == []
        == simhash.drop_near_duplicates(no_docs).collect()
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_sharded_search_components_match_brute_force(spark, max_distance):
    """Cover isolated pairs on both sides of the distance threshold and a cluster too dense for the tree to split well."""
    rng = np.random.default_rng(max_distance)

    def flip_random_bits(point: int, num_bits: int, bit_width: int = 64) -> int:
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, num_bits, replace=False)
        )

    base_points = rng.integers(2**64, size=1200, dtype=np.uint64).tolist()
    variants = [
        flip_random_bits(point, max_distance + i % 2)
        for i, point in enumerate(base_points)
    ]
    points = np.unique(
        np.array(
            [
                *base_points,
                *variants,
                *(flip_random_bits(base_points[0], 6, 20) for _ in range(1200)),
            ],
            np.uint64,
        )
    )
    expected_edges = np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    )

    nodes = points.view(np.int64).tolist()
    node_index = {node: i for i, node in enumerate(nodes)}
    edges = vantage.find_neighbor_edges(
        spark.createDataFrame(pa.table({"node": nodes})), max_distance, shard_points=600
    )
    actual_edges = [(node_index[a], node_index[b]) for a, b in edges.collect()]
    assert brute_force_components(nodes, actual_edges) == brute_force_components(
        nodes, expected_edges
    )


def test_long_chains_and_stars_are_merged_across_tasks(spark):
    nodes = spark.range(700).select(
        F.col("id").alias("node"), (1000 - F.col("id")).alias("id")
    )
    edges = spark.range(1, 600).selectExpr("id AS a", "IF(id < 300, id - 1, 300) AS b")
    component_sizes = (
        with_component_id(nodes, edges, links_per_task=100)
        .groupBy("component_id")
        .count()
    )
    assert dict(component_sizes.collect()) == {
        701: 300,
        401: 300,
        **dict.fromkeys(range(301, 401), 1),
    }
