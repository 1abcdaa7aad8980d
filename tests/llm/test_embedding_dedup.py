from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    brute_force_components,
    create_df,
    sort_rows,
    with_conflicting_columns,
)
from vehiclepaths.llm import embedding_dedup

VECTORS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_clusters(vectors_df, **options) -> list[tuple]:
    return sort_rows(
        embedding_dedup.cluster_near_duplicates(
            vectors_df, within="label", **options
        ).collect()
    )


@pytest.mark.parametrize("block_vectors", [16, embedding_dedup.BLOCK_VECTORS])
def test_clusters_match_brute_force_near_threshold_and_under_skew(spark, block_vectors):
    rng = np.random.default_rng(1)
    centers = normalize_vectors(rng.normal(size=(100, 32)))[
        np.append(np.arange(400) % 100, np.zeros(200, int))
    ]
    vectors = (
        (centers + rng.normal(size=centers.shape) * 0.025) * rng.uniform(1, 9, (600, 1))
    ).astype("f4")
    vectors[550:] = vectors[549]
    labels = rng.integers(2, size=600)
    ids = rng.permutation(600).tolist()
    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        brute_force_components(ids, np.argwhere(adjacency)),
    )

    vectors_df = create_df(spark, VECTORS, zip(ids, vectors.tolist(), labels.tolist()))
    family = embedding_dedup.build_hash_family(0.98, recall=1 - 1e-7)
    assert collect_clusters(
        vectors_df, family=family, block_vectors=block_vectors
    ) == sort_rows(expected)


def test_lsh_meets_target_recall_and_separates_unrelated_vectors():
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.normal(size=(4000, 64)))
    unrelated = normalize_vectors(rng.normal(size=(4000, 64)))
    orthogonal = normalize_vectors(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    family = embedding_dedup.build_hash_family(0.98, recall=0.95)

    def compute_collision_rate(candidates: np.ndarray) -> float:
        return (
            (family.buckets(anchors) == family.buckets(candidates)).any(axis=1).mean()
        )

    assert (
        0.93
        < compute_collision_rate(0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal)
        < 0.98
    )
    assert compute_collision_rate(unrelated) < 0.002


def test_invalid_vectors_are_singletons_and_duplicates_cluster_together(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, -math.inf],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid * 2)] + [
        (30, [1, 0], None),
        (31, [1, 0], None),
    ]
    singletons = [(row[0], 0, row[0]) for row in rows]
    rows += [
        (5, [1, 0], 0),
        (5, [1, 0], 0),
        (None, [3e38, -0.0], 0),
        (6, [1e-40, 0], 0),
        (9, [1, -0.0], 0),
    ]
    rows += [(7, [1, 0, 0], 0), (8, [1, 0], 1)]
    expected = [
        *singletons,
        (5, 4, 5),
        (5, 4, 5),
        (None, 4, 5),
        (6, 4, 5),
        (9, 4, 5),
        (7, 0, 7),
        (8, 0, 8),
    ]
    assert collect_clusters(
        with_conflicting_columns(create_df(spark, VECTORS, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert collect_clusters(create_df(spark, VECTORS, [])) == []
