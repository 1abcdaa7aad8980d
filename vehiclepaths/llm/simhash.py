"""Detect near-duplicate documents using SimHash (Charikar, 2002) and exact vantage-point tree search.

Text is read once and never shuffled for comparison. Fingerprints are deduplicated before the
search, so a group of duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.llm import vantage
from vehiclepaths.llm.components import with_component_id
from vehiclepaths.llm.text import null_to_empty
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
HASH_BATCH_SIZE = 65_535


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a bigint: the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count every time. Text with fewer than
    `shingle_words` words forms a single shingle. Null text or text without words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value.as_buffer().to_pybytes(), shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return simhash(null_to_empty(text))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return each distinct fingerprint `node` with its smallest `id` and the smallest id in its cluster."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min("id").alias("id")))
    return with_component_id(
        nodes, vantage.find_neighbor_edges(nodes, max_distance, shard_points)
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = vantage.POINTS_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the cluster) for each input row.

    Clusters are the connected components of documents whose fingerprints differ in at most `max_distance`
    bits. Null and empty texts have fingerprint 0 and are clustered like any other. Rows with duplicate
    ids are each clustered by their own text. Rows with null ids are clustered too, but `component_id`
    is null only if every id in the cluster is null. Long texts are not truncated. Other columns are
    ignored, and empty input gives an empty result.
    """
    node = fingerprint(F.col("text"), shingle_words).alias("node")
    fingerprints = materialize(docs.select(F.col("doc_id").alias("id"), node))
    clusters = _cluster_fingerprints(fingerprints, max_distance, shard_points).drop(
        "id"
    )
    return join_summary(fingerprints, clusters, ["node"]).select(
        F.col("id").alias("doc_id"), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = vantage.POINTS_PER_SHARD,
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_classes` cluster, preserving all columns.

    The row with the smallest `doc_id` is kept, with nulls last and ties broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )
    # Materialized fields are read back as nullable. Matching that type lets the join reuse the preceding shuffle.
    row_key = row_key.cast(docs.select(row_key).schema[0].dataType.toNullable())
    fingerprints = docs.select(
        row_key.alias("id"), fingerprint(F.col("text"), shingle_words).alias("node")
    )
    canonical_ids = (
        _cluster_fingerprints(fingerprints, max_distance, shard_points)
        .filter(F.col("id") == F.col("component_id"))
        .select("id")
    )
    distinct_docs = docs.select(
        row_key.alias("id"), F.struct("*").alias("document")
    ).dropDuplicates(["id"])
    return distinct_docs.join(canonical_ids, "id", "left_semi").select("document.*")
