"""Find near-duplicate vectors with Euclidean p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine similarity of c equals a Euclidean distance of sqrt(2 - 2c). Each hash table
quantizes several Gaussian projections into one bucket key, and enough tables are used that a similar
pair collides in at least one of them with high probability.

Identical vectors are deduplicated first. Bucket sizes are computed from the keys alone, so vectors are
never shuffled to singleton buckets. Skewed buckets are split into blocks, and each pair of blocks forms
a tile that any task can verify. Tiles emit neighbor counts and one edge per vector instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.llm.components import with_component_id
from vehiclepaths.operators.graphs import min_component_labels
from vehiclepaths.operators.joins import join_summary, repartition_by_keys
from vehiclepaths.workspace import materialize

MIN_COSINE = 0.98
RECALL = 0.9999
PROJECTIONS = 14
# Quantization step, as a multiple of the maximum distance between matching vectors.
STEP_RATIO = 8

BLOCK_VECTORS = 512
BLOCKS_PER_GROUP = 4
HASH_BATCH_SIZE = 2048
# Expected number of vectors sampled per full block when detecting skewed buckets.
SAMPLES_PER_BLOCK = 8

TILE_KEY = ("bucket", "low", "high")


class HashFamily(NamedTuple):
    tables: int
    projections: int
    step: float
    seed: int

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector (row) in each hash table (column)."""
        rng = np.random.default_rng(self.seed)
        total_projections = self.tables * self.projections
        directions = (
            rng.standard_normal((unit_vectors.shape[1], total_projections)) / self.step
        )
        offsets = rng.random(total_projections)
        multipliers = rng.integers(1 << 63, size=total_projections) | 1
        bucket_batches = []
        for start in range(0, len(unit_vectors), HASH_BATCH_SIZE):
            cells = np.floor(
                unit_vectors[start : start + HASH_BATCH_SIZE] @ directions + offsets
            ).astype(np.int64)
            bucket_batches.append(
                (cells * multipliers)
                .reshape(-1, self.tables, self.projections)
                .sum(axis=2)
            )
        return np.concatenate(bucket_batches)


def build_hash_family(
    min_cosine: float,
    recall: float = RECALL,
    projections: int = PROJECTIONS,
    seed: int = 0,
) -> HashFamily:
    """Build a hash family with enough tables to find a pair at exactly `min_cosine` with probability `recall`.

    Recall is higher for more similar pairs. Increasing `projections` reduces false-positive candidates
    but requires more tables. Add one for every 2.5-fold growth of a group beyond a million vectors.
    """
    max_distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
    boundary_prob = (
        math.sqrt(2 / math.pi) / STEP_RATIO * (1 - math.exp(-(STEP_RATIO**2) / 2))
    )
    collision_prob = math.erf(STEP_RATIO / math.sqrt(2)) - boundary_prob
    num_tables = math.ceil(
        math.log1p(-recall) / math.log1p(-(collision_prob**projections))
    )
    return HashFamily(num_tables, projections, STEP_RATIO * max_distance, seed)


def _unit_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized float64 matrix."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(row_indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _assign_buckets(distinct_df: DataFrame, family: HashFamily) -> DataFrame:
    """Assign each `node` to a `bucket` in each hash `table`."""

    @F.arrow_udf("array<bigint>")
    def quantize(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), family.tables), np.int64)
        for row_indices, unit_vectors in _unit_matrices(vectors):
            cells[row_indices] = family.buckets(unit_vectors)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * family.tables, cells.ravel()
        )

    namespace = F.xxhash64("group", F.size("vector")).alias("space")
    return distinct_df.select(
        "node", namespace, F.posexplode_outer(quantize("vector")).alias("table", "cell")
    ).select("node", "table", F.xxhash64("space", "table", "cell").alias("bucket"))


def _non_singleton_bucket_members(
    distinct_df: DataFrame, family: HashFamily, block_vectors: int
) -> DataFrame:
    """Return the `_assign_buckets` rows of non-singleton buckets, with each bucket's number of `blocks`.

    The keys are shuffled once for a window count. Skewed buckets (two or more blocks) are detected
    beforehand by sampling, and their members stay distributed across all tasks. Sampling only affects
    how buckets are split, never which vectors are compared.
    """
    stride = math.ceil(block_vectors / SAMPLES_PER_BLOCK)
    sample_df = distinct_df.filter(
        F.pmod(F.xxhash64(F.lit("sample"), "node"), F.lit(stride)) == 0
    )
    sample_counts = (
        _assign_buckets(sample_df, family)
        .groupBy("bucket")
        .count()
        .filter(F.col("count") >= 2 * SAMPLES_PER_BLOCK)
    )
    skewed_buckets = materialize(
        sample_counts.select("bucket", (F.col("count") * stride).alias("estimate"))
    )
    members = _assign_buckets(distinct_df, family).join(
        skewed_buckets, "bucket", "left"
    )
    bucket_window = Window.partitionBy(
        "bucket", F.when(F.isnotnull("estimate"), F.col("node"))
    )
    return (
        members.withColumn(
            "size", F.coalesce("estimate", F.count("*").over(bucket_window))
        )
        .filter(F.col("size") > 1)
        .select(
            "node",
            "table",
            "bucket",
            F.ceil(F.col("size") / block_vectors).alias("blocks"),
        )
    )


def _assign_tiles(
    distinct_df: DataFrame, family: HashFamily, block_vectors: int
) -> DataFrame:
    """Replicate each vector to all of its tiles. `share` groups the tiles verified in one UDF call."""
    members = materialize(
        _non_singleton_bucket_members(distinct_df, family, block_vectors)
    )
    num_blocks = F.col("blocks")
    total_rows = members.agg(F.sum(num_blocks)).first()[0] or 1
    num_groups = math.ceil(total_rows / (BLOCKS_PER_GROUP * block_vectors))
    return (
        members.join(distinct_df.select("node", "vector", "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("share", F.pmod(F.xxhash64(*TILE_KEY), F.lit(num_groups)))
        .select("share", *TILE_KEY, "table", "block", "node", "copies", "vector")
    )


def _find_new_pairs(
    unit_vectors: np.ndarray,
    block_ids: np.ndarray,
    earlier_buckets: np.ndarray,
    is_diagonal: bool,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's matching pairs, excluding those already counted in an earlier hash table."""
    if is_diagonal:
        left, right = np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine)
        left, right = left[left < right], right[left < right]
    else:
        split_index = np.count_nonzero(block_ids == block_ids[0])
        left, right = np.nonzero(
            unit_vectors[:split_index] @ unit_vectors[split_index:].T >= min_cosine
        )
        right += split_index
    for buckets in earlier_buckets.T:
        if not len(left):
            break
        is_new = buckets[left] != buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_tile_candidates(
    tiles: DataFrame, family: HashFamily, min_cosine: float
) -> DataFrame:
    """Verify each tile's candidate pairs by exact cosine similarity.

    Return one row for each tile in which node `a` has new neighbors, with their count (`partners`)
    and the representative `b` of its connected component within the tile.
    """

    def verify_group(tile_group: pa.Table) -> pa.Table:
        tile_group = tile_group.sort_by(
            [(name, "ascending") for name in (*TILE_KEY, "block", "node")]
        )
        tile_keys = np.column_stack([tile_group[name].to_numpy() for name in TILE_KEY])
        table_ids, block_ids, node_ids, copies = (
            tile_group[name].to_numpy() for name in ("table", "block", "node", "copies")
        )
        representatives = node_ids.copy()
        neighbor_counts = np.zeros(len(node_ids), np.int64)
        for row_indices, unit_vectors in _unit_matrices(
            tile_group["vector"].combine_chunks()
        ):
            buckets = family.buckets(unit_vectors)
            tile_boundaries = (
                np.flatnonzero(np.diff(tile_keys[row_indices], axis=0).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *tile_boundaries, len(row_indices)]):
                tile_rows = row_indices[start:stop]
                _, low, high = tile_keys[tile_rows[0]]
                earlier_buckets = buckets[start:stop, : table_ids[tile_rows[0]]]
                left, right = _find_new_pairs(
                    unit_vectors[start:stop],
                    block_ids[tile_rows],
                    earlier_buckets,
                    low == high,
                    min_cosine,
                )
                if len(left):
                    np.add.at(
                        neighbor_counts, tile_rows[left], copies[tile_rows[right]]
                    )
                    np.add.at(
                        neighbor_counts, tile_rows[right], copies[tile_rows[left]]
                    )
                    representatives[tile_rows] = node_ids[
                        tile_rows[min_component_labels(left, right, len(tile_rows))]
                    ]
        return pa.table(
            {"a": node_ids, "b": representatives, "partners": neighbor_counts}
        ).filter(neighbor_counts > 0)

    return (
        repartition_by_keys(tiles, "share")
        .groupBy("share")
        .applyInArrow(verify_group, "a bigint, b bigint, partners bigint")
    )


def cluster_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    family: HashFamily | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` for each input row (`vec_id`, `embedding`).

    Two rows match if they share a bucket and their cosine similarity, in double precision, is at least
    `min_cosine`. `n_links` counts the other rows that match directly, and `component_id` is the smallest
    id in the row's connected component, including its own. If `within` is set, only rows with the same
    value in that column are compared.

    A row has no matches if that value is null, or its vector is null, empty, all zeros, or contains a
    null, NaN or infinite element. Vectors of different dimensions never match. Duplicate rows count as
    separate vectors. A row with a null id can match but never supplies the component id. Other columns
    are ignored, and empty input produces empty output.
    """
    family = family or build_hash_family(min_cosine)
    group_key = F.col(within) if within else F.lit(0)
    input_df = vectors.select(
        "vec_id", group_key.alias("group"), F.col("embedding").alias("vector")
    )
    is_valid = F.coalesce(
        F.isnotnull("group") & _is_finite_nonzero(F.col("vector")), F.lit(False)
    )
    content_hash = F.array(
        *[F.xxhash64(F.lit(seed), "group", "vector") for seed in (0, 1)]
    ).alias("content")

    distinct_df = materialize(
        input_df.filter(is_valid)
        .groupBy("group", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("*", content_hash, F.monotonically_increasing_id().alias("node"))
    )
    edges = materialize(
        _verify_tile_candidates(
            _assign_tiles(distinct_df, family, block_vectors), family, min_cosine
        )
    )
    neighbor_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    components = (
        with_component_id(distinct_df.select("node", "id", "content", "copies"), edges)
        .join(neighbor_counts, "node", "left")
        .select("content", n_links.alias("n_links"), "component_id")
    )
    clustered_df = join_summary(
        input_df.filter(is_valid).select("vec_id", content_hash),
        components,
        ["content"],
    ).drop("content")
    return clustered_df.union(
        input_df.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    )
