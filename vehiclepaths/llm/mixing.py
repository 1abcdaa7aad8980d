"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

1. Each source's documents are randomly ordered and split into blocks. Its target is met by a number
   of full epochs plus a partial epoch that ends at the document boundary nearest the target.
   This determines the source's exact block quota.
2. The quotas are split recursively between the two halves of the output shard range. Each split is
   one multivariate hypergeometric draw, so shards have the same distribution as under a global
   shuffle of all blocks, and the quotas are met exactly.
3. Each shard takes a contiguous range of each source's permuted blocks and shuffles them locally.

Draws are seeded by their position in the tree, so tasks compute their shards without coordination
and results are deterministic. Only one row per source is ever collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vehiclepaths.llm.sampling import NUM_POSITIONS, random_position
from vehiclepaths.llm.text import word_count
from vehiclepaths.workspace import materialize

MAX_EPOCHS = 3
BLOCK_SIZE = 1 << 15
BLOCKS_PER_SHARD = 128
MAX_SOURCES = 100_000
SHARDS_PER_TASK = 256
# Each shard gets its own partition up to this limit. Beyond it, shards are assigned round-robin.
MAX_PARTITIONS = 200_000
# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_BLOCKS = 10**9


class MixResult(NamedTuple):
    """The per-source summary and sampled documents of a mix.

    `sources`: `source`, `source_size`, `weight`, `target` and its quota of `blocks`.

    `draws`: `shard`, `epoch` and the input row as the struct `document`, with one row each time it
    is sampled. Each partition holds complete shards, each in its shuffled order.
    """

    sources: DataFrame
    draws: DataFrame


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    limits = [Fraction(max_epochs) * size for size in sizes]
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_total = Fraction(total)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        targets[source] = min(
            limits[source], remaining_total * weights[source] / remaining_weight
        )
        remaining_total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def split_quotas(
    quotas: np.ndarray, shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with its per-source block offsets and block counts."""
    stack = [(0, shards, np.zeros_like(quotas), quotas)]
    while stack:
        start, end, offsets, counts = stack.pop()
        if end <= shard_range.start or start >= shard_range.stop:
            continue
        if end - start == 1:
            yield start, offsets, counts
            continue
        mid = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        left_counts = rng.multivariate_hypergeometric(
            counts, counts.sum() * (mid - start) // (end - start)
        )
        stack += [
            (mid, end, offsets + left_counts, counts - left_counts),
            (start, mid, offsets, left_counts),
        ]


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign every `block` in each source's quota to a `shard`."""
    if quotas.sum() >= MAX_BLOCKS:
        raise ValueError(
            f"The mix has {quotas.sum()} blocks; choose a larger block_size"
        )
    rng = np.random.default_rng(seed)
    shifts, initial_strides = rng.integers(np.maximum(quotas, 1), size=(2, len(quotas)))
    strides = np.array(
        [
            next(n for n in count(start) if math.gcd(n, q) == 1)
            for start, q in zip(initial_strides, quotas)
        ]
    )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, shards, shard_range, seed
            ):
                source_ids = np.repeat(np.arange(len(counts)), counts)
                slots = (
                    np.arange(counts.sum())
                    + (offsets + counts - counts.cumsum())[source_ids]
                )
                block_ids = (slots * strides[source_ids] + shifts[source_ids]) % quotas[
                    source_ids
                ]
                yield pa.record_batch(
                    {
                        "number": source_ids,
                        "block": block_ids,
                        "shard": np.full(len(block_ids), shard),
                    }
                )

    shard_ids = spark.range(shards, numPartitions=shards // SHARDS_PER_TASK + 1)
    return materialize(
        shard_ids.mapInArrow(assign_blocks, "number bigint, block bigint, shard bigint")
    )


def _with_source_values(
    rows: DataFrame, names: Sequence[str | None], **values: Sequence[int]
) -> DataFrame:
    """Add the source index (`number`) and per-source integer `values` to each row with a broadcast join."""
    columns = {
        name: pa.array(data, pa.int64())
        for name, data in {"number": range(len(names)), **values}.items()
    }
    lookup_df = rows.sparkSession.createDataFrame(
        pa.table({"name": pa.array(names, pa.string()), **columns})
    )
    return rows.join(F.broadcast(lookup_df), F.col("source").eqNullSafe(F.col("name")))


def _range_width(parts: int) -> int:
    """Return the width, rounded up, that splits the position space into `parts` ranges."""
    return -(-NUM_POSITIONS // parts)


def _find_cutoffs(doc_sizes: DataFrame) -> dict[int, int]:
    """Map each source `number` to the exclusive cutoff position whose cumulative size is nearest its `rest`.

    Sizes are aggregated into slices of `slice_width` positions, and only the slice where the running
    total reaches `rest` is summed per document. Each step sorts only about sqrt(n) of a source's n rows.
    """

    def sum_preceding_sizes(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("number").orderBy(order_col)
        ) - F.col("size")

    sliced_df = doc_sizes.withColumn("slice", F.expr("position div slice_width"))
    cutoff_slices = (
        sliced_df.groupBy("number", "rest", "slice")
        .agg(F.sum("size").alias("size"))
        .select(
            "number",
            "slice",
            "size",
            (F.col("rest") - sum_preceding_sizes("slice")).alias("missing"),
        )
        .filter(F.col("missing").between(1, F.col("size")))
        .drop("size")
    )
    is_past_cutoff = 2 * sum_preceding_sizes("position") + F.col("size") > 2 * F.col(
        "missing"
    )
    cutoffs = (
        sliced_df.join(F.broadcast(cutoff_slices), ["number", "slice"])
        .groupBy("number", "missing", "position")
        .agg(F.sum("size").alias("size"))
        .withColumn("left_out", F.when(is_past_cutoff, F.col("position")))
        .groupBy("number")
        .agg(F.coalesce(F.min("left_out"), F.max("position") + 1))
    )
    return dict(cutoffs.collect())


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    fraction: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    block_size: int = BLOCK_SIZE,
    shard_blocks: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents so that each `source` gets its weighted share of `fraction` of the corpus.

    `weights` is either a mapping by source name, defaulting to 0, or a sequence cycled over the sources
    in code point order. No document is sampled more than ceil(`max_epochs`) times, and each source
    ends within half a document of its target. `size` defaults to the word count. Blocks average
    `block_size`, and each shard holds at most `shard_blocks` blocks.

    Null is treated as a separate source and sorts last. Null text has size 0, and sources of size 0
    are not sampled. Rows with equal `identity` columns all count toward the size, and are included or
    excluded as one document. Long text is never truncated, other columns pass through, and empty input
    produces an empty mix. Raises `ValueError` if there are more than `MAX_SOURCES` sources.
    """
    source = F.col("source").cast("string")
    position = random_position(seed, *identity).alias("position")
    size = (
        word_count(F.col("text"))
        if size is None
        else F.coalesce(size, F.lit(0)).cast("bigint")
    )
    doc_sizes = materialize(docs.select(source, position, size.alias("size")))

    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    source_stats = source_stats.orderBy(F.asc_nulls_last("source")).take(
        MAX_SOURCES + 1
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    names = [row.source for row in source_stats]
    sizes = [row.size for row in source_stats]
    weights_by_name = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    weights = [weights_by_name.get(name, 0) for name in names]
    if min([fraction, max_epochs, *weights]) < 0:
        raise ValueError("Weights, fraction and max_epochs must not be negative")

    targets = compute_capped_targets(
        sizes, weights, Fraction(fraction) * sum(sizes), max_epochs
    )
    epoch_splits = [
        divmod(round(target), max(source_size, 1))
        for target, source_size in zip(targets, sizes)
    ]
    epochs = [full_epochs for full_epochs, _ in epoch_splits]
    remainders = [remainder for _, remainder in epoch_splits]
    slice_widths = [_range_width(math.isqrt(row.rows)) for row in source_stats]
    cutoffs_by_source = _find_cutoffs(
        _with_source_values(doc_sizes, names, rest=remainders, slice_width=slice_widths)
    )
    cutoffs = [cutoffs_by_source.get(source_id, 0) for source_id in range(len(names))]
    block_counts = [source_size // block_size + 1 for source_size in sizes]
    quotas = np.array(
        [
            e * n + math.ceil(Fraction(c, _range_width(n)))
            for e, n, c in zip(epochs, block_counts, cutoffs)
        ],
        np.int64,
    )
    shards = math.ceil(quotas.sum() / shard_blocks)

    rows = docs.select(source, position, F.struct("*").alias("document"))
    num_draws = F.col("epochs") + (F.col("position") < F.col("cutoff")).cast("int")
    draws = (
        _with_source_values(
            rows,
            names,
            epochs=epochs,
            cutoff=cutoffs,
            blocks=block_counts,
            width=list(map(_range_width, block_counts)),
        )
        .withColumn(
            "epoch",
            F.explode(F.when(num_draws > 0, F.sequence(F.lit(0), num_draws - 1))),
        )
        .withColumn("block", F.expr("epoch * blocks + position div width"))
        .join(
            _assign_blocks_to_shards(docs.sparkSession, quotas, shards, seed),
            ["number", "block"],
        )
        .repartitionById(
            min(max(shards, 1), MAX_PARTITIONS), F.col("shard").cast("int")
        )
        .sortWithinPartitions("shard", F.xxhash64("position", "epoch", "number"))
        .select("shard", "epoch", "document")
    )
    source_summary = {
        "source": pa.array(names, pa.string()),
        "source_size": np.array(sizes, np.int64),
        "weight": np.array(weights, np.float64),
        "target": np.array(targets, np.float64),
        "blocks": quotas,
    }
    return MixResult(docs.sparkSession.createDataFrame(pa.table(source_summary)), draws)
