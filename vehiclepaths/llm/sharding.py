"""Assign rows to size-limited shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows that share a hash prefix. Starting from a single bucket, each oversized bucket
is split on the next hash bit. Shards are named after their prefix, so a row's shard can be derived
from its hash, and shards that still fit the limit are preserved as the corpus grows.

Buckets are computed from hashes and sizes only. Rows are then joined to a bucket directory on the
leading bits of their hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.llm.sampling import POSITION_BITS, random_position
from vehiclepaths.llm.text import null_to_empty
from vehiclepaths.workspace import materialize, materialize_counted

MAX_SHARD_BYTES = 32 << 20
BITS_PER_PASS = 12
# Broadcast the bucket directory up to this many entries (about 80 bytes each); above that, use a shuffle join.
MAX_BROADCAST_ENTRIES = 3_000_000


def text_bytes() -> Column:
    """Return the default document size: the UTF-8 byte length of its text plus one terminator byte."""
    return F.octet_length(null_to_empty(F.col("text"))).cast("bigint") + 1


def _hash_prefix(bits: Column | str, depth: Column | int) -> Column:
    return F.call_function("shiftright", bits, POSITION_BITS - F.lit(depth))


def _split_buckets(row_sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Compute the buckets at `depths`, assuming all shallower buckets for these rows were split.

    One aggregation covers all these depths: a bucket exists if and only if its parent `splits`.
    """
    agg_exprs = [F.sum("bytes").alias("bytes"), F.max("largest").alias("largest")]
    agg_exprs += [F.min("low").alias("low"), F.max("high").alias("high")]
    parent = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(parent) > max_bytes) & (
        F.min("low").over(parent) < F.max("high").over(parent)
    )
    return (
        row_sizes.withColumns(
            {"largest": F.col("bytes"), "low": F.col("hash"), "high": F.col("hash")}
        )
        .groupBy(_hash_prefix("hash", depths[-1]))
        .agg(*agg_exprs)
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .groupBy("depth", _hash_prefix("low", F.col("depth")).alias("prefix"))
        .agg(*agg_exprs)
        .withColumn("exists", (F.col("depth") == 0) | parent_splits)
        .filter(F.col("exists"))
        .withColumn(
            "splits", (F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))
        )
        .select("depth", "prefix", "bytes", "largest", "splits")
    )


def _build_buckets(
    row_sizes: DataFrame, expected_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets until each fits or holds a single hash. Later passes only process rows in oversized buckets."""
    depths = range(expected_depth + 1)
    leaf_buckets = []
    while True:
        needs_split = F.col("splits") & (F.col("depth") == depths[-1])
        buckets, oversized_count = materialize_counted(
            _split_buckets(row_sizes, depths, max_bytes), needs_split
        )
        leaf_buckets.append(buckets.filter(~F.col("splits")).drop("splits"))
        if not oversized_count:
            return reduce(DataFrame.union, leaf_buckets)
        pending = buckets.filter(needs_split).select("prefix")
        row_sizes = materialize(
            row_sizes.join(
                pending,
                _hash_prefix("hash", depths[-1]) == F.col("prefix"),
                "left_semi",
            )
        )
        depths = range(depths.stop, min(depths.stop + BITS_PER_PASS, POSITION_BITS + 1))


def _build_bucket_directory(buckets: DataFrame, bits: int) -> DataFrame:
    """Map each `slot` (a hash prefix of length `bits`) to its bucket, or to the few deeper buckets that share it."""
    suffix_bits = F.lit(POSITION_BITS) - F.col("depth")
    start, end = (
        F.call_function("shiftleft", F.col("prefix") + offset, suffix_bits)
        for offset in (0, 1)
    )
    slots = F.explode(
        F.sequence(_hash_prefix(start, bits), _hash_prefix(end - 1, bits))
    )
    directory = (
        buckets.select(slots.alias("slot"), F.struct("*").alias("bucket"))
        .groupBy("slot")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    return (
        F.broadcast(directory)
        if 2**bits + buckets.count() <= MAX_BROADCAST_ENTRIES
        else directory
    )


def _assign_overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split rows with identical hashes into overflow pages, per input partition to avoid skewing a single task."""
    row_index = (
        F.row_number().over(Window.partitionBy("hash", "origin").orderBy("hash")) - 1
    )
    page = F.floor(
        row_index / F.greatest(F.floor(max_bytes / F.col("bucket.largest")), F.lit(1))
    )
    return rows.withColumn("shard", F.concat_ws("-", "shard", "origin", page))


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    size: Column | None = None,
    keys: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add or replace the `shard` column, set to `h` followed by the bucket's binary hash prefix.

    The total `size` (default: `text_bytes`) of a shard is at most `max_bytes`, unless a single row
    exceeds the limit, in which case it gets its own shard. Null keys are hashed like any other value,
    and a null size counts as 0. Rows with identical `keys` share a shard if they fit; otherwise they are
    split into overflow pages, named by appending the partition ID and page number to the bucket name.
    Empty input produces no shards.
    """
    row_hash = random_position(seed, *keys).alias("hash")
    size = text_bytes() if size is None else F.coalesce(size, F.lit(0)).cast("bigint")
    row_sizes = materialize(docs.select(row_hash, size.alias("bytes")))
    bits = (
        (row_sizes.agg(F.sum("bytes")).first()[0] or 0) // max_bytes
    ).bit_length() + 1
    buckets = _build_buckets(row_sizes, bits, max_bytes)

    matching_bucket = F.filter(
        "buckets", lambda bucket: bucket.prefix == _hash_prefix("hash", bucket.depth)
    )[0]
    rows = (
        docs.select(
            row_hash,
            F.spark_partition_id().alias("origin"),
            F.struct("*").alias("document"),
        )
        .join(
            _build_bucket_directory(buckets, bits),
            _hash_prefix("hash", bits) == F.col("slot"),
        )
        .withColumn("bucket", matching_bucket)
        .withColumn(
            "shard",
            F.concat(
                F.lit("h"),
                F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), F.lit("0")),
            ),
        )
    )
    if not buckets.filter(
        F.col("bytes") > F.greatest("largest", F.lit(max_bytes))
    ).isEmpty():
        is_overflow = F.col("bucket.bytes") > F.greatest(
            "bucket.largest", F.lit(max_bytes)
        )
        rows = rows.filter(~is_overflow).union(
            materialize(_assign_overflow_pages(rows.filter(is_overflow), max_bytes))
        )
    doc_columns = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    ]
    return rows.select(*doc_columns, "shard")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of `assign_shards` to a new directory, one Parquet file per shard, and read it back."""
    sharded_docs.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )
