"""Joins for nullable or skewed keys.

Nothing in this package forces a broadcast. Spark broadcasts a side only if its size is below
the session's threshold, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.session import get_fixed_partition_count
from vehiclepaths.workspace import materialize

PAIRS_PER_SHARD = 1_000_000


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for compute-intensive work on small inputs.

    Adaptive query execution (AQE) coalesces partitions by byte size. An explicit count prevents that.
    """
    return rows.repartition(get_fixed_partition_count(rows.sparkSession), *keys)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` with a `summary` that was just aggregated by `keys`.

    AQE optimizes a skewed join only if both sides come directly from a shuffle, but the aggregate
    is already partitioned by the join keys. Rebalancing the summary reintroduces that shuffle.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_shard: int = PAIRS_PER_SHARD,
) -> DataFrame:
    """Perform a many-to-many inner join, salting each key according to its output row count.

    AQE only sees a join's input size in bytes, so it misses keys with few rows but high fan-out.
    For these keys, left rows are salted into shards and right rows are replicated to every
    shard. All other keys use a single shard with no replication.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    shards_per_key = tagged_keys.groupBy(keys).agg(
        F.least(left_count, F.ceil(left_count / pairs_per_shard * right_count)).alias(
            "_shards"
        )
    )
    hot_keys = materialize(shards_per_key.filter(F.col("_shards") > 1))
    shard_count = F.coalesce("_shards", F.lit(1))
    salted = left.join(hot_keys, keys, "left").select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), shard_count).alias("_shard")
    )
    replicated = right.join(hot_keys, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), shard_count - 1)).alias("_shard")
    )
    join_keys = [*keys, "_shard"]
    return (
        repartition_by_keys(salted, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop("_shard")
    )
