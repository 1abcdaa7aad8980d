"""Deterministic hash-based sampling, so a retried task produces the same sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_BITS = 62
NUM_POSITIONS = 1 << POSITION_BITS


def random_position(seed: int, *keys: Column | str) -> Column:
    """Hash `keys` to an integer in [0, `NUM_POSITIONS`), uniformly distributed over distinct keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - POSITION_BITS)


def bounded_sample(
    df: DataFrame, max_rows: int, position: Column, *columns: Column | str
) -> DataFrame:
    """Select `columns` from the `max_rows` rows with the lowest `random_position`, in order, for model fitting.

    Each partition is first filtered by a position threshold, so little more than the sample is
    computed or shuffled, regardless of the number of partitions.
    """
    threshold = min(
        NUM_POSITIONS,
        NUM_POSITIONS * (max_rows + max_rows // 10 + 100) // max(df.count(), 1),
    )
    candidates = df.filter(position <= threshold).select(
        position.alias("position"), F.struct(*columns).alias("row")
    )
    return candidates.orderBy("position").limit(max_rows).select("row.*")
