"""Ordered per-key window operations that stay parallel under data skew.

A window partitioned by vehicle would send all rows for a placeholder id, shared by entire fleets,
to one task. These operators count rows per key first and use a plain window only for small keys.
A *hot* key is split into time blocks, with shorter blocks for higher row rates. Its window runs
within each block, and a second window over per-block summaries propagates state across boundaries.

The input is scanned more than once, so materialize it if it is expensive to compute. `time` is in
epoch seconds and must be non-decreasing in `order`. Null keys are treated like any other value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vehiclepaths.defaults import HOUR_S
from vehiclepaths.operators.joins import null_safe_join
from vehiclepaths.workspace import cached, materialize

ROWS_PER_WINDOW = 250_000

_LOOKBACKS_PER_BLOCK = 12
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Build a window spec for the output of `_repartition_with_hash`."""
    return Window.partitionBy("_hash", *keys).orderBy(*order)


def _repartition_with_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and add their `_hash`, since Spark sorts fastest on a high-cardinality numeric key."""
    return rows.repartition(*keys).withColumn("_hash", F.xxhash64(*keys))


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[f"_block.{key}" for key in keys]).orderBy(
        "_block.block_no"
    )


def _apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    time: Column,
    transform_small_keys: Callable[[DataFrame], DataFrame],
    transform_hot_keys: Callable[[DataFrame], DataFrame],
    added_columns: Sequence[str],
) -> DataFrame:
    """Compute `added_columns`, partitioning small keys by `keys` and hot keys by `_block`."""
    output_columns = [*rows.columns, *added_columns]
    hot_keys = (
        rows.groupBy(*keys, F.floor(time / HOUR_S))
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("_rows"),
            F.ceil(HOUR_S * ROWS_PER_WINDOW / F.max("count")).alias("_width_s"),
        )
        .filter(F.col("_rows") > ROWS_PER_WINDOW)
    )
    with cached(hot_keys) as cached_hot_keys:
        if cached_hot_keys.isEmpty():
            return transform_small_keys(_repartition_with_hash(rows, keys)).select(
                output_columns
            )
        block_widths = materialize(cached_hot_keys)
    # Struct equality treats null fields as equal, so this column works as a null-safe join key.
    block_key = F.struct(*keys, F.floor(time / F.col("_width_s")).alias("block_no"))
    hot_key_rows = _repartition_with_hash(
        null_safe_join(rows, block_widths, keys).withColumn("_block", block_key),
        ["_block"],
    )
    small_key_rows = _repartition_with_hash(
        null_safe_join(rows, block_widths, keys, "left_anti"), keys
    )
    return (
        transform_small_keys(small_key_rows)
        .select(output_columns)
        .unionByName(transform_hot_keys(hot_key_rows).select(output_columns))
    )


def with_neighbors(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: Column,
    value: Column,
) -> DataFrame:
    """Add `previous` and `following`: the nearest non-null `value` before and after each row within its key."""

    def lag_and_lead(
        window: WindowSpec, lag_column: str = "_value", lead_column: str = "_value"
    ) -> tuple[Column, Column]:
        return F.expr(f"lag({lag_column}) ignore nulls").over(window), F.expr(
            f"lead({lead_column}) ignore nulls"
        ).over(window)

    def apply_window(
        partitioned: DataFrame, partition_keys: Sequence[str] = keys
    ) -> DataFrame:
        previous, following = lag_and_lead(_window(partition_keys, order))
        return partitioned.withColumn("_value", value).withColumns(
            {"previous": previous, "following": following}
        )

    def apply_across_blocks(blocks: DataFrame) -> DataFrame:
        sort_key = F.when(value.isNotNull(), F.struct(*order))
        previous, following = lag_and_lead(_cross_block_window(keys), "_last", "_first")
        boundary_values = (
            blocks.groupBy("_block")
            .agg(
                F.min_by(value, sort_key).alias("_first"),
                F.max_by(value, sort_key).alias("_last"),
            )
            .select("_block", previous.alias("_before"), following.alias("_after"))
        )
        return (
            apply_window(blocks, ["_block"])
            .join(boundary_values, "_block")
            .withColumn("previous", F.coalesce("previous", "_before"))
            .withColumn("following", F.coalesce("following", "_after"))
        )

    return _apply_with_skew_handling(
        rows, keys, time, apply_window, apply_across_blocks, ["previous", "following"]
    )


def number_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: Column,
    value: Column,
    breaks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each key's rows into segments wherever `breaks(previous value, value)` is true.

    Adds `segment_no`, starting at 1 per key, and `is_last` for the key's final segment. `value` must not be null.
    """
    segment_no = F.col("segment_no")

    def apply_window(
        partitioned: DataFrame, partition_keys: Sequence[str] = keys
    ) -> DataFrame:
        window = _window(partition_keys, order)
        segment_count = F.count_if(
            F.col("_previous").isNull() | breaks(F.col("_previous"), value)
        )
        return partitioned.withColumn(
            "_previous", F.lag(value).over(window)
        ).withColumns(
            {
                "segment_no": segment_count.over(window.rowsBetween(*_RUNNING_FRAME)),
                "_last_no": segment_count.over(window.rowsBetween(*_UNBOUNDED_FRAME)),
            }
        )

    def apply_across_blocks(blocks: DataFrame) -> DataFrame:
        numbered = apply_window(blocks, ["_block"]).drop("_last_no")
        window = _cross_block_window(keys)
        is_continuation = F.col("_before").isNotNull() & ~breaks(
            F.col("_before"), F.col("_first")
        )
        segment_count = F.sum(F.col("_segments") - is_continuation.cast("int"))
        offsets = (
            numbered.groupBy("_block")
            .agg(
                F.min_by(value, F.struct(*order)).alias("_first"),
                F.max_by(value, F.struct(*order)).alias("_last"),
                F.max(segment_no).alias("_segments"),
            )
            .withColumn("_before", F.lag("_last").over(window))
            .select(
                "_block",
                (
                    segment_count.over(window.rowsBetween(*_RUNNING_FRAME))
                    - F.col("_segments")
                ).alias("_offset"),
                segment_count.over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias(
                    "_last_no"
                ),
            )
        )
        return numbered.join(offsets, "_block").withColumn(
            "segment_no", segment_no + F.col("_offset")
        )

    segments = _apply_with_skew_handling(
        rows, keys, time, apply_window, apply_across_blocks, ["segment_no", "_last_no"]
    )
    return segments.withColumn("is_last", segment_no == F.col("_last_no")).drop(
        "_last_no"
    )


def with_bounded_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: Column,
    value: Column,
    reach_s: int,
) -> DataFrame:
    """Add `previous`, the lagged `value` per key. It may be null if that row is more than `reach_s` seconds older.

    A bounded lookback needs no key counts or block summaries. All keys are split into time blocks,
    and rows near the end of a block are replicated into the next.
    """
    block_width_s = _LOOKBACKS_PER_BLOCK * reach_s
    source_block_no = F.floor(time / block_width_s)
    block_keys = [*keys, "_block_no"]
    replicated = rows.withColumn(
        "_block_no",
        F.explode(
            F.sequence(source_block_no, F.floor((time + reach_s) / block_width_s))
        ),
    )
    return (
        _repartition_with_hash(replicated, block_keys)
        .withColumn("previous", F.lag(value).over(_window(block_keys, order)))
        .filter(F.col("_block_no") == source_block_no)
        .select(*rows.columns, "previous")
    )
