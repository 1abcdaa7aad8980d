"""Per-group reductions that use map-side partial aggregation to avoid collecting a group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _select_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in keys and name not in order
    ]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order, *other_columns)).alias("_picked"), *count_exprs
    )
    return aggregated.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns],
        *([count_as] if count_as else []),
    )


def first_per(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep each group's first row by `order`, optionally with the group's row count.

    Spark sorts by `keys` for this aggregation, which is fastest with the highest-cardinality key first.
    """
    return _select_per_group(df, keys, order, F.min, count_as)


def last_per(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep each group's last row by `order`."""
    return _select_per_group(df, keys, order, F.max, None)


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    count_as: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value` for each group.

    Uses a histogram, so cost scales with the number of distinct values rather than the row count.
    Intended for low-cardinality values such as whole seconds. `weight` is an optional frequency column.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    histogram = (
        df.groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count("*")).alias("_rows"))
        .withColumns(
            {
                "_up_to": F.sum("_rows").over(running_window),
                "_all": F.sum("_rows").over(group_window),
            }
        )
    )
    return histogram.groupBy(*keys).agg(
        F.sum("_rows").alias(count_as),
        *[
            F.min(
                F.when(
                    F.col("_up_to") * 100 >= F.col("_all") * percentile, F.col(value)
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )


def rollup_grain() -> Column:
    """Return the aggregation grain for each row of `rollup("agency_id", "route_id", "local_date")`."""
    grain_names = F.array(*map(F.lit, ("route_day", "route", "agency", "total")))
    return F.get(grain_names, F.bit_count(F.grouping_id())).alias("grain")
