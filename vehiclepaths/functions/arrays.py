"""Array expressions for processing each path within its row, avoiding a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Wrap `value` so that a select evaluates it only once per row.

    Predicate pushdown inlines a column's expression into every filter pushed past it. Catalyst cannot
    push these filters past a generator, so a one-element explode avoids recomputing expensive expressions.
    """
    return F.explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which can then reference it inside lambdas."""
    return F.transform(F.array(value), func)[0]


def last(items: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return F.get(items, F.size(items) - 1)


def without_first(items: Column) -> Column:
    return F.slice(items, 2, F.size(items))


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def running_totals(values: Column) -> Column:
    """Compute the prefix sums of an array of doubles.

    Uses a Hillis-Steele scan, adding partial sums at offsets 1, 2, 4, ... in O(n log n).
    Appending one total at a time would copy the array n times.
    """
    max_power = F.floor(F.log2(F.greatest(F.size(values) - 1, F.lit(1)))).cast("int")
    offsets = F.transform(
        F.sequence(F.lit(0), max_power), lambda power: F.pow(2, power).cast("int")
    )
    return F.aggregate(
        offsets,
        values,
        lambda sums, offset: F.transform(
            sums,
            lambda value, i: value + F.coalesce(F.get(sums, i - offset), F.lit(0.0)),
        ),
    )


def split_runs(items: Column, same_run: Callable[[Column, Column], Column]) -> Column:
    """Split an array into maximal runs whose adjacent elements satisfy `same_run(previous, current)`.

    `items` is evaluated many times, so pass a column reference rather than a computed expression.
    """
    start_indices = F.array_compact(
        F.transform(
            items,
            lambda item, i: F.when((i == 0) | ~same_run(F.get(items, i - 1), item), i),
        )
    )
    return bind(
        start_indices,
        lambda starts: F.transform(
            starts,
            lambda start, run_index: F.slice(
                items,
                start + 1,
                F.coalesce(F.get(starts, run_index + 1), F.size(items)) - start,
            ),
        ),
    )
