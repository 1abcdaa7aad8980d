"""Select trips for model training and define the holdout dates for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.operators import tracks

MIN_TRACK_POINTS = 10
HELD_OUT_DAYS = 4


def filter_usable_trips(paths: DataFrame) -> DataFrame:
    """Keep paths whose `track` has enough points to be treated as a full trip for prediction."""
    return tracks.with_track(paths, MIN_TRACK_POINTS)


def filter_moving_trips(paths: DataFrame) -> DataFrame:
    """Keep paths whose `track` has at least two points, enough to compute speed and direction."""
    return tracks.with_track(paths, min_points=2)


def is_held_out(paths: DataFrame, days: int = HELD_OUT_DAYS) -> Column:
    """Return whether a row's `local_date` is one of the archive's latest `days` dates.

    A temporal split evaluates the model on later data and keeps duplicate trips from leaking across the split.
    """
    holdout_dates = (
        paths.select("local_date").distinct().orderBy(F.desc("local_date")).take(days)
    )
    return F.col("local_date").isin([row.local_date for row in holdout_dates])
