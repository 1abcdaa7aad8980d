"""Predict trip duration before departure and remaining travel time en route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MINUTE_S
from vehiclepaths.functions import arrays, clock, geo, points
from vehiclepaths.functions.geo import DISTRICT_GRID, STREET_GRID
from vehiclepaths.models.medians import BackoffMedians
from vehiclepaths.schemas import ROUTE_KEY, RUN_KEY
from vehiclepaths.workspace import materialize

_START_CONTEXTS = ((*RUN_KEY, "district"), RUN_KEY, ROUTE_KEY, ("agency_id",))
_TRAFFIC_CONTEXTS = (("agency_id", "is_weekend", "hour"), ("hour",))
_PROGRESS_CONTEXTS = (
    (*RUN_KEY, "street", "stage"),
    (*RUN_KEY, "district"),
    (*RUN_KEY, "minute"),
    ("agency_id", "minute"),
)

# Bucket size for elapsed time, which distinguishes the start of a loop route from its end.
_STAGE_S = 10 * MINUTE_S


def _extract_start_features(trips: DataFrame) -> DataFrame:
    first_point = F.col("track")[0]
    return trips.select(
        "path_id",
        *RUN_KEY,
        geo.cell_id(first_point, DISTRICT_GRID).alias("district"),
        clock.is_weekend(first_point.ts).alias("is_weekend"),
        clock.local_hour(first_point.ts).alias("hour"),
        points.duration_s(F.col("track")).alias("actual_s"),
    )


def predict_durations(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict each trip's duration using only its assignment and first point.

    The prediction is the run's median duration from that starting location, scaled by a traffic
    factor for how much slower or faster the agency's trips typically are at that hour.
    """
    examples = materialize(_extract_start_features(training))
    baseline_model = BackoffMedians.fit(
        examples, _START_CONTEXTS, F.col("actual_s"), min_examples=3
    )
    percent_of_baseline = F.round(100 * F.col("actual_s") / F.col("usual_s"))
    baseline_predictions = baseline_model.predict(examples, "usual_s")
    traffic_model = BackoffMedians.fit(
        baseline_predictions, _TRAFFIC_CONTEXTS, percent_of_baseline, min_examples=20
    )
    return traffic_model.predict(
        baseline_model.predict(_extract_start_features(trips), "usual_s"), "percent"
    ).select(
        "path_id",
        "actual_s",
        (F.col("usual_s") * F.col("percent") / 100).alias("predicted_s"),
    )


def _extract_progress_features(trips: DataFrame) -> DataFrame:
    track, point = F.col("track"), F.col("point")
    elapsed_s = point.ts - F.col("first_ts")
    return (
        trips.withColumns({"first_ts": track[0].ts, "last_ts": arrays.last(track).ts})
        .withColumn("point", F.explode(F.slice(track, 1, F.size(track) - 1)))
        .select(
            "path_id",
            *RUN_KEY,
            "point.ts",
            geo.cell_id(point, STREET_GRID).alias("street"),
            geo.cell_id(point, DISTRICT_GRID).alias("district"),
            clock.bucket(elapsed_s, _STAGE_S).alias("stage"),
            clock.bucket(elapsed_s, MINUTE_S).alias("minute"),
            (F.col("last_ts") - point.ts).alias("actual_s"),
        )
    )


def predict_arrivals(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict the remaining travel time in seconds at every point of a trip except the last.

    The prediction is the median remaining time for that run and location. Outside the run's known
    streets, it falls back to the median remaining time after the same elapsed time.
    """
    model = BackoffMedians.fit(
        _extract_progress_features(training),
        _PROGRESS_CONTEXTS,
        F.col("actual_s"),
        min_examples=3,
    )
    predictions = model.predict(_extract_progress_features(trips), "predicted_s")
    return predictions.select(
        "path_id", "ts", "actual_s", F.col("predicted_s").cast("double")
    )
