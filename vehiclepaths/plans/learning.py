"""Queries that fit models on the archive. Its latest days are held out from training and used for prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.jobs import maps
from vehiclepaths.models import (
    anomalies,
    assignments,
    shared_ids,
    streets,
    timetable,
    travel_times,
    variants,
)
from vehiclepaths.models.trips import (
    is_held_out,
    filter_moving_trips,
    filter_usable_trips,
)
from vehiclepaths.sources.tables import load
from vehiclepaths.workspace import new_folder


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_trips(load(spark, data_dir, "archived_paths"))


def _load_train_test_split(
    spark: SparkSession, data_dir: str, needs_run: bool
) -> tuple[DataFrame, DataFrame]:
    is_test = is_held_out(load(spark, data_dir, "archived_paths"))
    trips = _load_trips(spark, data_dir)
    if needs_run:
        trips = trips.filter(F.col("run_id").isNotNull())
    return trips.filter(~is_test), trips.filter(is_test)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each held-out trip."""
    return travel_times.predict_durations(
        *_load_train_test_split(spark, data_dir, needs_run=True)
    )


def arrival_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual seconds remaining at each point of each held-out trip."""
    return travel_times.predict_arrivals(
        *_load_train_test_split(spark, data_dir, needs_run=True)
    )


def route_from_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out trip's stored and predicted route. A confident mismatch indicates a mislabeled trip."""
    return assignments.predict_routes(
        *_load_train_test_split(spark, data_dir, needs_run=False)
    )


def missing_run_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the run for trips with a null `run_id` and, for validation, for held-out trips."""
    train_trips, test_trips = _load_train_test_split(spark, data_dir, needs_run=True)
    unlabeled_trips = _load_trips(spark, data_dir).filter(F.col("run_id").isNull())
    predictions = assignments.predict_runs(
        train_trips, test_trips.unionByName(unlabeled_trips)
    )
    return predictions.select("path_id", "run_id", "predicted_run_id")


def route_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each route's trips into directions, branches and short turns."""
    return variants.cluster_variants(_load_trips(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a centerline for each route and run, and export one GeoJSON file per agency."""
    return maps.write_route_shapes(
        load(spark, data_dir, "archived_paths"), new_folder(spark, "shapes")
    )


def observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each run's stop sequence and typical stop times."""
    return timetable.infer_timetable(
        filter_moving_trips(load(spark, data_dir, "archived_paths"))
    )


def path_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trip's shape, speed and dwells are for its route and time of day."""
    return anomalies.score_paths(load(spark, data_dir, "archived_paths"))


def path_map_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each trip to its agency's street network, filling in the turns between pings."""
    return streets.match_to_streets(load(spark, data_dir, "archived_paths"))


def shared_id_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a path per physical vehicle for IDs shared by multiple vehicles."""
    return shared_ids.split_shared_id_paths(load(spark, data_dir, "pings"))
