"""Render paths as GeoJSON Features and FeatureCollections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MIN_DRAWABLE_POINTS
from vehiclepaths.functions import arrays, geojson, points


def drop_zero_points(paths: DataFrame) -> DataFrame:
    """Remove points with a zero coordinate and record their count in `dropped_points`."""
    dropped_count = (F.size("coordinates") - F.size("_kept")).cast("bigint")
    return (
        paths.withColumn(
            "_kept", arrays.once(points.filter_drawable(F.col("coordinates")))
        )
        .withColumns({"dropped_points": dropped_count, "coordinates": F.col("_kept")})
        .drop("_kept")
    )


def filter_drawable_paths(
    paths: DataFrame, min_points: int = MIN_DRAWABLE_POINTS
) -> DataFrame:
    """Return cleaned paths that still have enough points to be animated."""
    return drop_zero_points(paths).filter(F.size("coordinates") >= min_points)


def build_map_features(
    paths: DataFrame, min_points: int = MIN_DRAWABLE_POINTS
) -> DataFrame:
    """Return drawable paths with a GeoJSON `feature` column for map responses."""
    properties = F.struct(
        "agency_id",
        "route_id",
        "vehicle_id",
        geojson.run_label().alias("run_id"),
        F.col("local_date").cast("string").alias("local_iso_date"),
    )
    positions = geojson.format_positions(F.col("coordinates"), on_ground=True)
    return filter_drawable_paths(paths, min_points).withColumn(
        "feature", geojson.line_feature(positions, properties)
    )


def build_export_features(paths: DataFrame) -> DataFrame:
    """Return all paths, without cleaning, with a GeoJSON `feature` column for file exports."""
    properties = F.struct(
        F.col("vehicle_id").alias("id"),
        "agency_id",
        F.col("local_date").cast("string").alias("local_date"),
        "route_id",
        geojson.run_label().alias("run_id"),
    )
    positions = geojson.format_positions(F.col("coordinates"))
    return paths.withColumn("feature", geojson.line_feature(positions, properties))


def collect_features(selections: DataFrame, features: DataFrame) -> DataFrame:
    """Build one `geojson` FeatureCollection per `selection`, empty if it has no features.

    Each collection is a single value and must fit in memory. For arbitrarily large selections,
    stream the features to files with `sources.geojson_files.write_feature_collections`.
    """
    collected = features.groupBy("selection").agg(
        F.count("*").alias("feature_count"),
        F.sum(F.size("coordinates")).alias("point_count"),
        F.sort_array(F.collect_list("feature")).alias("features"),
    )
    # Prevent a broadcast join: the serialized GeoJSON is far larger than Spark estimates from the input.
    return selections.join(collected.hint("merge"), "selection", "left").select(
        "selection.*",
        F.coalesce("feature_count", F.lit(0)).alias("feature_count"),
        F.coalesce("point_count", F.lit(0)).alias("point_count"),
        geojson.feature_collection(F.col("features")).alias("geojson"),
    )
