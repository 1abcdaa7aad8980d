"""Queries that select stored paths and serve them as GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.functions import geojson
from vehiclepaths.jobs import chains, maps, viewports
from vehiclepaths.operators import features, lookup, paths
from vehiclepaths.schemas import AGENCY_DATE_KEY, PATH_COLUMNS, PATH_KEY, VEHICLE_KEY
from vehiclepaths.sources.path_store import path_table, read_paths
from vehiclepaths.sources.tables import load
from vehiclepaths.workspace import new_folder


def _load_map_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.map_selections(load(spark, data_dir, "read_requests"))


def _load_map_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        load(spark, data_dir, table)
        for table in ("read_requests", "open_paths", "archived_paths", "routes")
    ]


def _round_trip_archive(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    archive_table = path_table(spark, new_folder(spark, "paths"), file_format)
    archive_table.append(load(spark, data_dir, "archived_paths"))
    return read_paths(spark, archive_table.path, file_format).select(*PATH_COLUMNS)


def _label_columns() -> list[Column]:
    return [
        geojson.run_label().alias("run_id"),
        F.col("local_date").cast("string").alias("local_iso_date"),
    ]


def _positions_column() -> Column:
    return geojson.positions(F.col("coordinates")).alias("positions")


def path_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as JSON Lines partitioned by agency and date, then read it back with the fixed schema."""
    return _round_trip_archive(spark, data_dir, "json")


def active_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open paths of every agency whose live map was requested."""
    return lookup.select_live_paths(
        _load_map_selections(spark, data_dir), load(spark, data_dir, "open_paths")
    ).select(*PATH_COLUMNS)


def paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived paths on cataloged routes for each requested agency and day."""
    archive = load(spark, data_dir, "archived_paths")
    routes = load(spark, data_dir, "routes")
    agency_days = _load_map_selections(spark, data_dir).filter(
        F.col("selection.route_id").isNull()
    )
    return lookup.select_archived_paths(agency_days, archive, routes).select(
        *PATH_COLUMNS
    )


def paths_by_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived paths for each requested route and day."""
    archive = load(spark, data_dir, "archived_paths")
    routes = load(spark, data_dir, "routes")
    route_days = _load_map_selections(spark, data_dir).filter(
        F.col("selection.route_id").isNotNull()
    )
    return lookup.select_archived_paths(route_days, archive, routes).select(
        *PATH_COLUMNS
    )


def paths_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the archived paths that match each distinct export request."""
    selections = lookup.export_selections(load(spark, data_dir, "export_requests"))
    return lookup.select_export_paths(
        selections, load(spark, data_dir, "archived_paths")
    ).select("selection.*", "path_id")


def paths_in_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive by tile and hour, and find the trips inside each requested viewport."""
    index = viewports.ViewportIndex(spark, new_folder(spark, "viewport-index"))
    index.build(load(spark, data_dir, "archived_paths"))
    return index.views(load(spark, data_dir, "viewport_requests"))


def path_coordinate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived path's GeoJSON positions, excluding points with a zero coordinate."""
    cleaned = features.drop_zero_points(load(spark, data_dir, "archived_paths"))
    return cleaned.select("path_id", "dropped_points", _positions_column())


def min_points_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and point count of each archived path that has enough points to be drawn."""
    drawable = features.filter_drawable_paths(load(spark, data_dir, "archived_paths"))
    return drawable.select(
        "path_id", F.size("coordinates").cast("bigint").alias("point_count")
    )


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full archive as one cleaned Feature per line and return the features."""
    path_features = maps.write_feature_lines(
        load(spark, data_dir, "archived_paths"), new_folder(spark, "features")
    )
    return path_features.select(
        "path_id",
        "agency_id",
        "route_id",
        "vehicle_id",
        *_label_columns(),
        "dropped_points",
        _positions_column(),
        "feature",
    )


def feature_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one uncleaned FeatureCollection per distinct export request, empty if no path matches."""
    selections = lookup.export_selections(load(spark, data_dir, "export_requests"))
    matched_paths = lookup.select_export_paths(
        selections, load(spark, data_dir, "archived_paths")
    )
    return features.collect_features(
        selections, features.build_export_features(matched_paths)
    )


def geojson_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every distinct map request with a FeatureCollection."""
    return maps.build_map_responses(*_load_map_tables(spark, data_dir))


def geojson_query_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every distinct map request with a FeatureCollection file, which may be of any size."""
    return maps.write_map_responses(
        *_load_map_tables(spark, data_dir), new_folder(spark, "answers")
    )


def geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the archive by agency and date, then write a GeoJSON file per distinct export request."""
    requests = load(spark, data_dir, "export_requests")
    archive = _round_trip_archive(spark, data_dir, "parquet")
    return maps.export(requests, archive, new_folder(spark, "geojson")).drop(
        "vehicle_count"
    )


def pings_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one GeoJSON Feature per path directly from the landed pings."""
    path_features = features.build_export_features(
        paths.gap_paths(load(spark, data_dir, "pings"))
    )
    return path_features.select(
        *PATH_KEY, "local_date", "first_ts", "latest_ts", "feature"
    )


def feed_to_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based pipeline from raw responses to a map file per agency and day."""
    snapshots = load(spark, data_dir, "vehicle_snapshots")
    agencies = load(spark, data_dir, "agencies")
    files = chains.feed_to_day_maps(snapshots, agencies, new_folder(spark, "day-maps"))
    return files.select(
        *AGENCY_DATE_KEY,
        "file_name",
        "feature_count",
        "point_count",
        "vehicle_count",
        "min_ts",
        "max_ts",
    )


def feed_to_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue-based pipeline from raw responses to a live map per agency."""
    snapshots = load(spark, data_dir, "vehicle_snapshots")
    agencies = load(spark, data_dir, "agencies")
    live_paths = chains.feed_to_live_maps(
        snapshots, agencies, new_folder(spark, "live-maps")
    )
    return live_paths.select(
        *VEHICLE_KEY, "route_id", *_label_columns(), _positions_column()
    )
