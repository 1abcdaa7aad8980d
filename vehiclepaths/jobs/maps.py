"""Serve stored paths as GeoJSON map responses and file exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.jobs.routes import stored_catalog
from vehiclepaths.models.shapes import infer_center_lines
from vehiclepaths.models.trips import filter_moving_trips
from vehiclepaths.operators import features, lookup
from vehiclepaths.schemas import AGENCY_DATE_KEY
from vehiclepaths.sources import geojson_files
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.sources.path_store import PathStore
from vehiclepaths.workspace import materialize


def build_map_responses(
    requests: DataFrame, open_paths: DataFrame, archive: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build a FeatureCollection for each distinct (`agency_id`, `iso_date`, `route_id`) request.

    A request without a date selects the agency's open paths. A date selects that day's archived
    paths on catalogued routes, or on the requested route if one is given. Each response is a single
    value and must fit in memory; `write_map_responses` has no such limit.
    """
    selections = lookup.map_selections(requests)
    selected_paths = lookup.select_map_paths(selections, open_paths, archive, routes)
    return features.collect_features(
        selections, features.build_map_features(selected_paths)
    )


def write_map_responses(
    requests: DataFrame,
    open_paths: DataFrame,
    archive: DataFrame,
    routes: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Like `build_map_responses`, but write one file of any size per request. Returns each request with its `file_name`."""
    selections = lookup.map_selections(requests)
    map_features = features.build_map_features(
        lookup.select_map_paths(selections, open_paths, archive, routes)
    )
    file_name = geojson_files.encode_file_name(
        *[
            F.col(f"selection.{field}")
            for field in ("agency_id", "iso_date", "route_id")
        ]
    )
    geojson_files.write_feature_collections(
        selections, map_features, file_name, output_dir
    )
    return selections.select("selection.*", file_name.alias("file_name"))


def requested_features(
    open_paths: DataFrame,
    archive: DataFrame,
    routes: DataFrame,
    agency_id: str,
    iso_date: str | None = None,
    route_id: str | None = None,
) -> DataFrame:
    """Return the paths matching one map request, each with a `feature`. Reads only the required partitions."""
    if not iso_date:
        selected_paths = lookup.search_paths(open_paths, agency_id)
    elif route_id:
        selected_paths = lookup.search_paths(
            archive, agency_id, iso_date, route_id=route_id
        )
    else:
        selected_paths = lookup.filter_catalogued_routes(
            lookup.search_paths(archive, agency_id, iso_date), routes
        )
    return features.build_map_features(selected_paths)


def write_map(
    spark: SparkSession,
    store_dir: str,
    output_dir: str,
    agency_id: str,
    day: date | None = None,
    route_id: str | None = None,
) -> str:
    """Answer one map request from a store with a FeatureCollection file, and return the file's name."""
    store = PathStore(spark, store_dir)
    iso_date = day and day.isoformat()
    tables = (
        store.open_paths.read(),
        store.archive.read([day] if day else []),
        stored_catalog(spark, store_dir).read(),
    )
    name_parts = [agency_id, iso_date, route_id or None] if day else [agency_id]
    file_name = geojson_files.encode_file_name(*map(F.lit, name_parts))
    map_features = requested_features(*tables, agency_id, iso_date, route_id)
    geojson_files.write_feature_collections(
        spark.range(1), map_features, file_name, output_dir
    )
    return spark.range(1).select(file_name).first()[0]


def _export_selection_columns() -> list[Column]:
    return [F.col(f"selection.{name}") for name in lookup.EXPORT_SELECTION]


def _write_exports(
    selections: DataFrame, selected_paths: DataFrame, output_dir: str
) -> DataFrame:
    disk_name = geojson_files.encode_file_name(*_export_selection_columns())
    timestamps = F.col("coordinates.ts")
    measures = {
        "points": F.size(timestamps),
        "first_ts": F.array_min(timestamps),
        "last_ts": F.array_max(timestamps),
    }
    file_stats = geojson_files.write_feature_collections(
        selections,
        features.build_export_features(selected_paths).withColumns(measures),
        disk_name,
        output_dir,
        measures=["vehicle_id", *measures],
        totals=[
            F.coalesce(F.sum("points"), F.lit(0)).alias("point_count"),
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            F.min("first_ts").alias("min_ts"),
            F.max("last_ts").alias("max_ts"),
        ],
    )
    name_columns = {
        "file_name": geojson_files.file_name(*_export_selection_columns()),
        "disk_name": disk_name,
    }
    return (
        selections.withColumns(name_columns)
        .join(file_stats, "disk_name")
        .select("selection.*", "file_name", *file_stats.columns)
    )


def export(requests: DataFrame, paths: DataFrame, output_dir: str) -> DataFrame:
    """Write a GeoJSON file per distinct (`agency_id`, `local_date`, `vehicle_id`, `route_id`) request.

    A null vehicle or route matches all. Paths are exported as stored. Returns one summary row per
    file, including its logical `file_name` and its filesystem-safe `disk_name`.
    """
    selections = lookup.export_selections(requests)
    return _write_exports(
        selections, lookup.select_export_paths(selections, paths), output_dir
    )


def export_selection(
    paths: DataFrame,
    output_dir: str,
    agency_id: str,
    iso_date: str,
    vehicle_id: str | None = None,
    route_id: str | None = None,
) -> DataFrame:
    """Run `export` for a single request. Reads only the partition for that agency and date."""
    request = paths.sparkSession.range(1).select(
        F.lit(agency_id).alias("agency_id"),
        F.lit(iso_date).cast("date").alias("local_date"),
        F.lit(vehicle_id).cast("string").alias("vehicle_id"),
        F.lit(route_id).cast("string").alias("route_id"),
    )
    return export(
        request,
        lookup.search_paths(paths, agency_id, iso_date, vehicle_id, route_id),
        output_dir,
    )


def export_days(paths: DataFrame, output_dir: str) -> DataFrame:
    """Write one `export` file for every agency and date that has paths."""
    null_string = F.lit(None).cast("string")
    selected_paths = paths.withColumn(
        "selection",
        F.struct(
            *AGENCY_DATE_KEY,
            null_string.alias("vehicle_id"),
            null_string.alias("route_id"),
        ),
    )
    return _write_exports(
        selected_paths.select("selection").distinct(), selected_paths, output_dir
    )


def write_live_maps(
    agencies: DataFrame, open_paths: DataFrame, output_dir: str
) -> None:
    """Write the renderable open paths of each agency in `agencies` to `<agency>.geojson`."""
    file_name = geojson_files.encode_file_name(F.col("agency_id"))
    geojson_files.write_feature_collections(
        agencies, features.build_map_features(open_paths), file_name, output_dir
    )


def write_feature_lines(paths: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with newline-delimited GeoJSON Features, partitioned by agency and date.

    Use this format for whole archives, since no single file has to hold an entire selection.
    Returns the renderable paths with their features.
    """
    map_features = features.build_map_features(paths)
    schema = "feature string, agency_id string, local_date date"
    PartitionedTable(
        paths.sparkSession, output_dir, schema, file_format="text"
    ).replace(map_features)
    return map_features


def write_route_shapes(paths: DataFrame, output_dir: str) -> DataFrame:
    """Infer a center line per route and run, and write them to `<agency>_shapes.geojson`."""
    center_lines = materialize(infer_center_lines(filter_moving_trips(paths)))
    file_name = geojson_files.encode_file_name(F.col("agency_id"), F.lit("shapes"))
    geojson_files.write_feature_collections(
        center_lines.select("agency_id").distinct(), center_lines, file_name, output_dir
    )
    return center_lines
