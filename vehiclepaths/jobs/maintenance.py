"""Compact or restore the archive, and build indexes and summaries that let queries avoid a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.analytics import archive, estimates, map_layers
from vehiclepaths.functions import geojson
from vehiclepaths.operators import tracks
from vehiclepaths.schemas import (
    AGENCY_DATE_KEY,
    ARCHIVED_PATH_SCHEMA,
    PATH_COLUMNS,
    PATH_KEY,
)
from vehiclepaths.sources import folders, geojson_reader
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.sources.path_store import ROUTE_SORT_COLUMNS
from vehiclepaths.workspace import materialize

# Each tile index partition covers 64 by 64 tiles, about one metropolitan area.
_REGION_BITS = 6


def compact_archive(paths: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate the archive, clean its points, correct its dates and write few files per partition.

    `output_dir` may be the directory that `paths` is read from. Readers see the previous archive
    until the new one is complete. Appends must be paused during compaction.
    """
    return folders.overwrite_table(
        archive.compact_paths(paths), output_dir, cluster_by=ROUTE_SORT_COLUMNS
    )


def partition_by_route_day(paths: DataFrame, output_dir: str) -> DataFrame:
    """Cluster whole paths so `lookup.search_paths` can read a single route-day, and return a route-day index."""
    return archive.route_day_buckets(
        folders.overwrite_table(paths, output_dir, cluster_by=ROUTE_SORT_COLUMNS)
    )


def import_geojson(
    spark: SparkSession, input_dir: str, archive_dir: str, skip_foreign: bool = False
) -> DataFrame:
    """Append paths from GeoJSON files to an archive, skipping those already archived under any ID.

    Identical Features are deduplicated. Returns each path with its `feature_count` and `file_count`.
    """
    source_paths = materialize(
        geojson_reader.read_paths(spark, input_dir, skip_foreign)
        .groupBy(*PATH_COLUMNS)
        .agg(
            F.count("*").alias("feature_count"),
            F.count_distinct("file").alias("file_count"),
        )
    )
    archive_table = PartitionedTable(
        spark, archive_dir, ARCHIVED_PATH_SCHEMA, cluster_by=ROUTE_SORT_COLUMNS
    )
    content_key = F.struct(
        *AGENCY_DATE_KEY,
        "vehicle_id",
        "route_id",
        geojson.run_label(),
        *tracks.FINGERPRINT,
    )
    existing_keys = tracks.with_fingerprint(
        archive_table.read_beside(source_paths)
    ).select(content_key.alias("known"))
    new_paths = tracks.with_fingerprint(source_paths).join(
        existing_keys, content_key == F.col("known"), "left_anti"
    )
    archive_table.append(new_paths.withColumn("path_id", F.xxhash64(content_key)))
    return source_paths.select(
        *PATH_KEY,
        "local_date",
        "latest_ts",
        "feature_count",
        "file_count",
        "coordinates",
    )


def _tile_index(spark: SparkSession, index_dir: str) -> PartitionedTable:
    schema = (
        "path_id bigint, enter_ts bigint, exit_ts bigint, tile_x int, tile_y int, point_count bigint, "
        "region_x int, region_y int"
    )
    return PartitionedTable(
        spark,
        index_dir,
        schema,
        ("region_x", "region_y"),
        ("tile_x", "tile_y", "enter_ts"),
    )


def build_tile_index(paths: DataFrame, index_dir: str) -> DataFrame:
    """Write an index of when each path visited each map tile, partitioned by region and sorted by tile."""
    index = _tile_index(paths.sparkSession, index_dir)
    region_columns = {
        f"region_{axis}": F.shiftright(f"tile_{axis}", _REGION_BITS) for axis in "xy"
    }
    index.replace(map_layers.tile_visits(paths).withColumns(region_columns))
    return index.read().drop(*region_columns)


def read_tile(
    spark: SparkSession, index_dir: str, tile_x: int, tile_y: int
) -> DataFrame:
    """Return the visits to one tile, reading only its region's partition."""
    return (
        _tile_index(spark, index_dir)
        .read()
        .filter(
            (F.col("region_x") == tile_x >> _REGION_BITS)
            & (F.col("region_y") == tile_y >> _REGION_BITS)
            & (F.col("tile_x") == tile_x)
            & (F.col("tile_y") == tile_y)
        )
    )


def summarize_fleet(pings: DataFrame, output_dir: str) -> DataFrame:
    """Write a vehicle sketch per route and day, and estimate fleet counts at every grain from the stored sketches."""
    return estimates.estimate_fleet_counts(
        folders.overwrite_table(
            estimates.build_fleet_sketches(pings), output_dir, ["local_date"]
        )
    )
