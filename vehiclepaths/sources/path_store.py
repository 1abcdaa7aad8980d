"""Path storage: an append-only archive and a table of open paths per agency."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.schemas import (
    AGENCY_DATE_KEY,
    ARCHIVED_PATH_SCHEMA,
    PATH_KEY,
    PATH_SCHEMA,
)
from vehiclepaths.sources import filesystem
from vehiclepaths.sources.agency_tables import AgencyTable
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.workspace import cached

# Route ids are high-cardinality free text, so they are a sort key within each day's files rather than
# a partition column. Parquet statistics still let readers skip other routes.
ROUTE_SORT_COLUMNS = ("route_id", "latest_ts")

_ARCHIVE_KEY = ("path_id", "agency_id", "vehicle_id")
_VERSIONS_PER_PERIOD = 60


def path_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> PartitionedTable:
    """Return a table of paths partitioned by agency and date."""
    return PartitionedTable(
        spark, path, PATH_SCHEMA, cluster_by=ROUTE_SORT_COLUMNS, file_format=file_format
    )


def outcome_table(
    spark: SparkSession, path: str, schema: str = PATH_SCHEMA
) -> PartitionedTable:
    """Return the path stream's JSON Lines sink, partitioned by `outcome` (`finished` or `late`), agency and date."""
    return PartitionedTable(
        spark,
        path,
        f"{schema}, outcome string",
        ("outcome", *AGENCY_DATE_KEY),
        file_format="json",
    )


def read_paths(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Read the paths written by any job using the archive schema.

    A missing `path_id` is filled with a content hash. Also supports historical data that names the
    vehicle column `id`, as feeds and exported files do.
    """
    schema = f"id string, {ARCHIVED_PATH_SCHEMA}"
    if filesystem.exists(spark, f"{path}/outcome=*"):
        stored = (
            outcome_table(spark, path, schema)
            .read(days)
            .filter(F.col("outcome") == "finished")
            .drop("outcome")
        )
    else:
        stored = PartitionedTable(spark, path, schema, file_format=file_format).read(
            days
        )
    return (
        stored.withColumn("vehicle_id", F.coalesce("vehicle_id", "id"))
        .withColumn(
            "path_id", F.coalesce("path_id", F.xxhash64(*PATH_KEY, "coordinates"))
        )
        .drop("id")
    )


class PathStore:
    """The `archive` and `open_paths` tables under one root directory.

    A store must always use the same grain: the tracker keeps one open path per vehicle, while ping
    loads keep one per vehicle, route and run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.archive = PartitionedTable(
            spark,
            f"{path}/archive",
            ARCHIVED_PATH_SCHEMA,
            cluster_by=ROUTE_SORT_COLUMNS,
        )
        self.open_paths = AgencyTable(spark, f"{path}/open_paths", PATH_SCHEMA)

    def add_to_archive(self, paths: DataFrame) -> None:
        """Append the paths that are not already archived. Each must have a `path_id`."""
        self.archive.append_missing(paths, _ARCHIVE_KEY)

    def commit(
        self, paths: DataFrame, agencies: DataFrame, draft: str | None = None
    ) -> None:
        """Archive the finished `paths` of `agencies`, then store their open paths and `progress`.

        A failure between the two writes leaves the previous open paths in place, so a retry finishes
        the same paths again. Path ids are derived from the source open-paths version and `path_no`,
        which lets the archive deduplicate them.
        """
        source_versions = self.open_paths.index().select("agency_id", "version")
        period = F.floor(
            F.substring_index("version", "-", 1).cast("bigint") / _VERSIONS_PER_PERIOD
        )
        with cached(
            paths.join(agencies, "agency_id", "left_semi").join(
                source_versions, "agency_id", "left"
            )
        ) as changed:
            path_id = F.xxhash64("version", "path_no", *PATH_KEY, "coordinates")
            finished = changed.filter(~F.col("is_open")).withColumn("path_id", path_id)
            self.archive.append(
                self.archive.claim(
                    finished, _ARCHIVE_KEY, F.struct("agency_id", "version"), period
                )
            )
            self.open_paths.replace(changed.filter("is_open"), agencies, draft)
