"""Tables stored as plain files in Hive-style `column=value` partition directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vehiclepaths.schemas import AGENCY_DATE_KEY
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import filesystem, versions

FILES_PER_FOLDER = "spark.vehiclepaths.streamFilesPerFolder"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema_ddl}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def restore_empty_agency_id(df: DataFrame) -> DataFrame:
    """Restore an empty `agency_id` partition value, which Spark reads back as null."""
    return df.withColumn("agency_id", F.coalesce("agency_id", F.lit("")))


@dataclass(frozen=True)
class PartitionedTable:
    """A table with a fixed schema, partitioned by the `folders` columns and sorted by `cluster_by` within files."""

    spark: SparkSession
    path: str
    schema: str | StructType
    folders: Sequence[str] = AGENCY_DATE_KEY
    cluster_by: Sequence[str] = ()
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return schema.fieldNames()

    def location(self) -> str:
        """Return the current version's directory, or `path` if the table has never been replaced."""
        version = versions.get_current_version(self.spark, self.path)
        return versions.folder(self.path, version) if version else self.path

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for `days` without listing other days' files.

        `days` filters the innermost partition column. A table that was never written reads as empty.
        """
        location = self.location()
        input_paths = [location] if self._has_folders(location) else []
        days = None if days is None else list(map(str, days))
        # Streaming output must be read through its metadata log to exclude files from failed batches.
        if days is not None and not filesystem.exists(
            self.spark, f"{location}/_spark_metadata"
        ):
            parent_pattern = "".join(f"{name}=*/" for name in self.folders[:-1])
            pattern = (
                f"{location}/{parent_pattern}{self.folders[-1]}={{{','.join(days)}}}"
            )
            input_paths = list(filesystem.glob_paths(self.spark, pattern))
        df = self._load(input_paths, location)
        return df if days is None else df.filter(F.col(self.folders[-1]).isin(days))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that match the partition values in `df`. No other partition is listed or read."""
        location = self.location()
        if not filesystem.exists(self.spark, location):
            return empty_dataframe(self.spark, self.schema)
        partition_values = (
            df.select(*[F.col(name).cast("string") for name in self.folders])
            .distinct()
            .collect()
        )
        get_partition_pattern = cache(partial(filesystem.folder_pattern, self.spark))
        patterns = [
            "/".join([location, *map(get_partition_pattern, self.folders, values)])
            for values in partition_values
        ]
        return self._load(
            [pattern for pattern in patterns if filesystem.exists(self.spark, pattern)],
            location,
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, self.location())

    def missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table, reading only `key_cols` of matching partitions."""
        stored_keys = self.read_beside(df).select(
            F.struct(*key_cols).alias("_stored_key")
        )
        return df.join(
            stored_keys, F.struct(*key_cols) == F.col("_stored_key"), "left_anti"
        )

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append idempotently: a retry adds only the rows that the earlier attempt did not write."""
        self.append(self.missing(df, key_cols))

    def claim(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        source: Column | str,
        period: Column,
    ) -> DataFrame:
        """Log the sources of `df` and return its unwritten rows, for tables that are appended to every minute.

        Unlike `missing`, the cost does not grow with the table. Each `source`, such as a response, is recorded
        in a write-ahead log before its rows are appended. Only a source that is already logged can have been
        partially written, so only then is the table read. The log is partitioned by `period`, a number
        determined by the source.
        """
        claim_log = PartitionedTable(
            self.spark,
            f"{self.path}/_claims",
            "_source bigint, period bigint",
            ["period"],
        )
        claim_cols = {"_source": F.xxhash64(source), "period": period}
        tagged_df = df.withColumns(claim_cols)
        existing_claims = claim_log.read_beside(tagged_df)
        new_df, retried_df = (
            tagged_df.join(existing_claims, "_source", how)
            for how in ("left_anti", "left_semi")
        )
        unwritten_df, _ = run_in_parallel(
            self.spark,
            lambda: self.missing(retried_df, key_cols),
            lambda: claim_log.append(tagged_df.select(*claim_cols).distinct()),
        )
        return new_df.union(unwritten_df).select(df.columns)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`, which may be derived from the table itself."""
        with versions.publishing(self.spark, self.path) as version:
            self._write(df, versions.folder(self.path, version))

    def stream_writer(self, df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Build an exactly-once streaming sink. Readers see only the sink's own files, so never mix writers.

        The session's `FILES_PER_FOLDER` setting limits how many files a batch adds to each partition.
        """
        salt = F.pmod(
            F.xxhash64(*self.columns),
            F.lit(int(self.spark.conf.get(FILES_PER_FOLDER, "4"))),
        )
        return (
            df.select(self.columns)
            .repartition(*self.folders, salt)
            .writeStream.format(self.file_format)
            .partitionBy(*self.folders)
            .options(path=self.path, checkpointLocation=checkpoint_dir)
        )

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded versions."""
        return [
            versions.folder(self.path, version)
            for version in versions.list_older_versions(self.spark, self.path)
        ]

    def _load(self, input_paths: list[str], location: str) -> DataFrame:
        if not input_paths:
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.load(
            input_paths, self.file_format, self.schema, basePath=location
        ).select(self.columns)
        return restore_empty_agency_id(df) if "agency_id" in self.folders else df

    def _has_folders(self, location: str) -> bool:
        return filesystem.exists(self.spark, f"{location}/{self.folders[0]}=*")

    def _write(self, df: DataFrame, location: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = df.select(self.columns).hint("rebalance", *self.folders)
        (
            rebalanced_df.sortWithinPartitions(*self.folders, *self.cluster_by)
            .write.option(
                "mapreduce.job.application.attempt.id", self._unused_attempt(location)
            )
            .save(
                location,
                self.file_format,
                mode="append",
                partitionBy=list(self.folders),
            )
        )

    def _unused_attempt(self, location: str) -> int:
        """Return an unused attempt ID. Hadoop commits every file under that ID, including any left by a killed job."""
        stale_attempt_dirs = filesystem.glob_paths(
            self.spark, f"{location}/_temporary/[0-9]*"
        )
        return max(
            (int(path.rsplit("/", 1)[1]) + 1 for path in stale_attempt_dirs), default=0
        )


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = AGENCY_DATE_KEY,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the stored data."""
    table = PartitionedTable(
        df.sparkSession, path, df.schema.toNullable(), partition_cols, cluster_by
    )
    table.replace(df)
    return table.read()
