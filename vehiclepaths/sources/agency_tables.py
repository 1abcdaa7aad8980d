"""Tables that are overwritten per agency: open paths, catalogs, latest positions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.operators.joins import join_summary
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import filesystem, versions
from vehiclepaths.sources.folders import empty_dataframe

_OFFSET_TYPE = "struct<micros:bigint,number:decimal(38,0)>"
_PROGRESS_TYPE = f"map<string,{_OFFSET_TYPE}>"
_INDEX_SCHEMA = f"agency_id string, version string, progress {_PROGRESS_TYPE}"


@dataclass(frozen=True)
class InputOrder:
    """The arrival order of a table's named input: by `time`, if set, and then by `number`."""

    name: str
    time: str | None
    number: Column | str

    def place(self) -> Column:
        micros = F.lit(0) if self.time is None else F.unix_micros(self.time)
        return F.struct(micros, self.number).cast(_OFFSET_TYPE)

    def reached(self, input_df: DataFrame) -> DataFrame:
        """Return each agency's maximum offset in `input_df`, as a `progress` map keyed by input name."""
        return input_df.groupBy("agency_id").agg(
            F.create_map(F.lit(self.name), F.max(self.place())).alias("progress")
        )


def _get_referenced_versions(index: DataFrame) -> list[str]:
    return index.agg(F.collect_set("version")).first()[0]


@dataclass(frozen=True)
class AgencyTable:
    """A versioned table where each overwrite writes only the affected agencies' rows, plus an index.

    The index has one row per agency, with the version holding its rows and the last applied offset per input.
    Rows and index are published atomically, so a retry can tell whether its work is already done.
    A job may also publish a small state table for its next run, the *carry-over*.
    """

    spark: SparkSession
    path: str
    schema: str

    def index(self) -> DataFrame:
        """Return one (`agency_id`, `version`, `progress`) row per agency ever written."""
        version = versions.get_current_version(self.spark, self.path)
        if version is None:
            return empty_dataframe(self.spark, _INDEX_SCHEMA)
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{versions.folder(self.path, version)}/index"
        )

    def read(self) -> DataFrame:
        index = self.index()
        referenced_versions = _get_referenced_versions(index)
        if not referenced_versions:
            return empty_dataframe(self.spark, self.schema)
        data_dirs = [
            f"{versions.folder(self.path, version)}/rows"
            for version in referenced_versions
        ]
        df = self.spark.read.schema(f"{self.schema}, version string").parquet(
            *data_dirs
        )
        if len(referenced_versions) > 1:
            df = df.join(index, ["agency_id", "version"], "left_semi").select(
                df.columns
            )
        return df.drop("version")

    def carry_over(self) -> DataFrame | None:
        """Return the latest published carry-over state, or None if there is none."""
        version = versions.get_current_version(self.spark, self.path)
        carry_over_dir = version and f"{versions.folder(self.path, version)}/carry_over"
        return (
            self.spark.read.parquet(carry_over_dir)
            if carry_over_dir and filesystem.exists(self.spark, carry_over_dir)
            else None
        )

    def unapplied(self, input_df: DataFrame, order: InputOrder) -> DataFrame:
        """Return the input rows after their agency's last applied offset."""
        applied_offsets = self.index().select(
            "agency_id", F.col("progress")[order.name].alias("_applied")
        )
        is_unapplied = F.col("_applied").isNull() | (order.place() > F.col("_applied"))
        return (
            input_df.join(applied_offsets, "agency_id", "left")
            .filter(is_unapplied)
            .select(input_df.columns)
        )

    @contextmanager
    def drafting(
        self, carry_over: DataFrame | None
    ) -> Iterator[tuple[str, DataFrame | None]]:
        """Stage the next version with its carry-over state, and yield the version name and the stored state.

        The block must call `replace` with that version, which is published if the block exits without an error.
        """
        with versions.publishing(self.spark, self.path) as version:
            carry_over_dir = f"{versions.folder(self.path, version)}/carry_over"
            if carry_over:
                carry_over.write.parquet(carry_over_dir)
            yield version, carry_over and self.spark.read.schema(
                carry_over.schema
            ).parquet(carry_over_dir)

    def replace(
        self, df: DataFrame, agencies: DataFrame, staged_version: str | None = None
    ) -> None:
        """Overwrite each of the distinct `agencies` with its rows in `df`, clearing it if there are none.

        `agencies` may include a `progress` column (see `InputOrder.reached`). Other agencies are unchanged.
        Without a `staged_version` from `drafting`, this publishes a version that keeps the latest carry-over state.
        """
        if staged_version is None:
            with self.drafting(self.carry_over()) as (version, _):
                return self.replace(df, agencies, version)
        version_dir = versions.folder(self.path, staged_version)
        new_rows = (
            join_summary(df, agencies, ["agency_id"], "left_semi")
            .select(
                *empty_dataframe(self.spark, self.schema).columns,
                F.lit(staged_version).alias("version"),
            )
            .hint("rebalance", "agency_id")
            .sortWithinPartitions("agency_id")
        )
        new_index = self._updated_index(
            agencies.withColumn("version", F.lit(staged_version))
        )
        run_in_parallel(
            self.spark,
            lambda: new_rows.write.parquet(f"{version_dir}/rows"),
            lambda: new_index.write.parquet(f"{version_dir}/index"),
        )

    def obsolete_folders(self) -> list[str]:
        """Return the directories of older versions that the index no longer references."""
        unreferenced_versions = set(
            versions.list_older_versions(self.spark, self.path)
        ) - set(_get_referenced_versions(self.index()))
        return [
            versions.folder(self.path, version)
            for version in sorted(unreferenced_versions)
        ]

    def initialize(self, df: DataFrame) -> None:
        """Populate the table from `df` only if it has never been written."""
        if versions.get_current_version(self.spark, self.path) is None:
            self.replace(df, df.select("agency_id").distinct())

    def _updated_index(self, changes: DataFrame) -> DataFrame:
        def merge_progress(acc: Column, offsets: Column) -> Column:
            return F.map_zip_with(
                acc, offsets, lambda _, left, right: F.greatest(left, right)
            )

        progress = F.aggregate(
            F.collect_list("progress"),
            F.create_map().cast(_PROGRESS_TYPE),
            merge_progress,
        )
        return (
            self.index()
            .unionByName(changes, allowMissingColumns=True)
            .groupBy("agency_id")
            .agg(F.max("version").alias("version"), progress.alias("progress"))
        )
