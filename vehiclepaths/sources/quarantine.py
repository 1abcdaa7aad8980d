"""Store rejected records with their raw content and rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.functions import clock
from vehiclepaths.sources.folders import PartitionedTable

_SCHEMA = "source_id string, seq int, agency_id string, received_ts timestamp, problem string, raw string, received_date date"


class Quarantine:
    """Rejected record store. Each `add` method idempotently appends the parsed rows that have a `problem`.

    Each `source` has its own table under the root directory, so their jobs can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def read(self) -> DataFrame:
        """Read the rejected records. `seq` is the item index, or null for an entire response or message."""
        return PartitionedTable(
            self._spark,
            self._path,
            f"source string, {_SCHEMA}",
            ("source", "received_date"),
        ).read()

    def report(self) -> DataFrame:
        """Count rejected records by source, agency, UTC date and reason, with first and last seen times."""
        rejected = self.read()
        return rejected.groupBy("source", "agency_id", "received_date", "problem").agg(
            F.count("*").alias("rejected"),
            F.min("received_ts").alias("first_seen"),
            F.max("received_ts").alias("last_seen"),
        )

    def add_vehicle_items(self, items: DataFrame) -> None:
        self._add(
            items,
            "vehicle_feed",
            "snapshot_id",
            "agency_id",
            "fetched_ts",
            F.col("seq"),
        )

    def add_route_responses(self, responses: DataFrame) -> None:
        self._add(
            responses,
            "route_feed",
            "snapshot_id",
            "agency_id",
            "fetched_ts",
            F.lit(None),
        )

    def add_messages(self, decoded: DataFrame) -> None:
        self._add(
            decoded, "message_queue", "message_id", "group_id", "sent_ts", F.lit(None)
        )

    def _add(
        self,
        df: DataFrame,
        source: str,
        source_id_col: str,
        agency_col: str,
        time_col: str,
        seq: Column,
    ) -> None:
        rejected = df.filter(F.col("problem").isNotNull()).select(
            F.col(source_id_col).cast("string").alias("source_id"),
            seq.cast("int").alias("seq"),
            F.col(agency_col).alias("agency_id"),
            F.col(time_col).alias("received_ts"),
            "problem",
            "raw",
            clock.utc_date(F.unix_seconds(time_col)).alias("received_date"),
        )
        table = PartitionedTable(
            self._spark, f"{self._path}/source={source}", _SCHEMA, ["received_date"]
        )
        if not rejected.isEmpty():
            received_hour = clock.epoch_hour("received_ts")
            table.append(
                table.claim(
                    rejected, ("source_id", "seq"), "source_id", received_hour
                ).distinct()
            )
