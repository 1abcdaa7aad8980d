"""Replay historical data, unchanged and in time order, through a streaming job.

A replay backfills a stream's output and state before it goes live, and shows how a setting such
as the allowed lateness would have affected real traffic.
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vehiclepaths import workspace
from vehiclepaths.operators.ordered import number_segments
from vehiclepaths.schemas import AGENCY_DATE_KEY, PATH_KEY, PING_ARRIVAL_ORDER
from vehiclepaths.session import get_fixed_partition_count, create_stream_session
from vehiclepaths.sources import filesystem, landing
from vehiclepaths.sources.tables import stream_input_table

# Split even small tables, so that a replay always exercises state recovery after a restart.
MIN_LOADS = 2
ROWS_PER_CORE = 2_000_000

RENAMING_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Run a streaming query over all currently available input, then stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def assign_time_buckets(rows: DataFrame, timestamp_column: str) -> Column:
    """Return each row's equal-width time bucket, using enough buckets to bound the average micro-batch size."""
    epoch_s = F.unix_seconds(timestamp_column)
    min_ts, max_ts, row_count = rows.agg(
        F.min(epoch_s), F.max(epoch_s), F.count("*")
    ).first()
    if not row_count:
        return F.lit(0)
    core_count = rows.sparkSession.sparkContext.defaultParallelism
    bucket_count = max(MIN_LOADS, math.ceil(row_count / (core_count * ROWS_PER_CORE)))
    return F.floor((epoch_s - min_ts) / math.ceil((max_ts - min_ts + 1) / bucket_count))


class Replay:
    """A replay with its own `spark` session and `inbox`, `output` and `checkpoint` directories in the workspace."""

    def __init__(self, spark: SparkSession, label: str):
        base_dir = workspace.new_folder(spark, label)
        self._waiting = f"{base_dir}/waiting"
        self.inbox = f"{base_dir}/inbox"
        self.output = f"{base_dir}/output"
        self.checkpoint = f"{base_dir}/checkpoint"

        spark_conf = {
            "spark.sql.shuffle.partitions": str(get_fixed_partition_count(spark))
        }
        if filesystem.to_absolute_uri(spark, base_dir).startswith("file:"):
            # On a mounted filesystem, the default checkpoint file manager spawns several processes per rename.
            spark_conf["spark.sql.streaming.checkpointFileManagerClass"] = (
                RENAMING_FILE_MANAGER
            )
        self.spark = create_stream_session(spark, spark_conf)

    def _write_loads(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_columns: Sequence[str] = (),
    ) -> None:
        output_df = (
            rows.hint("rebalance", "load", *partition_columns)
            if partition_columns
            else rows
        )
        # JSON lines repeat every field name and would dominate a replay's write volume if left uncompressed.
        output_df.write.save(
            self._waiting,
            file_format,
            partitionBy=["load", *partition_columns],
            compression="snappy",
        )

    def _deliver(
        self, job: Callable[[], DataStreamWriter]
    ) -> dict[int, StreamingQuery]:
        """Move staged loads into the inbox in ascending order, run `job` on each, and return the queries by load ID.

        The job is stopped between loads, so it never reads a partial load.
        """
        staged_paths = filesystem.glob_paths(self.spark, f"{self._waiting}/load=*")
        load_ids = sorted(int(path.rsplit("=", 1)[1]) for path in staged_paths)
        filesystem.make_dirs(self.spark, self.inbox)

        queries = {}
        for load_id in load_ids:
            filesystem.move(
                self.spark,
                f"{self._waiting}/load={load_id}",
                f"{self.inbox}/load={load_id}",
            )
            # Only the last load needs a no-data micro-batch for the watermark to take effect.
            self.spark.conf.set(
                "spark.sql.streaming.noDataMicroBatches.enabled",
                load_id == load_ids[-1],
            )
            queries[load_id] = run_available_now(job())
        return queries

    def run_table(
        self, rows: DataFrame, table: str, job: Callable[..., DataStreamWriter]
    ) -> dict[int, StreamingQuery]:
        """Replay an input table, split by its `load` column, through `job(stream, output_dir, checkpoint_dir)`.

        Rows read with the replay's own session are partitioned into loads without a sort.
        """
        self._write_loads(rows)
        job_dirs = {"output_dir": self.output, "checkpoint_dir": self.checkpoint}
        return self._deliver(
            lambda: job(stream_input_table(self.spark, self.inbox, table), **job_dirs)
        )

    def run_landed(
        self, pings: DataFrame, job: Callable[..., DataStreamWriter]
    ) -> dict[int, StreamingQuery]:
        """Replay pings as landed JSON lines through `job(spark, input_dir, output_dir, checkpoint_dir)`.

        File modification times are set so that each key's pings arrive in event-time order at any batch size.
        A late report lands in a later date partition than the pings that follow it, so those are deferred
        to the next `segment_no`, which is another pass over the date partitions.
        """
        segmented_df = number_segments(
            pings.withColumn("load", assign_time_buckets(pings, "event_ts")),
            ("load", *PATH_KEY),
            order=("event_ts", *PING_ARRIVAL_ORDER),
            time=F.unix_seconds("event_ts"),
            value=F.col("local_date"),
            breaks=lambda previous, current: current < previous,
        )
        partition_columns = ("segment_no", *AGENCY_DATE_KEY)
        self._write_loads(
            segmented_df.select("load", *partition_columns, landing.ping_line()),
            "text",
            partition_columns,
        )

        def build_partition_glob(
            load_id: object = "*", segment_no: object = "*", day: str = "*"
        ) -> str:
            return f"{self._waiting}/load={load_id}/segment_no={segment_no}/agency_id=*/local_date={day}"

        partition_values = (
            re.findall("=([^/]*)", path)[-4:]
            for path in filesystem.glob_paths(self.spark, build_partition_glob())
        )
        partitions = sorted(
            {
                (int(load_id), int(segment_no), day)
                for load_id, segment_no, _, day in partition_values
            }
        )
        for mtime_s, partition in enumerate(
            partitions, int(time.time()) - len(partitions)
        ):
            filesystem.set_modification_time(
                self.spark, f"{build_partition_glob(*partition)}/part-*", mtime_s * 1000
            )
        return self._deliver(
            lambda: job(self.spark, self.inbox, self.output, self.checkpoint)
        )
