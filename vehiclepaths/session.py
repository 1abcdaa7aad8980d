"""Spark session setup."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and housekeeping settings only. They do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These bound a streaming task's memory use, regardless of micro-batch size.
STREAM_SETTINGS = {
    # Each stateful function record is a whole path, and Python buffers two DataFrames for it until its Arrow batch is sent.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # With one open writer per output partition, a task need not buffer and sort its rows before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Compressed files hold many rows for their size, so small splits balance the load across cores.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("vehiclepaths")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that is never coalesced: the configured value, or one per core."""
    return int(
        spark.conf.get(
            "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)
        )
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished.

    Writing a job's small side outputs sequentially would leave the cluster underutilized.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the configuration of `spark` to a new session, so the `settings` overrides cannot leak into other work."""
    session = spark.newSession()
    inherited_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited_settings, **settings}.items():
        session.conf.set(name, value)
    return session


def create_stream_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Clone the session for streaming, using `STREAM_SETTINGS` as defaults for keys not set on `spark`."""
    stream_settings = {
        name: spark.conf.get(name, value) for name, value in STREAM_SETTINGS.items()
    }
    return clone_session(spark, {**stream_settings, **(settings or {})})
