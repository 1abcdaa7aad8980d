"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from vehiclepaths.session import get_fixed_partition_count


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a single-machine session may go without one; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vehiclepaths-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the shared directory and reading it back.

    Unlike a checkpoint, a Parquet table gives the planner accurate size statistics and lets each
    reader prune columns.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, counted: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, counting only rows matching `counted` if given."""
    materialized_df = materialize(rows)
    return (
        materialized_df,
        (
            materialized_df if counted is None else materialized_df.filter(counted)
        ).count(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed.

    Adaptive query execution does not coalesce a cached plan's partitions (200 by default), so that is done here.
    """
    rows = rows.coalesce(
        max(
            get_fixed_partition_count(rows.sparkSession),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
    )
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
