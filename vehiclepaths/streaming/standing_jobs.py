"""Run the batch jobs continuously as their input arrives, without an external scheduler.

Each job is already idempotent, so reprocessing a micro-batch is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from vehiclepaths.defaults import PATH_TIMEOUT_S
from vehiclepaths.jobs import ingest, routes, tracking
from vehiclepaths.sources.path_store import PathStore


def for_each_batch(
    df: DataFrame, checkpoint_dir: str, job: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Run `job` on every micro-batch. The last batch may be reprocessed after a restart (at-least-once)."""
    return df.writeStream.foreachBatch(lambda batch_df, _: job(batch_df)).option(
        "checkpointLocation", checkpoint_dir
    )


def land_responses(
    snapshots: DataFrame, agencies: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Run `ingest.land_feed` on a stream of vehicle responses."""
    return for_each_batch(
        snapshots,
        checkpoint_dir,
        lambda batch_df: ingest.land_feed(batch_df, agencies, output_dir),
    )


def enqueue_responses(
    snapshots: DataFrame, agencies: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Run `ingest.enqueue_feed` on a stream of vehicle responses."""
    return for_each_batch(
        snapshots,
        checkpoint_dir,
        lambda batch_df: ingest.enqueue_feed(batch_df, agencies, output_dir),
    )


def track_messages(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    timeout_s: int = PATH_TIMEOUT_S,
    dedup: bool = False,
) -> DataStreamWriter:
    """Run `tracking.track` on a stream of messages, using the path store at `output_dir`.

    Each agency's latest minute is deferred until a later one arrives or `tracking.flush` is called.
    """

    def process_batch(batch_df: DataFrame) -> None:
        tracking.track(
            batch_df,
            PathStore(batch_df.sparkSession, output_dir),
            timeout_s,
            dedup,
            more_to_come=True,
        )

    return for_each_batch(messages, checkpoint_dir, process_batch)


def enqueue_and_track(
    snapshots: DataFrame,
    agencies: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    timeout_s: int = PATH_TIMEOUT_S,
    dedup: bool = True,
) -> DataStreamWriter:
    """Combine `enqueue_responses` and `track_messages` in one stream, storing messages and paths under `output_dir`."""

    def process_batch(batch_df: DataFrame) -> None:
        messages_df = ingest.enqueue_and_receive(batch_df, agencies, output_dir)
        tracking.track(
            messages_df,
            PathStore(batch_df.sparkSession, output_dir),
            timeout_s,
            dedup,
            more_to_come=True,
        )

    return for_each_batch(snapshots, checkpoint_dir, process_batch)


def refresh_catalogs(
    snapshots: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Run `routes.refresh_catalog` on a stream of route responses, using the store at `output_dir`."""
    return for_each_batch(
        snapshots,
        checkpoint_dir,
        lambda batch_df: routes.refresh_catalog(batch_df, output_dir),
    )
