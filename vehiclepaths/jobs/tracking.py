"""Apply queued ping messages to a path store.

The store records a *receipt* for every applied message, which makes redeliveries and retries idempotent.
A message without a receipt is applied regardless of when it was sent. Receipts are partitioned by
event hour, which duplicates share, so a run reads only the partitions that its messages fall into.

A run commits its messages atomically with the open paths, as their carry-over. The next run writes
the receipts from that carry-over, so a receipt exists if and only if the message was applied.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MINUTE_S, PATH_TIMEOUT_S
from vehiclepaths.functions import clock
from vehiclepaths.operators import tracker
from vehiclepaths.operators.groups import first_per
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import INPUT_SCHEMAS, MESSAGE_ARRIVAL_ORDER
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources.feeds import filter_accepted
from vehiclepaths.sources.folders import PartitionedTable, empty_dataframe
from vehiclepaths.sources.messages import MESSAGE_ID_TYPE, decode
from vehiclepaths.sources.path_store import PathStore
from vehiclepaths.sources.quarantine import Quarantine
from vehiclepaths.workspace import cached

_DELIVERY_KEY = ("message_id", "sent_ts", "agency_id")
_DEDUP_KEY = ("dedup_id", "agency_id", "hour")
_RECEIPT_SCHEMA = f"message_id {MESSAGE_ID_TYPE}, sent_ts timestamp, agency_id string, dedup_id string, hour bigint"


def _get_unprocessed_pings(
    incoming_pings: DataFrame, store: PathStore, dedup: bool
) -> DataFrame:
    """Return pings without a receipt, including those buffered by the previous run, which remain `is_held`."""
    receipts = PartitionedTable(
        incoming_pings.sparkSession, f"{store.path}/receipts", _RECEIPT_SCHEMA, ["hour"]
    )
    pings = incoming_pings.withColumns(
        {"hour": clock.epoch_hour("event_ts"), "is_held": F.lit(False)}
    )
    if previous_pings := store.open_paths.carry_over():
        receipts.append(previous_pings.filter(~F.col("is_held")))
        pings = pings.unionByName(previous_pings.filter("is_held"))
    key = _DEDUP_KEY if dedup else _DELIVERY_KEY
    return receipts.missing(
        first_per(pings, key, MESSAGE_ARRIVAL_ORDER) if dedup else pings, key
    )


def _mark_latest_minute_held(pings: DataFrame) -> DataFrame:
    """Set `is_held` on pings sent in the same minute as their agency's latest arrivals, since more may follow."""
    minute = clock.bucket(F.unix_seconds("sent_ts"), MINUTE_S)
    latest_minutes = pings.groupBy("agency_id").agg(
        F.max_by(minute, F.struct(~F.col("is_held"), minute)).alias("newest")
    )
    return (
        join_summary(pings, latest_minutes, ["agency_id"])
        .withColumn("is_held", minute == F.col("newest"))
        .drop("newest")
    )


def _process_messages(
    messages: DataFrame,
    store: PathStore,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    dedup: bool,
    more_to_come: bool = False,
) -> DataFrame:
    spark = messages.sparkSession

    def update_store(incoming_pings: DataFrame) -> DataFrame:
        pings = _get_unprocessed_pings(incoming_pings, store, dedup)
        pings = (
            _mark_latest_minute_held(pings)
            if more_to_come
            else pings.withColumn("is_held", F.lit(False))
        )
        with store.open_paths.drafting(carry_over=pings) as (draft, pings):
            ready_pings = pings.filter(~F.col("is_held"))
            merged_paths = merge_fn(store.open_paths.read(), ready_pings)
            store.commit(
                merged_paths, ready_pings.select("agency_id").distinct(), draft
            )
        return merged_paths

    message_columns = ("sent_ts", "group_id", "dedup_id", "message_attributes", "body")
    with cached(
        decode(
            messages.select(F.col("message_id").cast(MESSAGE_ID_TYPE), *message_columns)
        )
    ) as decoded:
        paths, _ = run_in_parallel(
            spark,
            lambda: update_store(filter_accepted(decoded)),
            lambda: Quarantine(spark, f"{store.path}/quarantine").add_messages(decoded),
        )
    return paths


def track(
    messages: DataFrame,
    store: PathStore,
    timeout_s: int = PATH_TIMEOUT_S,
    dedup: bool = False,
    more_to_come: bool = False,
) -> DataFrame:
    """Apply messages as one tick per agency and minute. Returns every existing or newly started path.

    With `dedup`, only the first valid message per `dedup_id` is applied, including across runs. With
    `more_to_come`, each agency's latest minute is buffered in the store until a later minute arrives
    or a run omits the option, so that minute forms one tick regardless of batch boundaries.
    """
    return _process_messages(
        messages,
        store,
        partial(tracker.run_ticks, timeout_s=timeout_s),
        dedup,
        more_to_come,
    )


def tick(
    messages: DataFrame,
    store: PathStore,
    timeout_s: int = PATH_TIMEOUT_S,
    dedup: bool = False,
) -> DataFrame:
    """Apply all of each agency's messages as a single tick. Returns every path with its outcome."""

    def merge_single_tick(open_paths: DataFrame, pings: DataFrame) -> DataFrame:
        # One tick closes at most one path per vehicle.
        return tracker.merge_tick(open_paths, pings, timeout_s).withColumn(
            "path_no", F.lit(1)
        )

    return _process_messages(messages, store, merge_single_tick, dedup).drop("path_no")


def flush(store: PathStore, timeout_s: int = PATH_TIMEOUT_S) -> None:
    """Apply the messages still buffered in a store after its input has ended."""
    track(
        empty_dataframe(store.open_paths.spark, INPUT_SCHEMAS["ping_messages"]),
        store,
        timeout_s,
    )
