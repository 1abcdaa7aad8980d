"""Tests for applying queued messages to open paths."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    T0,
    message,
    path,
    ping,
    read_rows,
    create_input_df,
    point_times,
    values,
)
from vehiclepaths.jobs import tracking
from vehiclepaths.jobs.history import insert_late_pings
from vehiclepaths.operators import tracker
from vehiclepaths.sources import versions
from vehiclepaths.sources.agency_tables import AgencyTable
from vehiclepaths.sources.feeds import filter_accepted
from vehiclepaths.sources.messages import decode
from vehiclepaths.sources.path_store import PathStore
from vehiclepaths.sources.quarantine import Quarantine
from vehiclepaths.sources.tables import load


def test_merge_tick_outcomes(spark):
    open_paths_df = create_input_df(
        spark,
        "open_paths",
        path(1, vehicle_id="just alive", run_id=None),
        path(0, vehicle_id="just dead"),
        path(500, vehicle_id="reassigned"),
        path(1, vehicle_id="quiet"),
        path(500, 0, vehicle_id="ends on an old point"),
        path(500, vehicle_id="zeroed"),
        path(0, vehicle_id="no tick", agency_id="rail"),
    )
    messages_df = create_input_df(
        spark,
        "ping_messages",
        message(-5.5, sent=545, vehicle_id="just alive", run_id="NONE"),
        message(500, vehicle_id="just dead"),
        message(550, vehicle_id="reassigned", run_id="B"),
        message(550, vehicle_id="zeroed"),
        message(551, vehicle_id="zeroed", lng=0, lat=0),
        message(550, vehicle_id="new", lng=0),
    )
    merged = tracker.merge_tick(
        open_paths_df, filter_accepted(decode(messages_df))
    ).collect()
    assert {
        (row.vehicle_id, row.outcome): [point.ts - T0 for point in row.coordinates]
        for row in merged
    } == {
        ("just alive", "extended"): [1, -6],
        ("just dead", "replaced"): [0],
        ("just dead", "started"): [500],
        ("reassigned", "replaced"): [500],
        ("reassigned", "started"): [550],
        ("quiet", "idle"): [1],
        ("ends on an old point", "expired"): [500, 0],
        ("zeroed", "idle"): [500],
        ("no tick", "untouched"): [0],
        ("new", "started"): [550],
    }


def test_backlog_matches_sequential_ticks(spark, awkward_dir):
    pings = filter_accepted(decode(load(spark, awkward_dir, "ping_messages")))
    history, is_open = defaultdict(list), {}
    for open_path in read_rows(awkward_dir, "open_paths"):
        vehicle = open_path["agency_id"], open_path["vehicle_id"]
        history[vehicle].append(
            (
                open_path["route_id"],
                open_path["run_id"],
                [point["ts"] for point in open_path["coordinates"]],
            )
        )
        is_open[vehicle] = True

    ticks = defaultdict(dict)
    for row in (
        pings.withColumn("sent_s", F.unix_seconds("sent_ts"))
        .orderBy("sent_ts", "message_id")
        .collect()
    ):
        ticks[row.agency_id, row.sent_s // 60 * 60 + 60][
            row.agency_id, row.vehicle_id
        ] = row
    for (agency, tick_ts), latest_pings in ticks.items():
        for vehicle in {
            vehicle for vehicle in [*history, *latest_pings] if vehicle[0] == agency
        }:
            is_active = (
                is_open.get(vehicle, False)
                and history[vehicle][-1][2][-1] + 600 > tick_ts
            )
            row = latest_pings.get(vehicle)
            has_valid_ping = row is not None and (row.lng, row.lat) != (0, 0)
            if (
                has_valid_ping
                and is_active
                and history[vehicle][-1][:2] == (row.route_id, row.run_id)
            ):
                history[vehicle][-1][2].append(row.ts)
            elif has_valid_ping:
                history[vehicle].append((row.route_id, row.run_id, [row.ts]))
            is_open[vehicle] = has_valid_ping or is_active

    result_df = tracker.run_ticks(load(spark, awkward_dir, "open_paths"), pings)
    rows = values(
        result_df,
        "agency_id",
        "vehicle_id",
        "path_no",
        "route_id",
        "run_id",
        "coordinates.ts",
        "is_open",
    )
    assert rows == [
        (
            *vehicle,
            path_no,
            *expected_path,
            is_open[vehicle] and path_no == len(history[vehicle]),
        )
        for vehicle in sorted(history)
        for path_no, expected_path in enumerate(history[vehicle], 1)
    ]


@pytest.fixture
def store(spark, tmp_path) -> PathStore:
    store = PathStore(spark, str(tmp_path))
    store.open_paths.initialize(
        create_input_df(spark, "open_paths", path(0), path(7, agency_id="rail"))
    )
    store.add_to_archive(create_input_df(spark, "archived_paths", path(-5000)))
    return store


@pytest.mark.parametrize("apply", [tracking.track, tracking.tick])
def test_retry_after_failure_between_writes_has_no_loss_or_duplicates(
    spark, store, monkeypatch, apply
):
    # The truncated body is synthetic test data.
    messages_df = create_input_df(
        spark,
        "ping_messages",
        message(60, run_id="B"),
        {**message(61), "body": "[1, 2"},
    )

    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AgencyTable, "replace", fail_write)
        apply(messages_df, store)
    assert point_times(store.archive.read()) == [[-5000], [0]]
    assert point_times(store.open_paths.read()) == [[0], [7]]

    for _ in range(2):
        apply(messages_df, store)
        assert point_times(store.archive.read()) == [[-5000], [0]]
        assert point_times(store.open_paths.read()) == [[7], [60]]
    assert values(Quarantine(spark, f"{store.path}/quarantine").read(), "problem") == [
        "bad_body"
    ]


def test_tick_can_leave_an_agency_without_open_paths(spark, store):
    tracking.track(
        create_input_df(spark, "ping_messages", message(900, lng=0, lat=0)), store
    )
    assert values(store.open_paths.read(), "agency_id") == ["rail"]


def test_late_inserts_and_ticks_track_progress_independently(spark, store):
    messages_df = create_input_df(spark, "ping_messages", message(60))
    tracking.tick(messages_df, store)
    insert_late_pings(create_input_df(spark, "pings", ping(30)), store, load_no=1)
    tracking.tick(messages_df, store)
    assert point_times(store.open_paths.read()) == [[0, 30, 60], [7]]


def test_identical_paths_from_different_ticks_are_all_archived(spark, store):
    for sent in (900, 960, 1020):
        tracking.track(
            create_input_df(spark, "ping_messages", message(0, sent=sent)), store
        )
    assert point_times(store.archive.read()) == [[-5000], [0], [0], [0]]


def track_messages(spark, store: PathStore, *messages: dict, **options) -> None:
    tracking.track(create_input_df(spark, "ping_messages", *messages), store, **options)


def test_late_message_is_applied_exactly_once(spark, store):
    track_messages(spark, store, message(61))
    for _ in range(2):
        track_messages(spark, store, message(61), message(60, vehicle_id="B"))
    assert point_times(store.open_paths.read()) == [[0, 61], [7], [60]]


def test_far_future_sent_timestamp_does_not_block_later_messages(spark, store):
    track_messages(spark, store, message(30, sent=365 * 86400, vehicle_id="B"))
    track_messages(spark, store, message(60), message(120))
    assert point_times(store.archive.read()) + point_times(store.open_paths.read()) == [
        [-5000],
        [0],
        [7],
        [30],
        [60, 120],
    ]


def test_minute_split_across_batches_is_applied_as_one_tick(spark, store):
    for seconds in (10, 40):
        track_messages(spark, store, message(seconds), more_to_come=True)
    assert point_times(store.open_paths.read()) == [[0], [7]]
    track_messages(spark, store, message(10), message(70), more_to_come=True)
    assert point_times(store.open_paths.read()) == [[0, 40], [7]]
    tracking.flush(store)
    assert point_times(store.open_paths.read()) == [[0, 40, 70], [7]]


def test_deduplicates_across_runs_regardless_of_time_gap(spark, store):
    track_messages(spark, store, message(60), message(61), dedup=True)
    track_messages(spark, store, message(62, sent=30 * 86400), dedup=True)
    assert point_times(store.open_paths.read()) == [[0, 60], [7]]


def test_tick_cleans_up_checkpoints_and_does_not_list_versions(
    spark, store, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    listed_roots = []
    list_versions = versions._newest_first

    def spy_list_versions(session, root):
        listed_roots.append(root)
        yield from list_versions(session, root)

    monkeypatch.setattr(versions, "_newest_first", spy_list_versions)
    track_messages(spark, store, message(60))
    assert (
        set(checkpoint_dir.iterdir()) == entries_before
        and store.open_paths.path not in listed_roots
    )
