"""Tests for streaming jobs, run one micro-batch at a time and restarted from the checkpoint between batches."""

from __future__ import annotations

import gc
import json
import os
from functools import partial
from itertools import count

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_tables
from tests.comparing import assert_same_table, run_sql
from tests.rows import (
    DAY,
    T0,
    arrow_table,
    feed_item,
    message,
    ping,
    response,
    create_input_df,
    point_times,
    values,
)
from vehiclepaths.functions import geojson
from vehiclepaths.operators import features
from vehiclepaths.plans import maps, sql, streams
from vehiclepaths.session import clone_session
from vehiclepaths.sources import feeds
from vehiclepaths.sources.landing import LandingArea
from vehiclepaths.sources.messages import MessageTable
from vehiclepaths.sources.path_store import path_table, read_paths
from vehiclepaths.sources.tables import stream_input_table
from vehiclepaths.streaming import (
    alerts,
    boards,
    ingest,
    keyed_state,
    paths,
    replay,
    tracker,
)
from vehiclepaths.streaming.replay import run_available_now


class StreamHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.file_numbers = count()
        self.inbox, self.output, self.checkpoint = (
            f"{base_dir}/{name}" for name in ("inbox", "output", "checkpoint")
        )
        os.mkdir(self.inbox)

    def feed(self, job, *rows: dict, name: str = "pings", **options) -> None:
        """Write the rows as one micro-batch and run the job until all available input is processed."""
        if rows:
            pq.write_table(
                arrow_table(name, list(rows)),
                f"{self.inbox}/{next(self.file_numbers)}.parquet",
            )
        stream_df = stream_input_table(self.spark, self.inbox, name)
        run_available_now(
            job(
                stream_df,
                output_dir=self.output,
                checkpoint_dir=self.checkpoint,
                **options,
            )
        )

    def land(self, *lines: int | dict | str) -> None:
        """Write a JSON Lines file with the latest mtime so far. An int becomes a default ping at that offset from T0."""
        partition_dir = self.folder / f"inbox/agency_id=bus/local_date={DAY}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        file_number = next(self.file_numbers)
        items = [
            feed_item(event_ts=T0 + line) if isinstance(line, int) else line
            for line in lines
        ]
        file = partition_dir / f"{file_number}.json"
        file.write_text(
            "\n".join(
                item if isinstance(item, str) else json.dumps(item) for item in items
            )
        )
        os.utime(file, (T0 + file_number, T0 + file_number))

    def build_paths(self, **options):
        return run_available_now(
            paths.build_paths(
                self.spark, self.inbox, self.output, self.checkpoint, **options
            )
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it commits."""
        commits_dir = self.folder / "checkpoint/commits"
        latest_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(latest_batch_id),
            commits_dir / f".{latest_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)

    def state_rows(self) -> int:
        return self.spark.read.format("statestore").load(self.checkpoint).count()


@pytest.fixture
def stream(spark, tmp_path) -> StreamHarness:
    return StreamHarness(
        clone_session(spark, {"spark.sql.shuffle.partitions": "2"}), tmp_path
    )


def test_path_stream_sorts_deduplicates_and_keeps_last_path_open(spark, stream):
    read_finished_paths = partial(read_paths, spark, stream.output, "json")
    # The truncated line is synthetic test data.
    stream.land(
        200, 100, feed_item(event_ts=T0 + 190, longitude=0, heading="NE"), '{"id": "4'
    )
    stream.build_paths(lateness_s=160)
    assert read_finished_paths().isEmpty()

    stream.land(150, 50, 200, 190, 40)
    progress = stream.build_paths(lateness_s=160).recentProgress[0]
    assert progress.observedMetrics["outcomes"].late == 1
    assert values(paths.read_late_pings(spark, stream.output), "ts") == [T0 + 40]
    assert point_times(paths.read_open_paths(spark, stream.checkpoint)) == [
        [50, 100, 150, 200]
    ]

    stream.land(1401, 800)
    stream.build_paths(lateness_s=160)
    stream.forget_last_commit()
    stream.build_paths(lateness_s=160)
    assert (
        point_times(read_finished_paths())
        == point_times(read_finished_paths([DAY]))
        == [[50, 100, 150, 200, 800]]
    )
    assert point_times(paths.read_open_paths(spark, stream.checkpoint)) == [[1401]]
    state_df = spark.read.format("statestore").load(stream.checkpoint)
    assert values(state_df, "value.groupState.remembered") == [[T0 + 1401]]


def test_path_stream_reads_ten_files_per_batch(spark, stream):
    for n in range(12):
        stream.land(n * 60)
    assert [batch.numInputRows for batch in stream.build_paths().recentProgress] == [
        10,
        2,
    ]
    assert point_times(paths.read_open_paths(spark, stream.checkpoint)) == [
        list(range(0, 720, 60))
    ]


def test_path_stream_starts_with_empty_landing_area(spark, stream):
    query = paths.build_paths(
        stream.spark, stream.inbox, stream.output, stream.checkpoint
    ).start()
    try:
        query.processAllAvailable()
        items_df = feeds.parse_vehicle_items(
            create_input_df(
                spark,
                "vehicle_snapshots",
                response(0, feed_item()),
                response(900, feed_item()),
            )
        )
        LandingArea(spark, stream.inbox).land(items_df)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        read_paths(spark, stream.output, "json"), "agency_id", "local_date"
    ) == [("bus", DAY)]


def test_duplicate_from_finished_path_is_excluded_from_next_path(spark, stream):
    stream.land(0, 1000)
    stream.land(0)
    stream.build_paths(files_per_batch=1, lateness_s=5000)
    assert point_times(paths.read_open_paths(spark, stream.checkpoint)) == [[1000]]


def test_idle_flush_merges_segments_connected_by_late_ping(spark, stream):
    flushed_table = path_table(spark, stream.output)
    stream.feed(paths.flush_idle_paths, ping(0), ping(1200))
    stream.feed(
        paths.flush_idle_paths,
        ping(600, age=1799),
        ping(300, age=2100),
        ping(5399, vehicle_id="clock"),
    )
    assert flushed_table.read().isEmpty()
    stream.feed(paths.flush_idle_paths, ping(5400, vehicle_id="clock", lng=0.0))
    assert point_times(flushed_table.read()) == [[0, 600, 1200]]
    assert stream.state_rows() == 0


def test_tracker_closes_path_and_evicts_state_for_inactive_vehicle(spark, stream):
    finished_table = tracker.tracked_paths_table(spark, stream.output)
    stream.feed(tracker.track_vehicles, ping(0), ping(60, run_id=None))
    stream.feed(
        tracker.track_vehicles, ping(120, run_id=None), ping(724, vehicle_id="clock")
    )
    assert point_times(finished_table.read()) == [[0]]
    stream.feed(tracker.track_vehicles, ping(725, vehicle_id="clock"))
    stream.forget_last_commit()
    stream.feed(tracker.track_vehicles)
    assert point_times(finished_table.read()) == [[0], [60, 120]]
    assert stream.state_rows() == 1


def test_alert_opens_on_inactivity_and_closes_when_pings_resume(spark, stream):
    def collect_alerts() -> list:
        offset_cols = {
            name: F.unix_seconds(name) - T0 for name in ("last_seen_ts", "returned_ts")
        }
        return values(
            alerts.read_alerts(spark, stream.output).withColumns(offset_cols),
            *offset_cols,
            "route_id",
        )

    stream.feed(
        alerts.watch_for_silence,
        ping(0),
        ping(0, route_id=None),
        ping(605, vehicle_id="clock"),
    )
    assert collect_alerts() == [(0, None, None)]
    stream.forget_last_commit()
    stream.feed(alerts.watch_for_silence, ping(700))
    assert collect_alerts() == [(0, 700, None)]


def test_ping_dedup_across_batches_with_bounded_state(spark, stream):
    stream.feed(
        ingest.drop_repeated_pings,
        ping(0, ping_id=1, lng=0.0),
        ping(30, ping_id=2),
        lateness_s=100,
    )
    stream.forget_last_commit()
    stream.feed(
        ingest.drop_repeated_pings,
        ping(0, ping_id=3),
        ping(500, ping_id=4),
        lateness_s=100,
    )
    deduplicated_df = ingest.deduplicated_pings_table(spark, stream.output).read()
    assert values(deduplicated_df, "ping_id", "lng", "is_zero") == [
        (1, 0, True),
        (2, -118.25, False),
        (4, -118.25, False),
    ]
    assert stream.state_rows() == 1


def test_ping_at_the_watermark_is_late(spark, stream):
    stream.feed(ingest.drop_late_pings, ping(100, ping_id=1, agency_id="rail"))
    stream.feed(
        ingest.drop_late_pings,
        ping(95, ping_id=2),
        ping(96, ping_id=3),
        ping(96, ping_id=4),
    )
    assert values(
        ingest.on_time_pings_table(spark, stream.output).read(), "ping_id"
    ) == [1, 3, 4]


def test_message_dedup_keeps_first_even_if_malformed(spark, stream):
    # The truncated body is synthetic test data.
    malformed_message = {**message(0, sent=1), "message_id": 7, "body": "[1, 2"}
    stream.feed(
        ingest.drop_repeated_messages,
        message(5, sent=9),
        malformed_message,
        name="ping_messages",
    )
    stream.forget_last_commit()
    stream.feed(
        ingest.drop_repeated_messages,
        malformed_message,
        message(9, sent=3e6),
        message(60),
        name="ping_messages",
    )
    assert values(
        MessageTable(spark, stream.output).read(),
        "message_id",
        "message_attributes.vehicle_id",
    ) == [
        (3, "42"),
        (7, "42"),
    ]


def test_feed_stream_quarantines_without_stopping(spark, stream):
    options = {
        "name": "vehicle_snapshots",
        "agencies": create_input_df(stream.spark, "agencies", {"agency_id": "bus"}),
    }
    # The error page is synthetic test data.
    stream.feed(
        ingest.parse_feed,
        response(0, body="<html>"),
        response(0, feed_item(age=1e300), feed_item()),
        **options,
    )
    stream.forget_last_commit()
    stream.feed(ingest.parse_feed, **options)
    assert values(
        ingest.parsed_feed_table(spark, stream.output).read(), "outcome", "problem"
    ) == [
        ("accepted", None),
        ("quarantined", "bad_age"),
        ("quarantined", "bad_body"),
    ]


def test_older_report_never_overwrites_a_position(spark, stream):
    routes_df = create_input_df(
        stream.spark,
        "routes",
        {"agency_id": "bus", "route_id": "801", "route_name": "Blue"},
    )
    stream.feed(
        boards.keep_latest_positions,
        ping(600, ping_id=1),
        ping(0, ping_id=2, agency_id="rail"),
        routes=routes_df,
    )
    stream.forget_last_commit()
    stream.feed(
        boards.keep_latest_positions,
        ping(599, ping_id=3),
        ping(1, ping_id=4, vehicle_id="43"),
        routes=routes_df,
    )
    positions = values(
        boards.read_positions(spark, stream.output), "ping_id", "route_name", "is_live"
    )
    assert positions == [(1, "Blue", True), (2, None, False), (4, "Blue", True)]


def test_late_ping_updates_emitted_windows(spark, stream):
    def collect_window_counts() -> list:
        windows_df = boards.read_route_activity(spark, stream.output).withColumn(
            "start", F.col("window_ts") - T0
        )
        return values(windows_df, "start", "ping_count", "vehicle_count")

    stream.feed(boards.count_route_activity, ping(0), ping(0), ping(300))
    assert collect_window_counts() == [(-300, 2, 1), (0, 3, 1), (300, 1, 1)]
    stream.forget_last_commit()
    stream.feed(
        boards.count_route_activity,
        ping(299, age=900),
        ping(299, age=900, vehicle_id="43"),
    )
    assert collect_window_counts() == [(-300, 4, 2), (0, 5, 2), (300, 1, 1)]


def test_pings_at_and_before_the_epoch_are_retained(stream, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"pings": [ping(-T0, age=T0), ping(-T0 - 900, age=T0 + 900), ping(60)]},
    )
    assert values(
        streams.stream_late_data(stream.spark, data_dir), "watermark_ts", "late_count"
    ) == [(None, 0)]
    assert values(streams.stream_ping_dedup(stream.spark, data_dir), "ping_id") == [
        1,
        2,
        3,
    ]
    assert (
        values(streams.stream_route_activity(stream.spark, data_dir), "ping_count")
        == [1] * 6
    )
    assert values(
        streams.stream_vehicle_tracker(stream.spark, data_dir), "latest_ts"
    ) == [-900, 0]


def test_tracker_retains_agency_with_late_arriving_files(spark, stream):
    stream.feed(tracker.track_vehicles, ping(9000, agency_id="rail"))
    stream.feed(tracker.track_vehicles, ping(0), ping(60))
    assert point_times(tracker.tracked_paths_table(spark, stream.output).read()) == [
        [0, 60]
    ]


def test_skewed_vehicle_id_is_split_into_paths_before_state_update(stream, tmp_path):
    skewed_pings = [ping(n // 9, run_id="AAB"[n % 3]) for n in range(1500)]
    data_dir = write_tables(tmp_path, {"pings": skewed_pings})
    expected = run_sql(data_dir, sql.get_query_sql("stream_vehicle_tracker"))
    assert_same_table(streams.stream_vehicle_tracker(stream.spark, data_dir), expected)

    indices = list(range(1500))
    numeric_columns = {
        "ts": [n // 9 for n in indices],
        "fetched_micros": indices,
        "ping_id": indices,
    }
    string_columns = {
        "agency_id": ["bus"] * 1500,
        "vehicle_id": ["0000"] * 1500,
        "assignment": list("AAB" * 500),
    }
    (labeled_batch,) = tracker._split_off_whole_paths(
        600, iter([pa.record_batch(numeric_columns | string_columns)])
    )
    assert labeled_batch["stretch"].null_count == 9


def test_output_file_count_does_not_grow_with_shuffle_partitions(spark, stream):
    stream.spark.conf.set("spark.sql.shuffle.partitions", 9)
    stream.land(
        *[
            feed_item(id=str(n), event_ts=T0 + seconds)
            for n in range(60)
            for seconds in (0, 900)
        ]
    )
    stream.build_paths()
    assert len(read_paths(spark, stream.output, "json").inputFiles()) <= 4


def test_streaming_queue_open_paths_match_batch_pipeline(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(replay, "MIN_LOADS", 5)
    open_paths_df = features.filter_drawable_paths(
        streams.stream_feed_to_archive(spark, awkward_dir).where("is_open")
    )
    streamed_df = open_paths_df.withColumn(
        "positions", geojson.positions(F.col("coordinates"))
    )
    columns = ("agency_id", "vehicle_id", "route_id", "positions")
    assert (
        values(streamed_df, *columns)
        == values(maps.feed_to_live_map(spark, awkward_dir), *columns)
        != []
    )


def test_replay_uses_small_arrow_batches_and_combines_key_across_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    def create_single_key_df(session):
        return session.range(5000, numPartitions=1).selectExpr(
            "'bus' AS key", "id AS ts"
        )

    replay_df = create_single_key_df(replay.Replay(spark, "sizes").spark)
    assert (
        values(replay_df.mapInArrow(get_batch_sizes, "size bigint"), "size")
        == [1000] * 5
    )
    assert values(
        create_single_key_df(spark).mapInArrow(get_batch_sizes, "size bigint"), "size"
    ) == [5000]
    serializer = keyed_state._RowSerializer(["ts"], one_per_instant=True)
    assert (
        replay_df.mapInArrow(
            serializer.pack, "key string, newest bigint, rows binary"
        ).count()
        == 1
    )


def test_tracker_sorts_batch_in_small_chunks(spark, stream, monkeypatch):
    original_split = tracker._split_off_whole_paths

    def split_with_row_limit(timeout_s, batches):
        buffered_batches = list(batches)
        if sum(map(len, buffered_batches)) > 100:
            raise MemoryError
        return original_split(timeout_s, iter(buffered_batches))

    monkeypatch.setattr(tracker, "_split_off_whole_paths", split_with_row_limit)
    fleet_pings = [
        ping(seconds, vehicle_id=str(n)) for n in range(200) for seconds in (0, 60, 900)
    ]
    stream.feed(tracker.track_vehicles, *fleet_pings)
    assert (
        point_times(tracker.tracked_paths_table(spark, stream.output).read())
        == [[0, 60]] * 200
    )


def test_state_for_keys_without_output_does_not_accumulate_in_python_worker(
    spark, stream
):
    def count_live_dataframes(rows, state):
        state.update((0,))
        return (
            []
            if rows["ts"][0] % 100
            else [(sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),)]
        )

    def job(pings_df, output_dir, checkpoint_dir):
        counts_df = keyed_state.apply_with_state(
            pings_df.selectExpr("vehicle_id", "bigint(vehicle_id) AS ts"),
            ["vehicle_id"],
            ["ts"],
            count_live_dataframes,
            state_schema="unused bigint",
            output_schema="frames bigint",
            lateness_s=5,
            one_per_instant=True,
            timeout="NoTimeout",
        )
        return counts_df.writeStream.options(
            path=output_dir, checkpointLocation=checkpoint_dir
        )

    stream.spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    stream.feed(job, *[ping(0, vehicle_id=str(n)) for n in range(600)])
    dataframe_counts = values(spark.read.parquet(stream.output), "frames")
    assert len(dataframe_counts) == 6 and max(dataframe_counts) < 50


def test_replayed_pings_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    sessions = []
    original_write_loads = replay.Replay._write_loads

    def spy_write_loads(self, rows):
        sessions.extend([rows.sparkSession, self.spark])
        original_write_loads(self, rows)

    def write_plan_has_sort(session) -> bool:
        session.read.parquet(f"{tmp_path}/filed").createOrReplaceTempView("filed")
        return (
            "Sort"
            in session.sql(
                "EXPLAIN INSERT INTO filed SELECT id, int(id % 2) FROM range(9)"
            )
            .first()
            .plan
        )

    monkeypatch.setattr(replay.Replay, "_write_loads", spy_write_loads)
    assert (
        streams.stream_ping_dedup(
            spark, write_tables(tmp_path, {"pings": [ping(0), ping(0)]})
        ).count()
        == 1
    )
    spark.range(1).withColumn("folder", F.lit(0)).write.parquet(
        f"{tmp_path}/filed", partitionBy="folder"
    )
    assert list(map(write_plan_has_sort, [spark.newSession(), *sessions])) == [
        True,
        False,
        False,
    ]


def test_replayed_json_lines_are_compressed_on_disk(spark):
    json_replay = replay.Replay(spark, "landed")
    json_replay.run_landed(
        create_input_df(spark, "pings", *map(ping, range(500))),
        ingest.convert_landed_pings,
    )
    stored_bytes = (
        spark.read.format("binaryFile")
        .load(json_replay.inbox)
        .agg(F.sum("length"))
        .first()[0]
    )
    assert (
        3 * stored_bytes
        < spark.read.text(json_replay.inbox).agg(F.sum(F.length("value"))).first()[0]
    )
    assert ingest.converted_pings_table(spark, json_replay.output).read().count() == 500
