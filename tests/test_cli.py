from __future__ import annotations

import json

import pytest

from tests.awkward_tables import write_tables
from tests.rows import (
    DAY,
    feed_item,
    message,
    path,
    ping,
    response,
    point_times,
    values,
)
from vehiclepaths.cli import main
from vehiclepaths.plans import named_queries
from vehiclepaths.sources.path_store import read_paths


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a directory of small synthetic input tables."""
    offsets = (0, 60, 120, 900, 960, 1020)
    tables = {
        "agencies": [{"agency_id": "bus"}],
        "vehicle_snapshots": [response(seconds, feed_item()) for seconds in offsets],
        "route_snapshots": [response(0, {"id": "801"})],
        "pings": list(map(ping, (*offsets, 9000))),
        "ping_messages": list(map(message, offsets)),
        "archived_paths": [path(-900, -840, -780)],
    }
    data_dir = write_tables(tmp_path, tables)
    return lambda command: main(command.replace("@", f"{data_dir}/").split())


def feature_count(geojson_path) -> int:
    return len(json.loads(geojson_path.read_text())["features"])


def test_queue_pipeline_builds_maps_from_feed(run, tmp_path):
    run(
        "init-store --store @store --archived-paths @archived_paths.parquet --routes @routes.parquet"
    )
    run(
        "enqueue --input @vehicle_snapshots.parquet --agencies @agencies.parquet --output @queue"
    )
    run(f"track --input @queue/messages --store @store --since {DAY} --dedup")
    run("refresh-routes --input @route_snapshots.parquet --store @store")
    run("compact --input @store/archive --output @store/archive")
    run("draw-map --store @store --output @maps --agency bus")
    run(f"draw-map --store @store --output @maps --agency bus --date {DAY}")
    assert feature_count(tmp_path / "maps/bus.geojson") == 1
    assert feature_count(tmp_path / f"maps/bus_{DAY}_ALL.geojson") == 2


def test_streaming_jobs_populate_store(run, tmp_path):
    run("enqueue --input @vehicle_snapshots.parquet --admit bus --output @queue")
    run(
        "stream-queue --input @queue/messages --store @store --checkpoint @queue-checkpoint --once"
    )
    run(
        "stream-routes --input @route_snapshots.* --store @store --checkpoint @routes-checkpoint --once"
    )
    run(f"draw-map --store @store --output @maps --agency bus --date {DAY}")
    assert feature_count(tmp_path / f"maps/bus_{DAY}_ALL.geojson") == 1


def test_stream_to_store_map_matches_batch_pipeline(run, tmp_path):
    run(
        "stream-to-store --input @vehicle_snapshots.* --admit bus --store @store --checkpoint @at --once --dedup"
    )
    run("flush --store @store")
    run("draw-map --store @store --output @maps --agency bus")
    run("live-maps --input @vehicle_snapshots.parquet --admit bus --output @chain")
    assert (tmp_path / "maps/bus.geojson").read_text() == (
        tmp_path / "chain/live/bus.geojson"
    ).read_text()
    assert feature_count(tmp_path / "maps/bus.geojson") == 1


def test_streaming_pipeline_exports_maps_from_feed(run, tmp_path):
    run("land --input @vehicle_snapshots.parquet --admit bus rail --output @landing")
    run(
        "stream-paths --input @landing/pings --output @paths --checkpoint @checkpoint --once"
    )
    run(
        f"export --input @paths --format json --output @maps --agency bus --date {DAY} --route 801"
    )
    run("draw-open-paths --checkpoint @checkpoint --output @maps")
    assert feature_count(tmp_path / f"maps/bus_{DAY}_ALL_801.geojson") == 1
    assert feature_count(tmp_path / "maps/bus.geojson") == 1


@pytest.mark.parametrize(
    "command",
    [
        "stream-land --input @vehicle_snapshots.* --admit bus",
        "stream-feed --input @vehicle_snapshots.* --admit bus",
        "stream-message-dedup --input @ping_messages.*",
        "stream-enqueue --input @vehicle_snapshots.* --admit bus",
        "stream-ping-dedup --input @pings.* --lateness 60",
        "stream-timely-pings --input @pings.* --lateness 60",
        "stream-positions --input @pings.* --routes @routes.parquet",
        *[
            f"stream-{job} --input @pings.*"
            for job in ("idle-paths", "tracker", "activity", "alerts")
        ],
    ],
)
def test_stream_commands(run, tmp_path, command):
    run(f"{command} --output @output --checkpoint @checkpoint --once")
    assert list(tmp_path.glob("output/**/part-*"))


def test_batch_pipelines_and_backfill_from_landing_zone(run, spark, tmp_path):
    run("live-maps --input @vehicle_snapshots.parquet --admit bus --output @queued")
    run("day-maps --input @vehicle_snapshots.parquet --admit bus --output @filed")
    assert feature_count(tmp_path / "queued/live/bus.geojson") == 1
    assert feature_count(tmp_path / f"filed/geojson/bus_{DAY}_ALL_ALL.geojson") == 2

    run("backfill --input @filed/pings --output @paths --timeout 900")
    run(
        "stream-to-parquet --input @filed/pings --output @copy --checkpoint @checkpoint --once"
    )
    assert point_times(read_paths(spark, f"{tmp_path}/paths")) == [
        [0, 60, 120, 900, 960, 1020]
    ]
    assert spark.read.parquet(f"{tmp_path}/copy").count() == 6


def test_exported_maps_can_be_imported_and_queried_by_viewport(run, spark, tmp_path):
    run("init-store --store @store --archived-paths @archived_paths.parquet")
    run(f"export --input @store/archive --output @maps --agency bus --date {DAY}")
    run("import-maps --input @maps --archive @restored")
    run("index-views --input @restored --output @index")
    run(
        f"find-in-view --index @index --agency bus --box -119 34 -118 35 --during {DAY}T00Z {DAY}T23Z --output @view"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/view"), "vehicle_id", "point_count"
    ) == [("42", 3)]


def test_lists_obsolete_versions_after_loads(run, capsys):
    run("add-load --input @pings.parquet --store @store --load 1")
    run("insert-late --input @pings.parquet --store @store --load 1")
    run("list-obsolete --store @store")
    (obsolete_dir,) = capsys.readouterr().out.splitlines()
    assert "open_paths/_versions/0000000001-" in obsolete_dir


def test_named_queries(run, spark, tmp_path, capsys):
    run("list-queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
    run("query ping_dedup --data-dir @ --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 7


def test_agency_allowlist_is_required(run):
    with pytest.raises(SystemExit, match="--admit"):
        run("land --input @vehicle_snapshots.parquet --output @landing")
