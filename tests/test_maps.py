"""Tests for map requests, file exports and the two end-to-end pipelines."""

from __future__ import annotations

import json
import re
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.rows import (
    DAY,
    T0,
    at,
    feed_item,
    path,
    point,
    response,
    create_input_df,
    point_times,
    values,
)
from tests.test_storage import physical_plan
from vehiclepaths.jobs import chains, history, maintenance, maps
from vehiclepaths.jobs.viewports import ViewportIndex
from vehiclepaths.operators import lookup
from vehiclepaths.session import clone_session
from vehiclepaths.sources import geojson_files
from vehiclepaths.sources.messages import MessageTable
from vehiclepaths.sources.path_store import PathStore, path_table, read_paths
from vehiclepaths.sources.tables import load

EMPTY_COLLECTION = {"type": "FeatureCollection", "features": []}


def read_json_files(directory) -> dict[str, dict]:
    return {
        file.name: json.loads(file.read_text(encoding="utf-8"))
        for file in directory.iterdir()
    }


@pytest.fixture
def stored(spark):
    """Return open paths, archived paths and the route catalog. Each path has a unique vehicle ID."""
    archive_df = create_input_df(
        spark,
        "archived_paths",
        path(60, 0, point(90, lng=0.0), 120, vehicle_id='"é"', run_id=None),
        path(0, 60, 120, vehicle_id="retired", route_id="old"),
        path(0, 60, point(120, lat=0.0), vehicle_id="too short"),
    )
    open_paths_df = create_input_df(
        spark, "open_paths", path(0, 60, 120, vehicle_id="under way")
    )
    return (
        open_paths_df,
        archive_df,
        create_input_df(spark, "routes", {"agency_id": "bus", "route_id": "801"}),
    )


@pytest.mark.parametrize(
    ("agency_id", "iso_date", "route_id", "vehicles"),
    [
        ("bus", "", "old", ["under way"]),
        ("bus", "2020-08-17", "", ['"é"']),
        ("bus", "2020-08-17", "old", ["retired"]),
        ("bus", "2020-8-17", None, []),
        ("BUS", None, None, []),
    ],
)
def test_single_and_batched_requests_return_same_vehicles(
    spark, stored, agency_id, iso_date, route_id, vehicles
):
    request = {"agency_id": agency_id, "iso_date": iso_date, "route_id": route_id}
    (map_response,) = maps.build_map_responses(
        create_input_df(spark, "read_requests", request, request), *stored
    ).collect()
    assert [
        feature["properties"]["vehicle_id"]
        for feature in json.loads(map_response.geojson)["features"]
    ] == vehicles
    assert values(maps.requested_features(*stored, **request), "vehicle_id") == vehicles


def test_response_files_match_dataframe_responses(spark, awkward_dir, tmp_path):
    tables = [
        load(spark, awkward_dir, name)
        for name in ("read_requests", "open_paths", "archived_paths", "routes")
    ]
    expected = {
        row[:3]: json.loads(row.geojson)
        for row in maps.build_map_responses(*tables).collect()
    }
    manifest_rows = maps.write_map_responses(*tables, str(tmp_path)).collect()
    files = read_json_files(tmp_path)
    assert {row[:3]: files[row.file_name] for row in manifest_rows} == expected


def test_write_feature_lines(stored, tmp_path):
    maps.write_feature_lines(stored[1].filter("route_id = '801'"), str(tmp_path))
    (file,) = tmp_path.glob(f"**/agency_id=bus/local_date={DAY}/part-*")
    feature = json.loads(file.read_text(encoding="utf-8"))
    properties = {
        "agency_id": "bus",
        "route_id": "801",
        "vehicle_id": '"é"',
        "run_id": "NONE",
        "local_iso_date": str(DAY),
    }
    geometry = {
        "type": "LineString",
        "coordinates": [[-118.25, 34.05, 0, T0 + seconds] for seconds in (60, 0, 120)],
    }
    assert feature == {
        "type": "Feature",
        "properties": properties,
        "geometry": geometry,
    }
    assert isinstance(feature["geometry"]["coordinates"][0][3], int)


def test_export_preserves_raw_points_and_overwrites_existing_file(spark, tmp_path):
    paths_df = create_input_df(
        spark,
        "archived_paths",
        path(point(2**31, lng=0.0), run_id=None),
        path(0, vehicle_id="43"),
    )
    maps.export_selection(paths_df, str(tmp_path), "bus", str(DAY), vehicle_id="42")
    properties = {
        "id": "42",
        "agency_id": "bus",
        "local_date": str(DAY),
        "route_id": "801",
        "run_id": "NONE",
    }
    geometry = {"type": "LineString", "coordinates": [[0, 34.05, 0, T0 + 2**31]]}
    feature = {"type": "Feature", "properties": properties, "geometry": geometry}
    assert read_json_files(tmp_path) == {
        f"bus_{DAY}_42_ALL.geojson": {**EMPTY_COLLECTION, "features": [feature]}
    }

    maps.export_selection(
        paths_df.filter("path_id = 2"), str(tmp_path), "bus", str(DAY), vehicle_id="42"
    )
    assert read_json_files(tmp_path) == {f"bus_{DAY}_42_ALL.geojson": EMPTY_COLLECTION}


def test_export_file_names_do_not_collide(spark, tmp_path):
    id_pairs = [("ALL", None), (None, None), ("a_b", "c"), ("a", "b_c"), ("../x", None)]
    id_pairs += [("é" * 300, "1"), ("é" * 300, "2")]
    export_requests = [
        {
            "agency_id": "bus",
            "local_date": DAY,
            "vehicle_id": pair[0],
            "route_id": pair[1],
        }
        for pair in id_pairs
    ]
    output_dir = tmp_path / "my maps"
    maps.export(
        create_input_df(spark, "export_requests", *export_requests),
        create_input_df(spark, "archived_paths", path(0)),
        str(output_dir),
    )
    assert len(read_json_files(output_dir)) == len(export_requests)


def test_export_manifest_matches_written_files(spark, awkward_dir, tmp_path):
    requests_df = load(spark, awkward_dir, "export_requests")
    paths_df = load(spark, awkward_dir, "archived_paths")
    manifest_df = maps.export(requests_df, paths_df, str(tmp_path))
    assert values(manifest_df, "disk_name", "feature_count", "point_count") == sorted(
        (
            file_name,
            len(content["features"]),
            sum(
                len(feature["geometry"]["coordinates"])
                for feature in content["features"]
            ),
        )
        for file_name, content in read_json_files(tmp_path).items()
    )


def test_large_file_is_merged_from_multiple_task_outputs(spark, tmp_path, monkeypatch):
    session = clone_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    )
    features_df = session.range(20_000, numPartitions=6).select(
        F.to_json(F.struct("id")).alias("feature")
    )
    monkeypatch.setattr(
        geojson_files.workspace, "new_folder", lambda _, label: str(tmp_path / label)
    )
    geojson_files.write_feature_collections(
        session.range(1), features_df, F.lit("all.geojson"), str(tmp_path / "maps")
    )
    assert len(list((tmp_path / "geojson-pieces").iterdir())) > 1
    assert sorted(
        feature["id"]
        for feature in read_json_files(tmp_path / "maps")["all.geojson"]["features"]
    ) == list(range(20_000))


def test_batched_requests_use_single_scan_with_partition_pruning(
    spark, stored, tmp_path
):
    archive = path_table(spark, f"{tmp_path}/archive")
    other_paths = path(1, agency_id="rail"), path(2, local_date=DAY + timedelta(1))
    archive.append(create_input_df(spark, "open_paths", path(0), *other_paths))
    read_requests = [
        {"agency_id": "bus", "iso_date": str(DAY), "route_id": route_id}
        for route_id in (None, "801")
    ]
    selections_df = lookup.export_selections(
        create_input_df(
            spark, "export_requests", {"agency_id": "bus", "local_date": DAY}
        )
    )
    responses_df = maps.build_map_responses(
        create_input_df(spark, "read_requests", *read_requests),
        stored[0],
        archive.read(),
        stored[2],
    )
    for df in (responses_df, lookup.select_export_paths(selections_df, archive.read())):
        (partition_filters,) = re.findall("PartitionFilters: .*", physical_plan(df))
        assert "= bus" in partition_filters and f"= {DAY}" in partition_filters


def test_import_deduplicates_across_file_layouts_and_is_idempotent(
    spark, stored, tmp_path
):
    geojson_dir = tmp_path / "saved maps"
    store = PathStore(spark, str(tmp_path))
    rows = path(60, 0, 120, run_id=None), path(5, agency_id=""), path(9, vehicle_id="9")
    paths_df = create_input_df(spark, "archived_paths", *rows)
    maps.export_days(paths_df, str(geojson_dir))
    features = [
        json.loads(row.feature)
        for row in maps.requested_features(paths_df, *stored[1:], "bus").collect()
    ]
    (geojson_dir / "pretty.json").write_text(
        json.dumps({**EMPTY_COLLECTION, "features": features * 2}, indent=1)
    )
    store.add_to_archive(paths_df.filter("path_id = 3"))
    for _ in range(2):
        result_df = maintenance.import_geojson(
            spark, str(geojson_dir), store.archive.path
        )
        assert point_times(read_paths(spark, store.archive.path)) == [
            [5],
            [9],
            [60, 0, 120],
        ]
    assert values(result_df, "latest_ts", "run_id", "feature_count", "file_count")[
        -1
    ] == (T0 + 120, None, 3, 2)


@pytest.mark.parametrize(
    "ending, message", [("", "Not a FeatureCollection"), ("]}", "is no path")]
)
def test_import_rejects_truncated_files_and_non_path_features(
    spark, tmp_path, ending, message
):
    # The malformed file is synthetic test data.
    (tmp_path / "a.geojson").write_text(
        '{"type":"FeatureCollection","features":[\n{"type":"Feature"}\n' + ending
    )
    with pytest.raises(SparkRuntimeException, match=message):
        maintenance.import_geojson(spark, str(tmp_path), f"{tmp_path}/archive")


def test_viewport_includes_bbox_edges_and_start_time_and_prunes_partitions(
    spark, tmp_path
):
    index = ViewportIndex(spark, str(tmp_path))
    crossing_path = path(point(0, lng=-118.26), point(60, lng=-118.24))
    index.build(
        create_input_df(
            spark,
            "archived_paths",
            path(0, 60, 3600, 3660),
            crossing_path,
            path(60, agency_id="rail"),
        )
    )
    result_df = index.view("bus", (-118.25, 34.05, -118.25, 34.05), at(60), at(3660))
    assert values(result_df, "path_id", "point_count", "first_ts", "last_ts") == [
        (1, 2, T0 + 60, T0 + 3600)
    ]
    assert re.search(
        r"PartitionFilters: .*= bus.*day#\d+L >= ", physical_plan(result_df)
    )
    assert index.view("bus", (1, 0, -1, 90), at(0), at(9000)).isEmpty()


@pytest.fixture
def feed(spark):
    responses = [
        response(seconds, feed_item(age=age))
        for seconds, age in [(0, 0), (60, 60), (900, 0), (960, 0), (1020, 0)]
    ]
    snapshots_df = create_input_df(
        spark,
        "vehicle_snapshots",
        *responses,
        response(0, feed_item(), agency_id="rail"),
    )
    return snapshots_df, create_input_df(
        spark, "agencies", {"agency_id": "bus"}, {"agency_id": "rail"}
    )


def test_daily_map_pipeline_recovers_from_failure(feed, tmp_path, monkeypatch):
    def simulate_failure(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "backfill", simulate_failure)
        chains.feed_to_day_maps(*feed, str(tmp_path))
    manifest_df = chains.feed_to_day_maps(*feed, str(tmp_path))
    assert values(manifest_df, "agency_id", "feature_count", "point_count") == [
        ("bus", 2, 4),
        ("rail", 1, 1),
    ]
    assert sorted(read_json_files(tmp_path / "geojson")) == values(
        manifest_df, "file_name"
    )


def test_live_map_pipeline_is_idempotent(spark, feed, tmp_path):
    for _ in range(2):
        assert point_times(chains.feed_to_live_maps(*feed, str(tmp_path))) == [
            [900, 960, 1020]
        ]
    assert point_times(PathStore(spark, str(tmp_path)).archive.read()) == [[0]]
    assert MessageTable(spark, f"{tmp_path}/messages").read().count() == 6
    live_maps = read_json_files(tmp_path / "live")
    assert (len(live_maps["bus.geojson"]["features"]), live_maps["rail.geojson"]) == (
        1,
        EMPTY_COLLECTION,
    )
