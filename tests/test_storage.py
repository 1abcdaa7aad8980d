from __future__ import annotations

from contextlib import redirect_stdout
from datetime import timedelta
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.rows import DAY, arrow_table, path, create_input_df, point_times, values
from vehiclepaths import workspace
from vehiclepaths.jobs import maintenance
from vehiclepaths.operators import lookup
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import filesystem, versions
from vehiclepaths.sources.path_store import PathStore, path_table, read_paths


def physical_plan(df) -> str:
    """Return the physical plan in Spark's formatted mode, which does not truncate filters."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_agency_ids_round_trip_as_partition_values(spark, tmp_path, file_format):
    agencies = sorted(["", "0042", "a/b=c", "é ", "_x", "100%", "{a,b}*"])
    table = path_table(spark, str(tmp_path), file_format)
    table.append(
        create_input_df(
            spark, "open_paths", *[path(0, agency_id=agency) for agency in agencies]
        )
    )
    assert (
        values(table.read(), "agency_id")
        == values(table.read([DAY]), "agency_id")
        == agencies
    )
    assert table.read([DAY + timedelta(1)]).isEmpty()
    assert table.read([]).isEmpty()


def test_search_prunes_partitions_and_pushes_down_route_filter(spark, tmp_path):
    table = path_table(spark, str(tmp_path))
    other_paths = (
        path(1, agency_id="rail"),
        path(2, local_date=DAY + timedelta(1)),
        path(3, route_id="802"),
    )
    table.append(create_input_df(spark, "open_paths", path(0), *other_paths))
    result_df = lookup.search_paths(table.read(), "bus", str(DAY), route_id="801")
    partition_filters, pushed_filters = (
        physical_plan(result_df).split("PartitionFilters:")[1].split("PushedFilters:")
    )
    assert "bus" in partition_filters and str(DAY) in partition_filters
    assert "EqualTo(route_id,801)" in pushed_filters
    assert point_times(result_df) == [[0]]


def test_rows_are_clustered_by_route_within_partition(spark, tmp_path):
    paths_df = create_input_df(
        spark, "archived_paths", *[path(n, route_id=str(n * 7 % 10)) for n in range(40)]
    )
    maintenance.partition_by_route_day(paths_df, str(tmp_path))
    (file,) = tmp_path.glob("**/part-*")
    routes = pq.ParquetFile(file).read()["route_id"].to_pylist()
    assert len(routes) == 40 and routes == sorted(routes)


def test_append_does_not_commit_files_from_aborted_write(spark, tmp_path):
    orphaned_dir = (
        tmp_path
        / f"_temporary/0/task_202008170000_0001_m_000000/agency_id=bus/local_date={DAY}"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("open_paths", [path(0)]), orphaned_dir / "part-00000.parquet"
    )
    table = path_table(spark, str(tmp_path))
    table.append_missing(create_input_df(spark, "open_paths", path(0)), ["latest_ts"])
    assert point_times(table.read()) == [[0]]


def test_append_prunes_other_agencies_and_first_claim_skips_table_scan(spark, tmp_path):
    table = path_table(spark, str(tmp_path))
    agencies = ["", "a/b=c", "100%", "{a,b}*", "rail"]
    table.append(
        create_input_df(
            spark, "open_paths", *[path(0, agency_id=agency) for agency in agencies]
        )
    )
    # Reading this deliberately corrupted file would fail.
    next(tmp_path.glob("agency_id=rail/*/part-*")).write_text("made up")
    overlapping_df = create_input_df(
        spark,
        "open_paths",
        *[path(n, agency_id=agency) for agency in agencies[:-1] for n in (0, 60)],
    )
    assert (
        point_times(table.missing(overlapping_df, ["agency_id", "latest_ts"]))
        == [[60]] * 4
    )
    new_df = create_input_df(spark, "open_paths", path(120, agency_id="rail"))
    assert point_times(table.claim(new_df, ["latest_ts"], "latest_ts", F.lit(1))) == [
        [120]
    ]


def test_corrupt_version_pointer_falls_back_to_directory_listing(spark, tmp_path):
    for _ in range(2):
        with versions.publishing(spark, str(tmp_path)) as latest_version:
            pass
    Path(versions.folder(str(tmp_path), versions.LATEST_POINTER_FILE)).write_text(
        "00000"
    )
    assert versions.get_current_version(spark, str(tmp_path)) == latest_version


def test_table_can_be_replaced_with_empty_dataframe(spark, tmp_path):
    table = path_table(spark, str(tmp_path))
    table.replace(create_input_df(spark, "open_paths", path(0)))
    previous_df = table.read()
    table.replace(previous_df.filter("latest_ts < 0"))
    assert table.read().isEmpty()
    assert point_times(previous_df) == [[0]]


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"), versions.publishing(
        spark, str(tmp_path)
    ):
        with versions.publishing(spark, str(tmp_path)) as published_version:
            pass
    assert versions.get_current_version(spark, str(tmp_path)) == published_version


def test_version_is_obsolete_only_when_no_agency_references_it(spark, tmp_path):
    open_paths = PathStore(spark, str(tmp_path)).open_paths
    open_paths.initialize(
        create_input_df(spark, "open_paths", path(0), path(1, agency_id="rail"))
    )
    for seconds in (2, 3):
        open_paths.replace(
            create_input_df(spark, "open_paths", path(seconds)),
            create_input_df(spark, "agencies", {"agency_id": "bus"}),
        )
    assert point_times(open_paths.read()) == [[1], [3]]
    assert [
        int(Path(version_dir).name.split("-")[0])
        for version_dir in open_paths.obsolete_folders()
    ] == [2]


def test_compaction_in_place(spark, tmp_path, monkeypatch):
    store = PathStore(spark, str(tmp_path))
    store.add_to_archive(
        create_input_df(spark, "archived_paths", path(60, 0), path(60, 0), path(900))
    )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", simulate_crash)
        maintenance.compact_archive(store.archive.read(), store.archive.path)
    assert point_times(store.archive.read()) == [[60, 0], [60, 0], [900]]

    maintenance.compact_archive(store.archive.read(), store.archive.path)
    assert len(store.archive.read().inputFiles()) == 1
    store.add_to_archive(
        create_input_df(spark, "archived_paths", path(2000, path_id=9))
    )
    assert point_times(store.archive.read()) == [[0, 60], [900], [2000]]


def test_read_paths_accepts_id_as_vehicle_id_alias(spark, tmp_path):
    partition_dir = tmp_path / f"agency_id=bus/local_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "paths.json").write_text(
        '{"id": "42", "route_id": "801", "coordinates": [{"lng": 1.0, "ts": 5}]}'
    )
    row = read_paths(spark, str(tmp_path), "json").first()
    assert row.vehicle_id == "42" and row.path_id is not None


def test_read_tile_returns_one_tile_and_prunes_partitions(spark, tmp_path):
    distant_point = {"lng": 2.1, "lat": 41.4, "alt": 0.0, "ts": 5}
    visits_df = maintenance.build_tile_index(
        create_input_df(spark, "archived_paths", path(0, 60), path(distant_point)),
        str(tmp_path),
    )
    visit = visits_df.filter("path_id = 1").first()
    result_df = maintenance.read_tile(spark, str(tmp_path), visit.tile_x, visit.tile_y)
    assert values(result_df, "path_id", "point_count") == [(1, 2)]
    assert "PartitionFilters: [isnotnull(region_x" in physical_plan(result_df)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)
