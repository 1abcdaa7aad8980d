"""Tests for batch ping cleaning and path building."""

from __future__ import annotations

from datetime import timedelta

from tests.rows import (
    DAY,
    PACIFIC_MIDNIGHT,
    T0,
    UTC_MIDNIGHT,
    path,
    ping,
    point,
    create_input_df,
    point_times,
    values,
)
from vehiclepaths.jobs import history
from vehiclepaths.operators import paths, pings
from vehiclepaths.sources.path_store import PathStore, read_paths


def test_drop_zero_positions(spark):
    pings_df = create_input_df(
        spark,
        "pings",
        ping(0, lng=0.0, lat=0.0),
        ping(1, lng=0.0),
        ping(2, lat=-0.0),
        ping(3),
    )
    assert values(pings.drop_zero_positions(pings_df, "either"), "ping_id") == [4]
    assert values(pings.drop_zero_positions(pings_df, "both"), "ping_id") == [2, 3, 4]


def test_report_is_dropped_if_first_duplicate_has_zero_position(spark):
    duplicates_df = create_input_df(
        spark,
        "pings",
        ping(0, age=60),
        ping(0, lng=0.0),
        ping(9, lng=None),
        ping(9, age=5),
        ping(9, age=9),
    )
    assert values(pings.clean_pings(duplicates_df), "ping_id", "copies") == [(4, 2)]


def test_null_empty_and_literal_none_run_ids_are_distinct(spark):
    assert (
        pings.clean_pings(
            create_input_df(
                spark,
                "pings",
                *[ping(0, run_id=run) for run in (None, None, "", "NONE")],
            )
        ).count()
        == 3
    )


def test_downsample_keeps_first_arrival_and_is_idempotent(spark):
    pings_df = create_input_df(
        spark,
        "pings",
        ping(0, age=90),
        ping(59),
        ping(60),
        ping(120, lng=0.0, lat=0.0),
        ping(130),
    )
    assert (
        values(pings.downsample(pings_df), "ping_id")
        == values(pings.downsample(pings.downsample(pings_df)), "ping_id")
        == [2, 3]
    )


def test_gap_equal_to_timeout_splits_assignment_paths_but_not_gap_paths(spark):
    pings_df = create_input_df(spark, "pings", ping(0), ping(600), ping(1201))
    assert point_times(paths.gap_paths(pings_df)) == [[0, 600], [1201]]
    assert point_times(paths.assignment_paths(pings_df)) == [[0], [600], [1201]]


def test_paths_when_run_id_reverts_to_previous_value(spark):
    pings_df = create_input_df(
        spark,
        "pings",
        ping(0, run_id=None),
        ping(60),
        ping(120, run_id=None),
        ping(180, run_id=None),
    )
    assert point_times(paths.gap_paths(pings_df)) == [[0, 120, 180], [60]]
    assert point_times(paths.assignment_paths(pings_df)) == [[0], [60], [120, 180]]


def test_path_spans_multiple_days(spark):
    offsets = list(range(UTC_MIDNIGHT - 600, UTC_MIDNIGHT + 2 * 86400, 600))
    paths_df = paths.gap_paths(create_input_df(spark, "pings", *map(ping, offsets)))
    assert values(paths_df, "local_date", "is_open", "coordinates.ts") == [
        (DAY, True, [T0 + offset for offset in offsets])
    ]


def test_assignment_timeout_uses_fetch_time(spark):
    pings_df = create_input_df(
        spark, "pings", ping(100), ping(50, age=100), ping(60, age=590)
    )
    assert point_times(paths.assignment_paths(pings_df)) == [[60], [100, 50]]


def test_ordered_insert(spark):
    stored_path = path(
        PACIFIC_MIDNIGHT + 200,
        point(PACIFIC_MIDNIGHT + 100, lng=1.0),
        local_date=DAY + timedelta(1),
    )
    late_pings = [
        ping(PACIFIC_MIDNIGHT + seconds) for seconds in (100, -5000, 800, 801)
    ] + [ping(0, run_id="B")]
    merged = paths.insert_in_order(
        create_input_df(spark, "open_paths", stored_path),
        create_input_df(spark, "pings", *late_pings),
    ).first()
    assert [coord.ts - T0 - PACIFIC_MIDNIGHT for coord in merged.coordinates] == [
        -5000,
        100,
        100,
        200,
        800,
    ]
    assert (merged.coordinates[1].lng, merged.local_date, merged.added) == (1.0, DAY, 3)


def test_incremental_loads_match_backfill_and_are_idempotent(spark, tmp_path):
    store = PathStore(spark, str(tmp_path))
    store.open_paths.initialize(
        create_input_df(spark, "open_paths", path(-60), path(5, agency_id="rail"))
    )
    first_df = create_input_df(spark, "pings", ping(-9000), ping(540), ping(2000))
    second_df = create_input_df(
        spark, "pings", ping(2600), ping(3201), ping(7, run_id="B")
    )
    for load_no, load_df in [(1, first_df), (2, second_df), (2, second_df)]:
        history.add_load(load_df, store, load_no)
    assert point_times(store.archive.read()) == [[-9000, -60, 540], [2000, 2600]]
    assert point_times(store.open_paths.read()) == [[5], [7], [3201]]


def test_late_insert_is_idempotent_and_preserves_unaffected_paths(spark, tmp_path):
    store = PathStore(spark, str(tmp_path))
    store.open_paths.initialize(
        create_input_df(
            spark, "open_paths", path(100, 200), path(900, 800, vehicle_id="43")
        )
    )
    for _ in range(2):
        history.insert_late_pings(
            create_input_df(spark, "pings", ping(150)), store, load_no=1
        )
    assert point_times(store.open_paths.read()) == [[100, 150, 200], [900, 800]]


def test_backfill_overwrites_previous_output(spark, tmp_path):
    history.backfill(
        create_input_df(spark, "pings", ping(0), ping(0, agency_id="rail")),
        str(tmp_path),
    )
    history.backfill(create_input_df(spark, "pings", ping(0), ping(60)), str(tmp_path))
    assert point_times(read_paths(spark, str(tmp_path))) == [[0, 60]]
