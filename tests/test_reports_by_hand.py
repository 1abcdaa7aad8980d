"""Test each report's boundary conditions on small synthetic inputs with hand-computed results.

`T0` is a Monday, 13:00 Pacific time. Unlike the SQL statements, these cases share no logic with the implementation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from tests.awkward_tables import write_tables
from tests.rows import (
    DAY,
    PACIFIC_MIDNIGHT,
    T0,
    UTC_MIDNIGHT,
    feed_item,
    message,
    path,
    ping,
    point,
    response,
    values,
)
from vehiclepaths.plans import named_queries

NEXT_DAY = DAY + timedelta(1)
METERS_PER_DEGREE = 6_371_000 * math.pi / 180
BUS = [{"agency_id": "bus"}]

# Maps each query name to a function returning the input tables, the columns to compare, and the sorted expected rows.
CASES: dict[str, Callable[[], tuple[dict, str, list]]] = {}


def case(build: Callable) -> Callable:
    CASES[build.__name__] = build
    return build


def lat_at(meters: float) -> float:
    return 34.0501 + meters / METERS_PER_DEGREE


def point_north(seconds: int, meters: float) -> dict:
    """Return a point `meters` north of the base latitude, at a fixed longitude."""
    return point(seconds, lat=lat_at(meters))


def point_in_cell(seconds: int, x: int, y: int = 0, grid: int = 200) -> dict:
    return point(seconds, (x + 0.5) / grid, (y + 0.5) / grid)


def two_vehicle_paths(*points: dict, **fields) -> list[dict]:
    return [path(*points, vehicle_id=vehicle, **fields) for vehicle in "ab"]


def archive(*paths: dict) -> dict:
    return {"archived_paths": list(paths)}


def catalog_response(seconds: int, name: str | None) -> dict:
    return response(seconds, {"id": 801, "display_name": name})


@case
def feed_validation():
    items = (
        feed_item(),
        feed_item(id=42, latitude=0),
        feed_item(id="7", run_id="A"),
        feed_item(longitude="1"),
        None,
    )
    polls = [
        response(0, *items),
        response(0, body="[]", date_header=None),
        response(0, body='{"items": {}}'),
    ]
    tables = {
        "agencies": BUS,
        "vehicle_snapshots": [*polls, response(0, body=None, agency_id="BUS")],
    }
    columns = "status header_ok item_count valid_items zero_items runless_items repeated_items"
    zero_counts = (0, 0, 0, 0, 0)
    expected = [
        ("bad_body", False, *zero_counts),
        ("no_items", True, *zero_counts),
        ("ok", True, 5, 3, 1, 2, 1),
    ]
    return tables, columns, [*expected, ("unknown_agency", True, *zero_counts)]


@case
def feed_outages():
    polls = [response(s) for s in (0, 150, 750, 1350.5)] + [
        response(s, body="{}") for s in (150, 200, 200, 9000)
    ]
    return (
        {"vehicle_snapshots": polls},
        "failed_responses splits_paths",
        [(0, True), (2, False)],
    )


@case
def feed_field_census():
    polls = [
        response(0, {"id": 1.5}, {"id": "1", "Id": None}, 7),
        response(60, {}, {"id": 2, "at": {"x": 1}}),
    ]
    expected = [
        ("Id", "null", 0.25, False),
        ("at", "object", 0.25, False),
        ("id", "number", 0.5, True),
    ]
    columns = "field_name json_type item_share is_known"
    return (
        {"vehicle_snapshots": polls},
        columns,
        [*expected, ("id", "string", 0.25, True)],
    )


@case
def quarantine_report():
    polls = [
        response(0, feed_item(id=None), feed_item(id=None), feed_item()),
        response(UTC_MIDNIGHT, feed_item(id=None)),
    ]
    tables = {
        "agencies": BUS,
        "vehicle_snapshots": polls,
        "ping_messages": [message(0, run_id=None)],
    }
    expected = [
        ("missing_attribute", DAY, 1),
        ("no_vehicle", DAY, 2),
        ("no_vehicle", NEXT_DAY, 1),
    ]
    return tables, "problem received_date rejected", expected


@case
def ping_quality_daily():
    pings = [
        ping(0, lng=None),
        ping(0, lng=0.0),
        ping(0, age=UTC_MIDNIGHT),
        ping(0, run_id=None, age=599),
    ]
    pings += [ping(60, lng=180.0, age=600), ping(120, lat=90.5)]
    columns = "local_date ping_count incomplete repeated zeroed kept out_of_range runless stale"
    return (
        {"pings": pings},
        columns,
        [(DAY, 5, 1, 0, 1, 3, 1, 1, 1), (NEXT_DAY, 1, 0, 1, 0, 0, 0, 0, 0)],
    )


@case
def path_timeout_sweep():
    pings = [*map(ping, (0, 120, 240, 361, 961)), ping(600, lat=0.0)]
    expected = [
        (120, 3, 1, 2, 240),
        (300, 2, 1, 1, 361),
        *[(timeout, 1, 1, 0, 961) for timeout in (600, 1200, 1800)],
    ]
    return (
        {"pings": pings},
        "timeout_s path_count drawable_paths hidden_points longest_s",
        expected,
    )


@case
def position_jumps():
    offsets_m = [9000, 0, 600, 100, 200, 5000, 9000]
    pings = [
        ping(10 * n, lat=lat_at(offset_m), route_id=str(n))
        for n, offset_m in enumerate(offsets_m)
    ]
    return {"pings": pings}, "ping_id speed_in_mps speed_out_mps", [(3, 60.0, 50.0)]


@case
def route_history():
    polls = [
        catalog_response(0, "lost the tie"),
        catalog_response(0, None),
        catalog_response(60, None),
        response(90, body="<html>"),
    ]
    polls += [
        catalog_response(120, "Blue"),
        response(180, body="{}"),
        catalog_response(240, "Blue"),
    ]
    expected = [
        (T0, T0 + 120, None, "renamed"),
        (T0 + 120, T0 + 180, "Blue", "removed"),
        (T0 + 240, None, "Blue", None),
    ]
    return (
        {"route_snapshots": polls},
        "unix_seconds(valid_from) unix_seconds(valid_to) route_name ended_by",
        expected,
    )


@case
def paths_with_route_names():
    polls = [
        catalog_response(60, "Blue"),
        response(90, body="null"),
        response(120),
        catalog_response(180, "Red"),
    ]
    tables = {
        "route_snapshots": polls,
        **archive(path(59), path(60), path(119), path(0, 120)),
    }
    expected = [
        (1, None, False, None),
        (2, 1, True, "Blue"),
        (3, 1, True, "Blue"),
        (4, 3, False, None),
    ]
    return tables, "path_id snapshot_id listed route_name", expected


@case
def route_coverage():
    paths = (
        path(0, 1, 2),
        path(0, 1, point(2, lng=0.0), local_date=NEXT_DAY),
        path(0, route_id="801 "),
    )
    routes = [{"agency_id": "bus", "route_id": route} for route in ("801", "802")]
    expected = [
        ("served", 2, 1, 2, NEXT_DAY),
        ("uncatalogued", 1, 0, 1, DAY),
        ("unserved", 0, 0, 0, None),
    ]
    return (
        {"routes": routes, **archive(*paths)},
        "status path_count drawable_paths service_days last_date",
        expected,
    )


@case
def path_points():
    stored_path = path(
        point(10, lat=91.0),
        point_north(10, 100),
        point_north(10, 999),
        point_north(0, 0),
        point_north(11, 600),
    )
    expected = [
        (1, None, None, None, 0.0),
        (2, 10, 100.0, 10.0, 100.0),
        (3, 1, 500.0, 500.0, 600.0),
    ]
    return (
        archive(stored_path, path(point(0, lng=0.0))),
        "point_no step_s step_m speed_mps along_m",
        expected,
    )


@case
def path_metrics():
    paths = (
        path(
            point_north(0, 0),
            point_north(10, 399),
            point_north(20, 800),
            point_north(50, 801),
        ),
        path(point(0, lng=0.0)),
        path(0),
    )
    expected = [
        (1, 4, 50, 1, 400.0, 10.0),
        (2, 0, None, 0, 0.0, None),
        (3, 1, 0, 0, 0.0, None),
    ]
    return (
        archive(*paths),
        "path_id point_count duration_s jump_count length_m speed_mps",
        expected,
    )


@case
def dwell_episodes():
    samples = [(0, 0), (60, 29), (120, 58), (180, 89), (299, 89), (900, 89), (1500, 89)]
    expected = [(T0, 120, 3, lat_at(29)), (T0 + 900, 600, 2, lat_at(89))]
    return (
        archive(path(*[point_north(*sample) for sample in samples])),
        "start_ts duration_s point_count lat",
        expected,
    )


@case
def slow_cells():
    stationary_paths = [
        path(*[point_in_cell(600 * n, x) for n in range(steps + 1)])
        for x, steps in ((2, 20), (1, 20), (0, 19))
    ]
    slow_path = path(
        *[point_north(10 * n, 5 * n) for n in range(21)], point_north(801, 105)
    )
    expected = [(1, 1, 20, 0.0), (2, 2, 20, 0.0), (3, -23650, 20, 0.5)]
    return (
        archive(*stationary_paths, slow_path),
        "slow_rank cell_x step_count speed_mps",
        expected,
    )


@case
def route_speed_by_hour():
    sunday_night = PACIFIC_MIDNIGHT - 86400 - 1
    weekday_path = path(
        point_north(3599, 0),
        point_north(3699, 300),
        point_north(3700, 900),
        point_north(4301, 900),
    )
    paths = (
        weekday_path,
        path(point_north(sunday_night, 0), point_north(sunday_night + 100, 100)),
        path(0, 60, route_id="parked"),
    )
    expected = [
        ("801", False, 13, 1, 3.0, 1.5),
        ("801", True, 23, 1, 1.0, 0.5),
        ("parked", False, 13, 1, 0.0, None),
    ]
    return (
        archive(*paths),
        "route_id is_weekend local_hour step_count speed_mps relative_speed",
        expected,
    )


@case
def off_route_paths():
    detour_points = [point_in_cell(60 * n, x) for n, x in enumerate([2, 1, 2, 3, 4, 0])]
    paths = [
        *two_vehicle_paths(point_in_cell(0, 0, 1)),
        path(*detour_points),
        path(*detour_points[:4]),
    ]
    paths += [
        path(*detour_points, route_id="two vehicles"),
        path(0, route_id="two vehicles", vehicle_id="a"),
    ]
    return (
        archive(*paths),
        "path_id point_count off_points longest_stretch first_off_ts",
        [(3, 6, 4, 3, T0)],
    )


@case
def service_rollup():
    trip = point_north(0, 0), point_north(10, 100), point_north(11, 900)
    paths = (
        path(*trip, run_id=None),
        path(*trip, run_id=None),
        path(point(0, lng=0.0), local_date=NEXT_DAY),
    )
    totals = (2, 1, 11, 100.0)
    daily_rows = [("route_day", 1, 1, 0, 0.0), ("route_day", 1, 1, 11, 100.0)]
    expected = [
        ("agency", *totals),
        ("route", *totals),
        *daily_rows,
        ("total", *totals),
    ]
    return (
        archive(*paths),
        "grain path_count vehicle_count service_s distance_m",
        expected,
    )


@case
def vehicle_utilization():
    paths = (
        path(100, 0),
        path(10, 20, route_id="802"),
        path(50, 150),
        path(400),
        path(500, 600),
    )
    columns = "path_count route_count first_ts last_ts busy_s overlap_s longest_break_s"
    return archive(*paths), columns, [(5, 2, T0, T0 + 600, 250, 60, 250)]


@case
def peak_vehicles():
    paths = (
        path(0, 100),
        path(0, 50),
        path(100, 200, vehicle_id="b"),
        path(150, vehicle_id="c"),
    )
    return archive(*paths), "peak_vehicles peak_ts vehicle_count", [(2, T0 + 100, 3)]


@case
def run_time_percentiles():
    paths = [path(7199, 7199, 7199 + 10 * n) for n in [1, *range(1, 11)]] + [
        path(0, 999),
        path(7200, 7201, 7202),
    ]
    return (
        archive(*paths),
        "band_hour path_count p10_s p50_s p90_s",
        [(12, 10, 10, 50, 90), (15, 1, 2, 2, 2)],
    )


@case
def route_headways():
    arrivals = [
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (120, "a"),
        (200, "a"),
        (3800, "b"),
        (7401, "a"),
    ]
    paths = [
        path(seconds, seconds + 5, vehicle_id=vehicle) for seconds, vehicle in arrivals
    ] + [path(9, run_id=None)]
    columns = "headway_count mean_headway_s short_headways expected_wait_s"
    return archive(*paths), columns, [(3, 1240.0, 1, (120**2 + 3600**2) / (2 * 3720))]


@case
def vehicle_bunching():
    observations = [
        ("a", 0, 5000, "A"),
        ("a", 59, 0, "A"),
        ("b", 1, 199, "A"),
        ("c", 2, 400, "A"),
        ("d", 3, 0, "B"),
    ]
    observations += [("e", 4, 0, "A"), ("e", 5, 0, None), ("f", 60, 0, "A")]
    pings = [
        ping(seconds, vehicle_id=vehicle, lat=lat_at(m), run_id=run)
        for vehicle, seconds, m, run in observations
    ]
    return (
        {"pings": pings},
        "hour_ts sightings bunched_sightings bunched_vehicles",
        [(T0, 5, 2, 2)],
    )


@case
def route_changeovers():
    spans = [
        (0, 100, "x"),
        (0, 100, "x"),
        (100, 200, "y"),
        (3800, 3900, "y"),
        (3899, 4000, "x"),
        (7601, 7700, "y"),
    ]
    paths = [path(start, end, route_id=route) for start, end, route in spans]
    expected = [("x", "y", 1, 0.0), ("y", "y", 1, 3600.0)]
    return (
        archive(*paths),
        "from_route_id to_route_id changeovers mean_pause_s",
        expected,
    )


@case
def trip_endpoint_flows():
    def make_trip(from_x: int, to_x: int, duration_s: int) -> dict:
        return path(
            point_in_cell(0, from_x, grid=100),
            1,
            point_in_cell(duration_s, to_x, grid=100),
        )

    paths = (
        make_trip(-1, 2, 100),
        make_trip(-1, 2, 100),
        make_trip(-1, 2, 300),
        make_trip(2, -1, 50),
        make_trip(2, 2, 60),
        path(0, 60),
    )
    expected = [(-1, 2, 2, 0.5, 200.0), (2, -1, 1, 0.25, 50.0), (2, 2, 1, 0.25, 60.0)]
    return (
        archive(*paths),
        "from_x to_x path_count route_share mean_duration_s",
        expected,
    )


@case
def stop_clusters():
    def make_stop(x: int, y: int, duration_s: int = 600) -> list[dict]:
        return [point_in_cell(0, x, y, 5000), point_in_cell(duration_s, x, y, 5000)]

    dense_cell_paths = [
        row
        for cell in ((0, 1), (1, 0), (2, 1), (4, 1))
        for row in two_vehicle_paths(*make_stop(*cell))
    ]
    paths = (
        *dense_cell_paths,
        path(*make_stop(3, 1)),
        path(*make_stop(3, 1)),
        *two_vehicle_paths(*make_stop(3, 1, 601)),
    )
    return (
        archive(*paths),
        "cell_x cell_y cell_count halt_count lng",
        [(0, 1, 3, 6, 0.0003), (4, 1, 1, 2, 0.0009)],
    )


def route_chain_tables() -> dict:
    """Build tables where routes Z and a share two cells, a and b share one, and only one vehicle on c overlaps b."""
    cells_by_route = {"Z": (0, 1, 2), "a": (1, 2, 3, 4), "b": (4, 5), "c": (9,)}
    paths = [
        two_vehicle_paths(*[point_in_cell(0, x) for x in cells], route_id=route)
        for route, cells in cells_by_route.items()
    ]
    return archive(*sum(paths, []), path(point_in_cell(0, 5), route_id="c"))


@case
def route_overlap():
    expected = [("Z", "a", 3, 4, 2, 0.4), ("a", "b", 4, 2, 1, 0.2)]
    return (
        route_chain_tables(),
        "route_a route_b cells_a cells_b shared_cells jaccard",
        expected,
    )


@case
def route_transfer_hops():
    return (
        route_chain_tables(),
        "route_a route_b transfers",
        [("Z", "a", 1), ("Z", "b", 2), ("a", "b", 1)],
    )


@case
def interlined_route_groups():
    paths = [
        path(0, vehicle_id=vehicle, route_id=route)
        for vehicle, route in ("1a", "1b", "2b", "2Z")
    ]
    expected = [("Z", "Z", 3, 1), ("a", "Z", 3, 1), ("b", "Z", 3, 2), ("c", "c", 1, 0)]
    tables = archive(*paths, path(0, vehicle_id="1", route_id="c", local_date=NEXT_DAY))
    return tables, "route_id group_route_id group_size direct_links", expected


@case
def travel_time_reach():
    durations_by_edge = {
        (1, 2): (100, 500),
        (2, 3): (50, 50),
        (1, 3): (600, 600),
        (0, 1): (9, 9),
        (3, 4): (60, 601),
    }
    paths = [
        path(
            point_in_cell(0, start, grid=100),
            point_in_cell(seconds, end, grid=100),
            vehicle_id=str(vehicle),
        )
        for (start, end), durations in durations_by_edge.items()
        for vehicle, seconds in enumerate(durations)
    ]
    return archive(*paths), "cell_x travel_s", [(1, 0), (2, 100), (3, 150)]


@case
def archive_audit():
    invalid_path = path(601, 0, point(0, 0.0, 91.0), 1201)
    paths = (
        path(0, point(600, lng=180.0)),
        invalid_path,
        path(PACIFIC_MIDNIGHT),
        path(PACIFIC_MIDNIGHT - 1),
    )
    columns = "path_id zero_points out_of_range_points backward_steps repeated_times long_gaps misdated"
    return (
        archive(*paths),
        columns,
        [(2, 1, 1, 1, 1, 1, False), (3, 0, 0, 0, 0, 0, True)],
    )


@case
def archive_stitch():
    paths = (
        path(point(1000, lng=0.0)),
        path(0, 1000, local_date=NEXT_DAY),
        path(10),
        path(1600),
        path(2201),
    )
    expected = [
        (2, NEXT_DAY, 4, T0 + 1600, [-118.25, -118.25, 0, -118.25]),
        (5, DAY, 1, T0 + 2201, [-118.25]),
    ]
    return (
        archive(*paths),
        "path_id local_date fragments latest_ts coordinates.lng",
        expected,
    )


@case
def route_day_buckets():
    paths = path(0, 90), path(60, vehicle_id="43"), path(60)
    return (
        archive(*paths),
        "pk sk path_ids point_count vehicle_count",
        [("bus$801", f"paths${DAY}", [2, 3, 1], 4, 2)],
    )


@case
def hourly_path_slices():
    expected = [
        (T0, 2, [T0, T0 + 3599, T0 + 3600]),
        (T0 + 3600, 1, [T0 + 3600, T0 + 11000]),
        (T0 + 10800, 1, [T0 + 11000]),
    ]
    return (
        archive(path(3600, 0, 3599, 11000)),
        "hour_ts own_points coordinates.ts",
        expected,
    )


@case
def map_frames():
    paths = path(point(30, lng=1.0), point(120, lng=4.0), point(721, lng=9.0)), path(
        point(120, lng=7.0), 181
    )
    expected = [
        (T0 + 60, 1, 2.0, True),
        (T0 + 120, 1, 4.0, False),
        (T0 + 180, 2, 7 - 125.25 * 60 / 61, True),
    ]
    return archive(*paths), "frame_ts path_id lng interpolated", expected


@case
def density_tiles():
    boundary_position = {"lng": 180.0, "lat": -1e-6}
    pings = [
        ping(0, **boundary_position),
        ping(0),
        ping(60, **boundary_position),
        ping(0, agency_id="rail", **boundary_position),
        ping(120, lat=85.01),
    ]
    expected = [
        (zoom, 2**zoom - 1, 2**zoom // 2, 3, 2, 2) for zoom in (8, 10, 12, 14, 16)
    ]
    return (
        {"pings": pings},
        "zoom tile_x tile_y report_count vehicle_count route_count",
        expected,
    )


@case
def approx_busy_cells():
    counts_by_cell = {0: 993, 1: 5, 2: 2}
    pings = [
        ping(0, lng=(x + 0.5) / 200, vehicle_id=None)
        for x, count in counts_by_cell.items()
        for _ in range(count)
    ]
    return (
        {"pings": [*pings, ping(0, lat=0.0)]},
        "cell_x agency_pings ping_estimate",
        [(0, 1000, 993), (1, 1000, 5)],
    )


def check(spark, folder, name: str) -> None:
    tables, columns, expected = CASES[name]()
    result_df = named_queries()[name](spark, write_tables(folder, tables))
    actual_df = result_df.selectExpr(
        *[f"{column} AS column_{n}" for n, column in enumerate(columns.split())]
    )
    expected_approx = [
        tuple(
            pytest.approx(value, 1e-8) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
    assert values(actual_df, *actual_df.columns) == expected_approx


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since each uses only one core."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == "test_report"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(check, spark, tmp_path_factory.mktemp(name), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report(checks, name):
    checks[name].result()
