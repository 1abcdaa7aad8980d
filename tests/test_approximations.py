"""Check the error bounds of approximate queries against brute-force results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.rows import (
    path,
    point,
    read_rows,
    create_input_df,
    point_times,
    reference_track,
)
from vehiclepaths.analytics import estimates, lookalikes
from vehiclepaths.analytics.simplify import simplify_paths
from vehiclepaths.plans import quality, reports
from vehiclepaths.sources.folders import empty_dataframe


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_fleet_counts(spark, data_dir):
    vehicles = defaultdict(list)
    for ping in read_rows(data_dir, "pings"):
        group = ping["agency_id"], ping["route_id"], ping["local_date"]
        if None not in (ping["vehicle_id"], ping["route_id"]):
            for depth, grain in enumerate(("total", "agency", "route", "route_day")):
                vehicles[grain, *group[:depth], *[None] * (3 - depth)].append(
                    (ping["agency_id"], ping["vehicle_id"])
                )
    rows = reports.approx_fleet_counts(spark, data_dir).collect()
    assert len(rows) == len(vehicles)
    for row in rows:
        assert row.ping_count == len(vehicles[row[:4]])
        assert row.vehicle_estimate == pytest.approx(
            len(set(vehicles[row[:4]])), rel=0.05, abs=1
        )


def test_sketch_size_is_bounded_for_large_fleet(spark):
    pings = spark.range(300_000).selectExpr(
        "'bus' AS agency_id",
        "'1' AS route_id",
        "date '2020-08-17' AS local_date",
        "string(id) AS vehicle_id",
    )
    sketches = estimates.build_fleet_sketches(pings)
    assert len(sketches.first().vehicles) < 20_000
    assert estimates.estimate_fleet_counts(
        sketches
    ).first().vehicle_estimate == pytest.approx(300_000, rel=0.03)


def test_report_age_quantiles(spark, data_dir):
    ages = defaultdict(list)
    for ping in read_rows(data_dir, "pings"):
        for day in (ping["local_date"], None):
            ages[ping["agency_id"], day].append(ping["seconds_since_report"])
    rows = quality.approx_report_age(spark, data_dir).collect()
    assert len(rows) == len(ages)
    for row in rows:
        group = np.array(ages[row.agency_id, row.local_date])
        assert (row.ping_count, row.max_age_s) == (len(group), group.max())
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ):
            assert (
                (group < estimate).mean() - 0.005
                <= quantile
                <= (group <= estimate).mean() + 0.005
            )


@pytest.mark.parametrize("with_delegates", [True, False])
def test_lookalikes_meet_threshold_and_include_all_highly_similar_paths(
    spark, data_dir, monkeypatch, with_delegates
):
    if not with_delegates:
        empty_candidates = empty_dataframe(spark, "shape bigint, partner bigint")
        monkeypatch.setattr(
            lookalikes, "_delegate_candidates", lambda _: empty_candidates
        )
    paths = read_rows(data_dir, "archived_paths")
    for path_row in paths:
        valid_points = [
            p
            for p in path_row["coordinates"]
            if 0 < abs(p["lng"]) <= 180 and 0 < abs(p["lat"]) <= 90
        ]
        path_row["cells"] = {
            (math.floor(100 * p["lng"]), math.floor(100 * p["lat"]))
            for p in valid_points
        }
    paths = [path_row for path_row in paths if len(path_row["cells"]) >= 5]
    similarity = {
        (a["path_id"], b["path_id"]): len(a["cells"] & b["cells"])
        / len(a["cells"] | b["cells"])
        for a in paths
        for b in paths
        if a["agency_id"] == b["agency_id"] and a["route_id"] != b["route_id"]
    }
    rows = quality.approx_lookalike_paths(spark, data_dir).collect()
    matched_ids = {row.path_id for row in rows}
    required_ids = {a for (a, _), score in similarity.items() if score >= 0.8}
    assert (
        required_ids and required_ids <= matched_ids and len(matched_ids) == len(rows)
    )
    assert all(
        row.similarity == similarity[row.path_id, row.partner_path_id] >= 0.6
        for row in rows
    )


def distance_to_segment_m(
    position: np.ndarray, start: np.ndarray, end: np.ndarray
) -> float:
    direction = end - start
    fraction = (
        np.clip((position - start) @ direction / (direction @ direction), 0, 1)
        if direction.any()
        else 0
    )
    return float(np.linalg.norm(position - start - fraction * direction))


def recursive_point_count(line: np.ndarray) -> int:
    distances = [
        distance_to_segment_m(position, line[0], line[-1]) for position in line[1:-1]
    ]
    if max(distances, default=0) <= 25:
        return min(len(line), 2)
    split = int(np.argmax(distances)) + 1
    return (
        recursive_point_count(line[: split + 1])
        + recursive_point_count(line[split:])
        - 1
    )


def test_simplified_paths_meet_distance_and_point_count_bounds(spark, data_dir):
    tracks = {
        path_row["path_id"]: reference_track(path_row)
        for path_row in read_rows(data_dir, "archived_paths")
    }
    rows = reports.path_simplify(spark, data_dir).collect()
    assert sorted(row.path_id for row in rows) == sorted(
        path_id for path_id, track in tracks.items() if track
    )
    reference_count = 0
    for row in rows:
        track = tracks[row.path_id]
        line = 111195 * np.array(
            [
                [p["lng"] * math.cos(math.radians(track[0]["lat"])), p["lat"]]
                for p in track
            ]
        )
        kept_indices = [track.index(p.asDict()) for p in row.coordinates]
        assert kept_indices == sorted({0, *kept_indices, len(track) - 1})
        assert (row.track_points, row.kept_points) == (len(track), len(kept_indices))
        for start, end in zip(kept_indices, kept_indices[1:]):
            assert all(
                distance_to_segment_m(position, line[start], line[end]) <= 25.001
                for position in line[start + 1 : end]
            )
        reference_count += recursive_point_count(line)
    assert sum(row.kept_points for row in rows) <= 1.01 * reference_count


def test_simplification_keeps_turnaround_point_of_round_trip(spark):
    round_trip = [
        point(60 * n, lng=-118 + 0.01 * lng_step)
        for n, lng_step in enumerate([0, 1, 2, 1, 0])
    ]
    assert point_times(
        simplify_paths(
            create_input_df(spark, "archived_paths", path(*round_trip), path(7))
        )
    ) == [[0, 120, 240], [7]]
