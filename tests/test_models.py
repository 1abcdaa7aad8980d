"""Tests for model accuracy on held-out sample data and expected results on synthetic trips."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest

from tests.rows import (
    path,
    ping,
    point,
    read_rows,
    create_input_df,
    point_times,
    reference_track,
    values,
)
from vehiclepaths.jobs.maps import write_route_shapes
from vehiclepaths.models import (
    anomalies,
    assignments,
    shared_ids,
    streets,
    timetable,
    travel_times,
    variants,
)
from vehiclepaths.models.trips import filter_usable_trips
from vehiclepaths.plans import learning
from vehiclepaths.sources.tables import load


def long_trips(data_dir: str) -> list[dict]:
    paths = read_rows(data_dir, "archived_paths")
    holdout_dates = sorted({row["local_date"] for row in paths})[-4:]
    trips = [
        {
            **row,
            "track": reference_track(row),
            "held_out": row["local_date"] in holdout_dates,
        }
        for row in paths
    ]
    return [trip for trip in trips if len(trip["track"]) >= 10]


def remaining_seconds(data_dir: str, held_out: bool) -> dict[int, list[int]]:
    return {
        trip["path_id"]: [
            trip["track"][-1]["ts"] - pt["ts"] for pt in trip["track"][:-1]
        ]
        for trip in long_trips(data_dir)
        if trip["run_id"] is not None and trip["held_out"] == held_out
    }


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    rows = learning.trip_duration_model(spark, sample_dir).collect()
    expected = {
        path_id: seconds[0]
        for path_id, seconds in remaining_seconds(sample_dir, True).items()
    }
    assert sorted(row[:2] for row in rows) == sorted(expected.items())
    baseline = median(
        seconds[0] for seconds in remaining_seconds(sample_dir, False).values()
    )
    median_abs_error = median(abs(row.predicted_s - row.actual_s) for row in rows)
    assert median_abs_error <= 0.6 * median(
        abs(baseline - row.actual_s) for row in rows
    )


def test_arrival_model_outperforms_median_baseline(spark, sample_dir):
    rows = learning.arrival_time_model(spark, sample_dir).collect()
    expected = [
        (path_id, remaining_s)
        for path_id, seconds in remaining_seconds(sample_dir, True).items()
        for remaining_s in seconds
    ]
    assert sorted((row.path_id, row.actual_s) for row in rows) == sorted(expected)
    baseline = median(
        remaining_s
        for seconds in remaining_seconds(sample_dir, False).values()
        for remaining_s in seconds
    )
    mean_abs_error = mean(abs(row.predicted_s - row.actual_s) for row in rows)
    assert mean_abs_error <= 0.5 * mean(abs(baseline - row.actual_s) for row in rows)


def test_route_classifier_accuracy(spark, sample_dir):
    rows = learning.route_from_trace(spark, sample_dir).collect()
    assert sorted(row.path_id for row in rows) == sorted(
        t["path_id"] for t in long_trips(sample_dir) if t["held_out"]
    )
    assert mean(row.predicted_route_id == row.route_id for row in rows) >= 0.9
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_run_classifier_accuracy(spark, sample_dir):
    rows = learning.missing_run_model(spark, sample_dir).collect()
    expected_ids = [
        trip["path_id"]
        for trip in long_trips(sample_dir)
        if trip["held_out"] or trip["run_id"] is None
    ]
    assert sorted(row.path_id for row in rows) == sorted(expected_ids)
    assert (
        mean(
            row.predicted_run_id == row.run_id
            for row in rows
            if row.run_id and row.predicted_run_id
        )
        >= 0.85
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_variant_clusters_are_compact_ranked_by_size_and_deterministic(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    variant_by_path = dict(
        values(
            learning.route_variant_clusters(spark, data_dir), "path_id", "variant_no"
        )
    )
    repartitioned_df = filter_usable_trips(
        load(spark, data_dir, "archived_paths").repartition(5)
    )
    assert (
        dict(
            values(variants.cluster_variants(repartitioned_df), "path_id", "variant_no")
        )
        == variant_by_path
    )

    clusters_by_route = defaultdict(lambda: defaultdict(dict))
    for trip in long_trips(data_dir):
        sampled_points = [trip["track"][i] for i in (0, len(trip["track"]) // 2, -1)]
        cluster = clusters_by_route[trip["agency_id"], trip["route_id"]][
            variant_by_path.pop(trip["path_id"])
        ]
        cluster[trip["path_id"]] = [
            pt[axis] for pt in sampled_points for axis in ("lng", "lat")
        ]
    assert not variant_by_path

    def compute_sse(*clusters: dict) -> float:
        vectors = np.array(
            [vector for cluster in clusters for vector in cluster.values()]
        )
        return ((vectors - vectors.mean(axis=0)) ** 2).sum()

    for clusters in clusters_by_route.values():
        variants_by_size = sorted(
            clusters,
            key=lambda variant_no: (
                -len(clusters[variant_no]),
                min(clusters[variant_no]),
            ),
        )
        assert (
            variants_by_size == list(range(1, len(clusters) + 1))
            and len(clusters) <= variants.MAX_VARIANTS
        )
    within_cluster_sse = sum(
        compute_sse(cluster)
        for clusters in clusters_by_route.values()
        for cluster in clusters.values()
    )
    assert within_cluster_sse <= 0.15 * sum(
        compute_sse(*clusters.values()) for clusters in clusters_by_route.values()
    )


def street_position(step: float) -> tuple[float, float]:
    """Return (lng, lat) on a synthetic street that runs ten steps east, then ten north, at about 450 m per step."""
    return -118.0021 + 0.005 * min(step, 10), 34.0021 + 0.004 * max(step - 10, 0)


def trip(
    start: int = 0, steps=range(21), pace_s: int = 60, north: float = 0.0, **fields
) -> dict:
    positions = [street_position(step) for step in steps]
    return path(
        *[
            point(start + n * pace_s, lng, lat + north)
            for n, (lng, lat) in enumerate(positions)
        ],
        **fields,
    )


def trips(spark, *rows: dict):
    return filter_usable_trips(create_input_df(spark, "archived_paths", *rows))


def test_travel_time_predictions_use_fallbacks_and_do_not_leak_future_points(spark):
    train_df = trips(spark, *[trip(n * 86400) for n in range(3)])
    test_df = trips(
        spark, trip(), trip(steps=range(12)), trip(pace_s=90, agency_id="unseen")
    )
    assert (
        values(travel_times.predict_durations(train_df, test_df), "predicted_s")
        == [1200] * 3
    )
    assert (
        values(
            travel_times.predict_durations(train_df.limit(0), test_df), "predicted_s"
        )
        == [None] * 3
    )
    arrivals_df = travel_times.predict_arrivals(train_df, test_df.filter("path_id < 3"))
    assert (
        arrivals_df.count(),
        len(set(values(arrivals_df, "ts", "predicted_s"))),
    ) == (20 + 11, 20)


def test_classifiers_distinguish_direction_and_handle_unseen_data(spark):
    reversed_steps = range(20, -1, -1)
    train_df = trips(
        spark,
        trip(),
        trip(steps=reversed_steps, run_id="B"),
        trip(north=0.1, route_id="802"),
    )
    test_df = trips(
        spark,
        trip(steps=reversed_steps, route_id="x"),
        trip(north=1.0),
        trip(agency_id="unseen"),
        trip(steps=reversed_steps),
    )
    matched, unmatched, unseen_agency, _ = (
        assignments.predict_routes(train_df, test_df).orderBy("path_id").collect()
    )
    assert (matched.predicted_route_id, matched.confidence) == ("801", 1)
    assert (unmatched.predicted_route_id, unmatched.confidence) == ("801", 0)
    assert (unseen_agency.predicted_route_id, unseen_agency.confidence) == (None, None)
    predicted_runs = dict(
        values(
            assignments.predict_runs(train_df, test_df), "path_id", "predicted_run_id"
        )
    )
    assert (predicted_runs[1], predicted_runs[4]) == (None, "B")


@pytest.mark.parametrize("trips_per_shard, matches_per_pass", [(1, 1000), (100, 30)])
def test_route_predictions_do_not_depend_on_shard_or_pass_size(
    spark, monkeypatch, trips_per_shard, matches_per_pass
):
    monkeypatch.setattr(assignments, "TRIPS_PER_SHARD", trips_per_shard)
    monkeypatch.setattr(assignments, "MATCHES_PER_PASS", matches_per_pass)
    train_df = trips(
        spark, trip(), trip(route_id="twin"), trip(north=0.1, route_id="802")
    )
    test_df = trips(
        spark,
        trip(north=1.0),
        trip(),
        trip(north=0.1),
        trip(north=0.1, steps=range(-9, 1)),
        trip(north=2.0),
    )
    predictions = (
        assignments.predict_routes(train_df, test_df).orderBy("path_id").collect()
    )
    assert [row.predicted_route_id for row in predictions] == [
        "twin",
        "twin",
        "802",
        "802",
        "twin",
    ]
    assert [row.confidence for row in predictions] == pytest.approx([0, 0.5, 1, 0.1, 0])


def test_centerline_is_robust_to_outlier_trips(spark, tmp_path):
    rng = random.Random(1)
    phases = [rng.uniform(0.2, 0.8) for _ in range(15)]
    rows = [
        trip(steps=[0, 0, *np.arange(phase, 20), 20], north=rng.gauss(0, 5e-5))
        for phase in phases
    ]
    rows[0]["coordinates"][7]["lat"] += 1
    rows += [
        trip(north=0.05),
        trip(steps=range(10)),
        trip(run_id=None),
        trip(steps=[3] * 12, run_id="parked"),
    ]
    (centerline,) = write_route_shapes(
        create_input_df(spark, "archived_paths", *rows), str(tmp_path)
    ).collect()

    true_line = np.array([street_position(step) for step in np.linspace(0, 20, 2001)])
    offsets_m = [
        111195 * np.linalg.norm(true_line - position, axis=1).min()
        for position in centerline.positions
    ]
    assert median(offsets_m) < 10 and max(offsets_m) < 150
    assert np.allclose(
        [centerline.positions[0], centerline.positions[-1]],
        [street_position(0), street_position(20)],
        atol=2e-4,
    )
    assert centerline.trip_count == 16
    (feature,) = json.loads((tmp_path / "bus_shapes.geojson").read_text())["features"]
    assert feature["geometry"]["coordinates"] == centerline.positions


def test_timetable_finds_stops_and_regular_departures(spark):
    steps_with_dwells = [0, 0, 0, *range(1, 11), *range(10, 21), 20]
    rows = [
        trip(day * 86400 + start - 120 + delay, steps_with_dwells, vehicle_id=str(day))
        for day, delay in enumerate([0, 0, 60, -60])
        for start in (0, 1800)
    ]
    stops = (
        timetable.infer_timetable(trips(spark, *rows, trip(9000, steps_with_dwells)))
        .orderBy("stop_no")
        .collect()
    )
    assert np.allclose(
        [(stop.lng, stop.lat) for stop in stops],
        [street_position(0), street_position(10), street_position(20)],
    )
    assert [stop.weekday_times for stop in stops] == [
        ["13:00", "13:30"],
        ["13:10", "13:40"],
        ["13:21", "13:51"],
    ]
    assert [stop.weekend_times for stop in stops] == [[], [], []]


def test_timetable_ends_at_return_run_layover_stop(spark):
    outbound_trips = [
        trip(day * 86400, [0, 0, *range(1, 20), 19.5], vehicle_id=str(day))
        for day in range(3)
    ]
    return_trips = [
        trip(
            day * 86400 + 2000, [20, *range(20, 0, -1)], vehicle_id=str(day), run_id="B"
        )
        for day in range(3)
    ]
    stops_df = timetable.infer_timetable(
        trips(spark, *outbound_trips, *return_trips)
    ).filter("run_id = 'A'")
    assert np.allclose(
        values(stops_df, "stop_no", "lng", "lat", "offset_s"),
        [(1, *street_position(0), 0), (2, *street_position(20), 1200)],
    )


def test_anomalous_trips_have_high_scores_and_expected_reasons(spark):
    anomalous_trips = (
        trip(north=0.05),
        trip(pace_s=200),
        trip(steps=[*range(10), *[10] * 15, *range(11, 21)]),
    )
    normal_trips = [trip(n * 600, pace_s=58 + n % 5) for n in range(30)]
    rows = (
        anomalies.compute_anomaly_scores(trips(spark, *anomalous_trips, *normal_trips))
        .orderBy("path_id")
        .collect()
    )
    assert [row.reason for row in rows[:3]] == ["shape", "pace", "halts"]
    assert min(row.score for row in rows[:3]) > 3 > max(row.score for row in rows[3:])


def test_trips_with_at_least_two_points_have_anomaly_scores(spark):
    scores_df = anomalies.score_paths(
        create_input_df(
            spark, "archived_paths", trip(), trip(steps=[0, 1]), trip(steps=[0])
        )
    )
    assert [
        score is not None for _, score in values(scores_df, "path_id", "score")
    ] == [True, True, False]


def test_route_shapes_include_short_runs_and_exclude_trip_fragments(spark, tmp_path):
    rows = [
        trip(),
        trip(),
        *[trip(steps=[n, n + 1]) for n in range(9)],
        trip(steps=range(4), run_id="shuttle"),
    ]
    shapes_df = write_route_shapes(
        create_input_df(spark, "archived_paths", *rows), str(tmp_path)
    )
    assert values(shapes_df, "run_id", "trip_count") == [("A", 2), ("shuttle", 1)]


def test_map_matching_restores_corners_between_pings(spark):
    rows = [trip(steps=np.arange(phase, 20)) for phase in np.arange(0, 1, 0.05)]
    rows += [
        trip(steps=[9.5, 10.5], pace_s=601),
        trip(steps=[9.5, 10.5], agency_id="alone"),
    ]
    *matched_trips, long_gap_trip, isolated_trip = (
        streets.match_to_streets(create_input_df(spark, "archived_paths", *rows))
        .sort("path_id")
        .collect()
    )
    true_line = np.array([street_position(step) for step in np.linspace(0, 20, 2001)])

    def compute_max_offset_m(points) -> float:
        positions = np.array([(pt["lng"], pt["lat"]) for pt in points])
        midpoints = (positions[1:] + positions[:-1]) / 2
        return max(
            111195 * np.linalg.norm(true_line - position, axis=1).min()
            for position in [*positions, *midpoints]
        )

    assert (
        compute_max_offset_m(rows[10]["coordinates"])
        > 100
        > 40
        > max(compute_max_offset_m(row.coordinates) for row in matched_trips)
    )
    for input_row, row in zip(rows, matched_trips):
        timestamps = [pt.ts for pt in row.coordinates]
        assert timestamps == sorted(timestamps) and {
            pt["ts"] for pt in input_row["coordinates"]
        } <= set(timestamps)
    assert long_gap_trip.added_points == isolated_trip.added_points == 0


@pytest.mark.parametrize("knot_count", [2, 25, 300])
def test_pruned_street_graph_is_sparse_and_preserves_shortest_paths(
    monkeypatch, knot_count
):
    monkeypatch.setattr(streets, "COSTS_PER_BATCH", 7 * knot_count)
    rng = np.random.default_rng(0)
    x, y = np.divmod(np.sort(rng.choice(900, knot_count, replace=False)), 30)
    planar_coords = 40 * (
        x + rng.random(knot_count) + 1j * (y + rng.random(knot_count))
    )
    assert len(streets._build_pruned_edges(x, y, planar_coords)[0]) < 3 * knot_count

    squared_distances = np.abs(planar_coords[:, None] - planar_coords) ** 2
    min_costs = np.where(
        np.maximum(abs(x[:, None] - x), abs(y[:, None] - y)) <= streets.MAX_EDGE_CELLS,
        squared_distances,
        np.inf,
    )
    for via in range(knot_count):
        min_costs = np.minimum(min_costs, min_costs[:, [via]] + min_costs[via])
    sources = rng.permutation(knot_count)
    targets = np.roll(sources, 1)
    actual_costs = np.zeros(knot_count)
    for pair_indices, path_nodes, offsets in streets._StreetGraph(
        x, y, planar_coords
    ).cheapest_ways(sources, targets, squared_distances[sources, targets]):
        for pair_idx, nodes in zip(pair_indices, np.split(path_nodes, offsets[1:-1])):
            assert (nodes[0], nodes[-1]) == (sources[pair_idx], targets[pair_idx])
            actual_costs[pair_idx] = squared_distances[nodes[:-1], nodes[1:]].sum()
    assert actual_costs == pytest.approx(
        np.minimum(min_costs, squared_distances)[sources, targets]
    )


def test_vehicles_sharing_an_id_get_separate_paths_when_tracks_cross(spark):
    """Pings span an hour boundary. One vehicle starts reporting late and another misses two polls."""
    vehicles_by_age = {
        5: (range(20), 1),
        25: ([*range(8), *range(10, 20)], -1),
        26: (range(6, 20), 0.3),
    }
    pings = [ping(60 * poll) for poll in range(9)]
    expected = []
    for age, (polls, velocity) in vehicles_by_age.items():
        expected.append([3000 + 60 * poll - age for poll in polls])
        for poll, seconds in zip(polls, expected[-1]):
            lng, lat = street_position(10 + (poll - 10) * velocity + 4 * (age == 26))
            pings += [ping(seconds, age, vehicle_id="0000", lng=lng, lat=lat)] * 2
    assert point_times(
        shared_ids.split_shared_id_paths(create_input_df(spark, "pings", *pings))
    ) == sorted(expected)
