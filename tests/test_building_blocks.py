"""Test the skew-resistant operators against plain Python reference implementations."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import values
from vehiclepaths.operators import graphs, ordered
from vehiclepaths.operators.groups import exact_percentiles, first_per, last_per
from vehiclepaths.operators.joins import join_summary, salted_join
from vehiclepaths.operators.ordered import (
    number_segments,
    with_neighbors,
    with_bounded_lag,
)
from vehiclepaths.session import clone_session

timelines = st.lists(
    st.lists(st.integers(-30, 90), min_size=1, max_size=25), min_size=5, max_size=12
)
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def create_df(spark, column_names: str, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names.split())
    )


def create_events_df(spark, times_by_key: list[list[int]]):
    """Create shuffled (key, ts, place) rows, where `place` is the sort index within each key. One key is null."""
    rows = [
        (key or None, ts, index)
        for key, times in enumerate(times_by_key)
        for index, ts in enumerate(sorted(times))
    ]
    return create_df(spark, "key ts place", random.Random(0).sample(rows, len(rows)))


@few_examples
@given(timelines, st.sampled_from([1, 7]))
def test_segment_numbers_match_reference(spark, times_by_key, rows_per_window):
    events_df = create_events_df(spark, times_by_key)
    ts = F.col("ts")
    with patch("vehiclepaths.operators.ordered.ROWS_PER_WINDOW", rows_per_window):
        rows = number_segments(
            events_df, ["key"], ["ts", "place"], ts * 600, ts, lambda a, b: b - a > 9
        ).collect()
    assert len(rows) == sum(map(len, times_by_key))
    for row in rows:
        sorted_times = sorted(times_by_key[row.key or 0])
        boundaries = [
            later - earlier > 9
            for earlier, later in zip(sorted_times, sorted_times[1:])
        ]
        assert (row.segment_no, row.is_last) == (
            1 + sum(boundaries[: row.place]),
            not any(boundaries[row.place :]),
        )


@few_examples
@given(timelines, st.sampled_from([1, 7]))
def test_neighbors_skip_nulls(spark, times_by_key, rows_per_window):
    events_df = create_events_df(spark, times_by_key)
    ts = F.col("ts")
    with patch("vehiclepaths.operators.ordered.ROWS_PER_WINDOW", rows_per_window):
        rows = with_neighbors(
            events_df, ["key"], ["ts", "place"], ts * 600, F.when(ts % 3 == 0, ts)
        ).collect()
    assert len(rows) == sum(map(len, times_by_key))
    for row in rows:
        sorted_times = sorted(times_by_key[row.key or 0])
        assert row.previous == max(
            (t for t in sorted_times[: row.place] if t % 3 == 0), default=None
        )
        assert row.following == min(
            (t for t in sorted_times[row.place + 1 :] if t % 3 == 0), default=None
        )


def test_bounded_lag_crosses_block_boundaries(spark):
    ts = F.col("ts")
    result = with_bounded_lag(
        create_events_df(spark, [[0], list(range(-50, 50, 2))]),
        ["key"],
        ["ts"],
        ts,
        ts,
        reach_s=2,
    )
    assert values(result.where("key = 1"), "ts", "previous") == [(-50, None)] + [
        (n, n - 2) for n in range(-48, 50, 2)
    ]


def test_first_and_last_keep_whole_rows(spark):
    df = create_df(
        spark,
        "key rank value",
        [("a", 2, "late"), ("a", 1, None), (None, 5, "x"), (None, 6, "y")],
    )
    first_rows = first_per(df, ["key"], ["rank"], count_as="size")
    assert values(first_rows, "key", "value", "size") == [
        ("a", None, 2),
        (None, "x", 2),
    ]
    assert values(last_per(df, ["key"], ["rank"]), "value") == ["late", "y"]


def test_exact_percentiles_do_not_interpolate(spark):
    df = create_df(
        spark,
        "key value",
        [("a", n) for n in range(1, 31)] + [("b", 4), ("b", 4), ("b", 9), ("b", 9)],
    )
    result = exact_percentiles(
        df, ["key"], "value", {"low": 10, "median": 50, "high": 90}, count_as="size"
    )
    assert values(result, *result.columns) == [("a", 30, 3, 15, 27), ("b", 4, 4, 4, 9)]


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    left = create_df(
        spark,
        "key a",
        [("hot", n) for n in range(60)] + [("cold", 1), ("cold", 1), ("left only", 1)],
    )
    right = create_df(
        spark,
        "key b",
        [("hot", n) for n in range(20)] + [("cold", 2), ("right only", 1)],
    )
    joined = salted_join(left, right, ["key"], pairs_per_shard=50)
    assert values(joined, "key", "a", "b") == values(
        left.join(right, "key"), "key", "a", "b"
    )
    partition_ids = {
        row.task
        for row in joined.withColumn("task", F.spark_partition_id()).collect()
        if row.key == "hot"
    }
    assert len(partition_ids) > 1


def test_join_summary_splits_hot_key_across_partitions(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    df = (
        clone_session(spark, skew_join_conf)
        .range(50_000)
        .withColumn("key", F.least("id", F.lit(100)))
    )
    joined = join_summary(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined.toArrow().to_pandas().query("key == 100").task.nunique() > 1


def reference_shortest_distances(edges: list[tuple], source: int) -> dict[int, int]:
    distances, queue = {}, [(0, source)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = distance
            for _, neighbor, cost in filter(lambda edge: edge[0] == node, edges):
                heapq.heappush(queue, (distance + cost, neighbor))
    return distances


@pytest.mark.parametrize("edges_per_task", [25, 10_000])
def test_connected_components_of_chain_star_and_isolated_node(spark, edges_per_task):
    edges = [("bus", n, n + 1) for n in range(120)] + [
        ("bus", 500, n) for n in range(501, 560)
    ]
    edges += [("bus", 999, 999), ("rail", 0, 500)]
    members = defaultdict(set)
    for row in graphs.connected_components(
        create_df(spark, "agency_id a b", edges), edges_per_task
    ).collect():
        members[row.agency_id, row.component].add(row.node)
    assert sorted(members.values(), key=len) == [
        {999},
        {0, 500},
        set(range(500, 560)),
        set(range(121)),
    ]


def test_hop_counts_across_multiple_bitset_words(spark):
    rng = random.Random(3)
    node_pairs = {(n, rng.randrange(140)) for n in range(140) for _ in range(2)} | {
        (140, 141)
    }
    edges = [(a, b, 1) for pair in node_pairs for a, b in (pair, pair[::-1])]
    expected = [
        (a, b, hops)
        for a in range(142)
        for b, hops in reference_shortest_distances(edges, a).items()
        if a != b
    ]
    result = graphs.hop_counts(
        create_df(spark, "a b", sorted(node_pairs)).withColumn(
            "agency_id", F.lit("bus")
        )
    )
    assert values(result, "source", "node", "hops") == sorted(expected)


def test_each_hop_materializes_only_newly_reached_nodes(spark, monkeypatch):
    row_counts = []
    materialize_counted = graphs.materialize_counted

    def materialize_spy(*args):
        df, size = materialize_counted(*args)
        row_counts.append(df.count())
        return df, size

    monkeypatch.setattr(graphs, "materialize_counted", materialize_spy)
    graphs.hop_counts(
        create_df(spark, "agency_id a b", [("bus", n, n + 1) for n in range(3)])
    )
    assert row_counts == [4, 4, 2, 0]


@pytest.mark.parametrize("region_size", [20, 1000])
def test_shortest_costs_across_regions(spark, region_size):
    rng = random.Random(5)
    edges = [
        (a, max(0, a + rng.randint(-9, 9)), rng.randint(1, 50))
        for a in range(70)
        for _ in range(3)
    ]
    regions = {
        f"region_{endpoint}": F.floor(F.col(endpoint) / region_size)
        for endpoint in "ab"
    }
    edges_df = create_df(spark, "a b cost", edges).withColumns(
        {"agency_id": F.lit("bus"), **regions}
    )
    result = graphs.shortest_costs(
        edges_df, create_df(spark, "agency_id region node", [("bus", 0, 5)])
    )
    assert dict(values(result, "node", "total")) == reference_shortest_distances(
        edges, 5
    )
    assert result.count() > 40


def test_hot_keys_are_detected_and_counted_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", 5)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = (
        spark.range(20)
        .withColumn("key", F.lit("hot"))
        .mapInArrow(count_rows, "id bigint, key string")
    )
    ordered.with_neighbors(df, ["key"], ["id"], F.col("id"), F.col("id"))
    assert rows_scanned.value == 20
