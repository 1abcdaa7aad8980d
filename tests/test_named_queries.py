"""Run every named query on full test datasets and compare the results with its reference SQL."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_table, run_sql
from vehiclepaths.analytics import network
from vehiclepaths.operators import ordered
from vehiclepaths.plans import named_queries, sql
from vehiclepaths.sources.tables import load
from vehiclepaths.streaming import replay
from vehiclepaths.workspace import materialize

pytestmark = pytest.mark.whole_tables

QUERIES = named_queries()
DEFINED = sql.list_sql_queries()

# Columns with more than one valid result. The map, landing and streaming tests cover them.
NONDETERMINISTIC_COLUMNS = {
    "geojson_export": ["disk_name"],
    "land_vehicle_feed": ["line"],
    "stream_ping_dedup": ["ping_id", "lng", "lat", "is_zero"],
}

# Physical plan nodes that do not scale to large inputs.
FORBIDDEN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in FORBIDDEN_NODES if node in plan]


@pytest.fixture(scope="module", autouse=True)
def guarded_writes(spark):
    """Check the physical plan on every DataFrame write, so intermediate results are covered too."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_scalable_plan(df) or original_write(df)),
        )
        yield


def test_write_guard_rejects_cross_join(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def check(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark.newSession(), data_dir)
    assert_scalable_plan(result_df)
    if name in DEFINED:
        assert_same_table(
            result_df.drop(*NONDETERMINISTIC_COLUMNS.get(name, [])),
            run_sql(data_dir, sql.get_query_sql(name)),
        )
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def checks(request, spark, guarded_writes):
    """Submit all selected cases to a thread pool, since each is too small to use more than one or two cores."""
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, spark, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, checks, name, tables):
    request.getfixturevalue(tables)
    checks[tables, name].result()


def check_queries(spark, data_dir: str, query_names: list[str]) -> None:
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(lambda name: check(spark, data_dir, name), query_names))


def test_streaming_results_do_not_depend_on_batch_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(replay, "MIN_LOADS", 30)
    # The feed-to-archive pipeline has its own batch size test.
    query_names = [
        name
        for name in QUERIES
        if name.startswith("stream_") and name != "stream_feed_to_archive"
    ]
    # Start the queue tracker first because it is the slowest query.
    check_queries(
        spark,
        awkward_dir,
        sorted(query_names, key=lambda name: name != "stream_queue_tracker"),
    )


def test_hot_key_handling_preserves_results(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", 2)
    query_names = [
        "gap_paths",
        "assignment_paths",
        "incremental_paths",
        "track_vehicle_paths",
        "path_timeout_sweep",
    ]
    query_names += [
        "position_jumps",
        "feed_outages",
        "route_history",
        "paths_with_route_names",
        "route_changeovers",
    ]
    check_queries(spark, awkward_dir, query_names)


def test_partitioning_agency_graphs_preserves_results(spark, awkward_dir):
    archive_df = load(spark, awkward_dir, "archived_paths")
    partitioned_results = {
        "stop_clusters": network.stop_clusters(archive_df, edges_per_task=20),
        "interlined_route_groups": network.interlined_groups(
            archive_df, edges_per_task=5
        ),
        "travel_time_reach": network.travel_time_reach(archive_df, region_cells=4),
    }
    for name, result_df in partitioned_results.items():
        assert_same_table(result_df, run_sql(awkward_dir, sql.get_query_sql(name)))


def test_every_sql_statement_has_a_named_query():
    assert set(DEFINED) <= set(QUERIES)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("path_id <> 5"),
        lambda df: df.withColumn("length_m", F.col("length_m") * 1.000001),
        lambda df: df.withColumn("jump_count", F.col("jump_count").cast("int")),
    ],
    ids=["lost row", "changed value", "changed type"],
)
def test_table_comparison_detects_mismatches(spark, awkward_dir, spoil):
    corrupted_df = spoil(QUERIES["path_metrics"](spark, awkward_dir))
    with pytest.raises(AssertionError):
        assert_same_table(
            corrupted_df, run_sql(awkward_dir, sql.get_query_sql("path_metrics"))
        )
