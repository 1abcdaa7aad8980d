"""Analyze the transit network from observed paths: stops, route overlap, transfers and travel times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.functions import bitsets, geo, points
from vehiclepaths.functions.geo import CELL, CURB_GRID, DISTRICT_GRID, STREET_GRID
from vehiclepaths.operators import graphs, tracks
from vehiclepaths.operators.groups import exact_percentiles
from vehiclepaths.operators.joins import join_summary, salted_join
from vehiclepaths.schemas import ROUTE_KEY, VEHICLE_KEY
from vehiclepaths.workspace import materialize

# Side length, in district cells, of the region each task handles in the shortest-path search.
REGION_CELLS = 128
_NUMBERING_SHARDS = 64


def has_multiple_vehicles() -> Column:
    """Return an aggregate that checks for more than one vehicle ID, ruling out a single faulty receiver."""
    return F.min("vehicle_id") != F.max("vehicle_id")


def find_stationary_points(tracks_df: DataFrame, *columns: str) -> DataFrame:
    """Return track points where a vehicle was stationary until its next report, with the curb cell as `node`."""
    start = F.col("start")
    return (
        tracks.track_pairs(tracks_df, *columns)
        .filter(points.is_still(start, F.col("end")))
        .select(
            *columns,
            "start.lng",
            "start.lat",
            "start.ts",
            geo.cell_id(start, CURB_GRID).alias("node"),
        )
    )


def find_stop_cells(
    stationary_points: DataFrame, edges_per_task: int = graphs.EDGES_PER_TASK
) -> DataFrame:
    """Return curb cells (`node`) where multiple vehicles stopped. Adjacent cells share a `component`."""
    cell_key = ["node", "agency_id"]
    dense_cells = (
        stationary_points.groupBy(cell_key)
        .agg(has_multiple_vehicles().alias("is_dense"))
        .filter("is_dense")
    )
    adjacency_edges = (
        dense_cells.select(
            "agency_id",
            F.col("node").alias("a"),
            F.explode(geo.neighborhood_cell_ids(F.col("node"))).alias("node"),
        )
        .filter(F.col("a") <= F.col("node"))
        .join(dense_cells, cell_key, "left_semi")
        .withColumnRenamed("node", "b")
    )
    return graphs.connected_components(adjacency_edges, edges_per_task)


def stop_clusters(
    paths: DataFrame, edges_per_task: int = graphs.EDGES_PER_TASK
) -> DataFrame:
    """Detect stops and terminals by clustering adjacent curb cells where multiple vehicles stopped."""
    cell_stats = materialize(
        find_stationary_points(tracks.with_track(paths), *VEHICLE_KEY, "route_id")
        .groupBy("node", *VEHICLE_KEY, "route_id")
        .agg(
            F.count("*").alias("halts"),
            F.sum("lng").alias("lng_sum"),
            F.sum("lat").alias("lat_sum"),
        )
    )
    return (
        cell_stats.join(
            find_stop_cells(cell_stats, edges_per_task), ["agency_id", "node"]
        )
        .groupBy("agency_id", "component")
        .agg(
            *geo.unpack_cell(F.min("node")),
            F.count_distinct("node").alias("cell_count"),
            F.sum("halts").alias("halt_count"),
            F.count_distinct("route_id").alias("route_count"),
            (F.sum("lng_sum") / F.sum("halts")).alias("lng"),
            (F.sum("lat_sum") / F.sum("halts")).alias("lat"),
        )
        .drop("component")
    )


def _assign_route_numbers(df: DataFrame) -> DataFrame:
    """Assign a contiguous, zero-based `route_no` to each agency's routes, numbering shards in parallel."""
    routes = df.select(
        *ROUTE_KEY,
        F.pmod(F.xxhash64("route_id"), F.lit(_NUMBERING_SHARDS)).alias("shard"),
    ).distinct()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("agency_id").orderBy("shard")
    )
    offsets = (
        routes.groupBy("agency_id", "shard")
        .count()
        .withColumn("offset", cumulative_count - F.col("count"))
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("agency_id", "shard").orderBy("route_id")
    )
    route_no = (F.col("offset") + shard_row_number - 1).alias("route_no")
    return materialize(
        routes.join(offsets, ["agency_id", "shard"]).select(*ROUTE_KEY, route_no)
    )


def interlined_groups(
    paths: DataFrame, edges_per_task: int = graphs.EDGES_PER_TASK
) -> DataFrame:
    """Group routes that are linked, directly or transitively, by sharing a vehicle on the same day.

    Avoids generating all route pairs per vehicle-day. Grouping links each route to the vehicle-day's
    minimum route ID, and direct links are counted by merging the daily route sets as bitsets.
    """
    vehicle_day_key = [*VEHICLE_KEY, "local_date"]
    served_routes = materialize(paths.select(*vehicle_day_key, "route_id").distinct())
    edges = (
        join_summary(
            served_routes,
            served_routes.groupBy(vehicle_day_key).agg(F.min("route_id").alias("a")),
            vehicle_day_key,
        )
        .select("agency_id", "a", F.col("route_id").alias("b"))
        .distinct()
    )
    members = graphs.connected_components(edges, edges_per_task).withColumnRenamed(
        "node", "route_id"
    )
    groups = members.groupBy("agency_id", "component").agg(
        F.min("route_id").alias("group_route_id"), F.count("*").alias("group_size")
    )

    route_no = F.col("route_no")
    route_bitsets = (
        served_routes.join(_assign_route_numbers(served_routes), list(ROUTE_KEY))
        .groupBy(*vehicle_day_key, bitsets.word_index(route_no).alias("word"))
        .agg(F.bit_or(bitsets.bit_mask(route_no)).alias("bits"))
    )
    link_counts = (
        salted_join(served_routes, route_bitsets, vehicle_day_key)
        .groupBy(*ROUTE_KEY, "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("routes"))
        .groupBy(*ROUTE_KEY)
        .agg((F.sum("routes") - 1).alias("direct_links"))
    )
    return (
        join_summary(members, groups, ("agency_id", "component"))
        .join(link_counts, list(ROUTE_KEY))
        .select(*ROUTE_KEY, "group_route_id", "group_size", "direct_links")
    )


def _route_cell_bitmaps(paths: DataFrame) -> DataFrame:
    """Encode the street cells used by multiple vehicles of a route as one `bits` mask per 8x8 patch."""
    x, y = F.col("cell_x"), F.col("cell_y")
    return materialize(
        paths.select(*ROUTE_KEY, "vehicle_id", F.explode("coordinates").alias("point"))
        .filter(geo.is_plausible(F.col("point")))
        .withColumn("cell", geo.cell(F.col("point"), STREET_GRID))
        .select("cell.*", *ROUTE_KEY, "vehicle_id")
        .distinct()
        .groupBy(*CELL, *ROUTE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .groupBy(
            *ROUTE_KEY,
            F.shiftright(x, 3).alias("patch_x"),
            F.shiftright(y, 3).alias("patch_y"),
        )
        .agg(
            F.bit_or(bitsets.bit_mask(x.bitwiseAND(7) * 8 + y.bitwiseAND(7))).alias(
                "bits"
            )
        )
    )


def _count_shared_cells(bitmaps: DataFrame) -> DataFrame:
    """Count the `shared_cells` of each pair of overlapping routes.

    Routes are compared only in patches they both cover, 64 cells at a time. The join is salted
    to mitigate skew from patches that many routes cross.
    """
    a, b = (
        bitmaps.withColumnsRenamed(
            {"route_id": f"route_{side}", "bits": f"bits_{side}"}
        )
        for side in "ab"
    )
    shared_bits = F.col("bits_a").bitwiseAND(F.col("bits_b"))
    return (
        salted_join(a, b, ("agency_id", "patch_x", "patch_y"))
        .filter((F.col("route_a") < F.col("route_b")) & (shared_bits != 0))
        .groupBy("agency_id", "route_a", "route_b")
        .agg(F.sum(F.bit_count(shared_bits)).alias("shared_cells"))
    )


def _join_routes_to_pairs(
    pairs: DataFrame, routes: DataFrame, join_key: str, rename_templates: dict[str, str]
) -> DataFrame:
    """Join `routes` to both sides of each pair, renaming columns with `rename_templates` ({} is a or b)."""
    for side in "ab":
        renamed_routes = routes.withColumnsRenamed(
            {name: template.format(side) for name, template in rename_templates.items()}
        )
        pairs = pairs.join(
            renamed_routes, ["agency_id", rename_templates[join_key].format(side)]
        )
    return pairs


def route_overlap(paths: DataFrame) -> DataFrame:
    """Compute shared street cells and Jaccard similarity for each pair of an agency's overlapping routes."""
    bitmaps = _route_cell_bitmaps(paths)
    cell_counts = bitmaps.groupBy(*ROUTE_KEY).agg(
        F.sum(F.bit_count("bits")).alias("cells")
    )
    pairs = _join_routes_to_pairs(
        _count_shared_cells(bitmaps),
        cell_counts,
        "route_id",
        {"route_id": "route_{}", "cells": "cells_{}"},
    )
    shared_cells = F.col("shared_cells")
    jaccard = shared_cells / (F.col("cells_a") + F.col("cells_b") - shared_cells)
    return pairs.select(
        "agency_id",
        "route_a",
        "route_b",
        "cells_a",
        "cells_b",
        shared_cells,
        jaccard.alias("jaccard"),
    )


def transfer_hops(paths: DataFrame) -> DataFrame:
    """Compute the minimum number of transfers between each pair of an agency's connected routes."""
    bitmaps = _route_cell_bitmaps(paths)
    route_numbers = _assign_route_numbers(bitmaps)
    rename_templates = {"route_id": "route_{}", "route_no": "{}"}
    edges = _join_routes_to_pairs(
        _count_shared_cells(bitmaps), route_numbers, "route_id", rename_templates
    )
    hops = graphs.hop_counts(edges)
    return (
        _join_routes_to_pairs(
            hops.withColumnsRenamed({"source": "a", "node": "b"}),
            route_numbers,
            "route_no",
            rename_templates,
        )
        .filter(F.col("route_a") < F.col("route_b"))
        .select("agency_id", "route_a", "route_b", F.col("hops").alias("transfers"))
    )


def _build_travel_time_edges(paths: DataFrame) -> DataFrame:
    """Build directed district-cell edges (`a`, `b`) used by multiple vehicles, with median travel time as `cost`."""
    a, b = (
        geo.cell_id(F.col(endpoint), DISTRICT_GRID) for endpoint in ("start", "end")
    )
    edge_key = ["a", "b", "agency_id"]
    transitions = materialize(
        tracks.extract_steps(paths, *VEHICLE_KEY)
        .select(*VEHICLE_KEY, a.alias("a"), b.alias("b"), "seconds")
        .filter(F.col("a") != F.col("b"))
    )
    confirmed_edges = (
        transitions.groupBy(edge_key)
        .agg(has_multiple_vehicles().alias("is_confirmed"))
        .filter("is_confirmed")
    )
    costs = exact_percentiles(
        transitions, edge_key, "seconds", {"cost": 50}, count_as="steps"
    )
    return materialize(costs.join(confirmed_edges, edge_key, "left_semi").drop("steps"))


def travel_time_reach(paths: DataFrame, region_cells: int = REGION_CELLS) -> DataFrame:
    """Compute the shortest travel time from each agency's hub (highest out-degree cell) to every reachable cell."""
    edges = _build_travel_time_edges(paths)
    hubs = materialize(
        edges.groupBy("agency_id", "a")
        .count()
        .groupBy("agency_id")
        .agg(F.min_by("a", F.struct(-F.col("count"), "a")).alias("hub"))
    )

    def get_region_id(node_col: str) -> Column:
        # Center regions on the hub so that a city that fits in one region converges in a single pass.
        axes = zip(geo.unpack_cell(F.col(node_col)), geo.unpack_cell(F.col("hub")))
        return geo.pack_cell(
            *[
                F.floor((node_coord - hub_coord) / region_cells + 0.5)
                for node_coord, hub_coord in axes
            ]
        )

    edges_with_regions = edges.join(hubs, "agency_id").withColumns(
        {"region_a": get_region_id("a"), "region_b": get_region_id("b")}
    )
    sources = hubs.select(
        "agency_id", F.col("hub").alias("node"), get_region_id("hub").alias("region")
    )
    travel_times = graphs.shortest_costs(edges_with_regions, sources)
    return travel_times.select(
        "agency_id", *geo.unpack_cell(F.col("node")), F.col("total").alias("travel_s")
    )
