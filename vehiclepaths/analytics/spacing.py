"""Measure the spacing between vehicles on the same run: headways and bunching."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.defaults import HOUR_S, MINUTE_S
from vehiclepaths.functions import arrays, clock, geo
from vehiclepaths.functions.geo import STREET_GRID
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators import tracks
from vehiclepaths.operators.groups import first_per
from vehiclepaths.operators.ordered import with_bounded_lag
from vehiclepaths.schemas import (
    PATH_KEY,
    PING_ARRIVAL_ORDER,
    ROUTE_KEY,
    RUN_KEY,
    VEHICLE_KEY,
)
from vehiclepaths.workspace import materialize

_AXES = ("x", "y", "z")


def _cell_entry_times(paths: DataFrame) -> DataFrame:
    """Return the time (`ts`) each trip of a run first entered each street `cell`, with duplicates removed."""

    def to_cell_visit(point: Column) -> Column:
        return F.struct(
            geo.cell_id(point, STREET_GRID).alias("cell"), point.ts.alias("ts")
        )

    visits = F.col("visits")
    previous_cells = F.concat(F.array(F.lit(None)), visits.cell)
    return (
        tracks.with_track(paths.filter(F.col("run_id").isNotNull()))
        .withColumn(
            "visits", arrays.once(F.sort_array(F.transform("track", to_cell_visit)))
        )
        .select(
            *RUN_KEY,
            "vehicle_id",
            F.inline(
                F.arrays_zip(visits.alias("visit"), previous_cells.alias("before"))
            ),
        )
        .filter(
            F.col("visit").isNotNull()
            & ~F.col("visit.cell").eqNullSafe(F.col("before"))
        )
        .select(*RUN_KEY, "vehicle_id", "visit.*")
        .distinct()
    )


def headways(
    paths: DataFrame, max_headway_s: int = HOUR_S, short_headway_s: int = 120
) -> DataFrame:
    """Compute the time between successive vehicles and the expected passenger wait for each run.

    Headways are measured in every street cell. Gaps over `max_headway_s` are excluded as service breaks.
    """
    order_cols = ("ts", "vehicle_id")
    headway_s = F.col("ts") - F.col("previous.ts")
    return (
        with_bounded_lag(
            _cell_entry_times(paths),
            ("cell", *RUN_KEY),
            order_cols,
            F.col("ts"),
            F.struct(*order_cols),
            max_headway_s,
        )
        .filter(
            (F.col("vehicle_id") != F.col("previous.vehicle_id"))
            & (headway_s <= max_headway_s)
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("headway_count"),
            F.avg(headway_s).alias("mean_headway_s"),
            F.count_if(headway_s < short_headway_s).alias("short_headways"),
            F.try_divide(F.sum(headway_s * headway_s), 2 * F.sum(headway_s)).alias(
                "expected_wait_s"
            ),
        )
    )


def _may_have_neighbor(radius_m: float) -> Column:
    """Return a prefilter that prunes the many observations with no other at a nearby latitude in their run and minute."""
    lat = F.col("lat")
    radius_degrees = 1.001 * radius_m / geo.METERS_PER_DEGREE
    band_degrees = 100 * radius_degrees
    lat_window = Window.partitionBy(
        "minute", *RUN_KEY, F.floor(lat / band_degrees)
    ).orderBy(lat)
    is_near_band_edge = F.floor((lat - radius_degrees) / band_degrees) != F.floor(
        (lat + radius_degrees) / band_degrees
    )
    min_lat_gap = F.least(
        lat - F.lag(lat).over(lat_window),
        F.lead(lat).over(lat_window) - lat,
        F.lit(math.inf),
    )
    return is_near_band_edge | (min_lat_gap <= radius_degrees)


def _find_bunched_observations(observations: DataFrame, radius_m: float) -> DataFrame:
    """Return observations within `radius_m` of another vehicle in the same run and minute.

    Positions are bucketed into cubes with a diagonal just under `radius_m`, so observations that
    share a cube are bunched without a distance check. Only singletons are joined to nearby zones
    of a coarser grid. The number of singletons per zone is bounded, so the cost stays linear
    regardless of density.
    """
    cube_m = radius_m / math.sqrt(3) * 0.999
    zone_m = radius_m * 8
    grid_key = ["minute", *RUN_KEY, *_AXES]

    def with_grid_indexes(side_m: float) -> DataFrame:
        indexes = {axis: F.floor(F.col("space")[axis] / side_m) for axis in _AXES}
        return observations.withColumns(indexes)

    bucketed = with_grid_indexes(cube_m)
    dense_cubes = materialize(
        bucketed.groupBy(grid_key).count().filter(F.col("count") > 1)
    )
    probes = bucketed.join(dense_cubes, grid_key, "left_anti")
    for axis in _AXES:
        zone_bounds = [
            F.floor((F.col("space")[axis] + offset) / zone_m)
            for offset in (-radius_m, radius_m)
        ]
        probes = probes.withColumn(axis, F.explode(F.sequence(*zone_bounds)))
    neighbors = with_grid_indexes(zone_m).select(
        *grid_key, F.struct("vehicle_id", "lng", "lat").alias("other")
    )
    matches = probes.join(neighbors, grid_key).filter(
        (F.col("vehicle_id") != F.col("other.vehicle_id"))
        & geo.is_within(geo.row_position(), F.col("other"), radius_m)
    )
    observation_key = ("minute", *ROUTE_KEY, "vehicle_id")
    return (
        bucketed.join(dense_cubes, grid_key, "left_semi")
        .select(*observation_key)
        .union(matches.select(*observation_key))
        .distinct()
    )


def bunching(pings: DataFrame, radius_m: float = 200) -> DataFrame:
    """Count, per route and hour, how often vehicles on the same run were within `radius_m` in the same minute.

    Each observation (counted in `sightings`) is a vehicle's latest report in a clock minute.
    """
    event_s = F.unix_seconds("event_ts")
    minute = clock.bucket_start(event_s, MINUTE_S).alias("minute")
    age = (-event_s).alias("age")
    locatable_pings = ping_rules.filter_locatable(pings).select(
        minute, age, *PING_ARRIVAL_ORDER, *PATH_KEY, "lng", "lat"
    )
    observations = materialize(
        first_per(
            locatable_pings, ("minute", *VEHICLE_KEY), ("age", *PING_ARRIVAL_ORDER)
        )
        .filter(F.col("run_id").isNotNull())
        .select(
            "minute",
            *PATH_KEY,
            "lng",
            "lat",
            _may_have_neighbor(radius_m).alias("is_candidate"),
        )
    )
    candidates = observations.filter("is_candidate").withColumn(
        "space", geo.earth_centered_m(geo.row_position())
    )

    route_hour_key = (
        *ROUTE_KEY,
        clock.bucket_start(F.col("minute"), HOUR_S).alias("hour_ts"),
    )
    total_counts = observations.groupBy(*route_hour_key).agg(
        F.count("*").alias("sightings")
    )
    bunched_counts = (
        _find_bunched_observations(candidates, radius_m)
        .groupBy(*route_hour_key)
        .agg(
            F.count("*").alias("bunched_sightings"),
            F.count_distinct("vehicle_id").alias("bunched_vehicles"),
        )
    )
    return total_counts.join(bunched_counts, [*ROUTE_KEY, "hour_ts"], "left").fillna(0)
