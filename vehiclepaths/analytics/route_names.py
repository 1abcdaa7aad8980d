"""Track route catalog history and reconcile it with observed paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MICROS_PER_S, MIN_DRAWABLE_POINTS
from vehiclepaths.functions import points
from vehiclepaths.operators import catalog
from vehiclepaths.operators.groups import last_per
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.operators.ordered import number_segments, with_neighbors
from vehiclepaths.schemas import ROUTE_KEY
from vehiclepaths.sources import feeds
from vehiclepaths.workspace import materialize


def _catalog_versions(snapshots: DataFrame) -> DataFrame:
    """Return valid route feed responses, deduplicated by agency and fetch timestamp."""
    responses = feeds.filter_accepted(feeds.parse_route_responses(snapshots))
    return materialize(
        last_per(responses, ("fetched_ts", "agency_id"), ["snapshot_id"])
    )


def route_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of route names, with one row per validity period and the reason it ended."""
    versions = _catalog_versions(snapshots)
    fetched_s = F.unix_seconds("fetched_ts")
    versions_with_neighbors = with_neighbors(
        versions, ["agency_id"], ["fetched_ts"], fetched_s, F.col("fetched_ts")
    )
    listings = materialize(
        catalog.extract_routes(
            versions_with_neighbors.drop("previous").withColumnRenamed(
                "following", "next_ts"
            )
        )
    )

    def starts_new_period(previous: Column, current: Column) -> Column:
        return (
            previous.next_ts != current.fetched_ts
        ) | ~previous.route_name.eqNullSafe(current.route_name)

    state = F.struct("fetched_ts", "next_ts", "route_name")
    validity_periods = (
        number_segments(
            listings, ROUTE_KEY, ["fetched_ts"], fetched_s, state, starts_new_period
        )
        .groupBy(*ROUTE_KEY, "segment_no", "route_name")
        .agg(
            F.min("fetched_ts").alias("valid_from"),
            F.max_by("next_ts", "fetched_ts").alias("valid_to"),
        )
    )
    listed_routes = listings.select(
        *ROUTE_KEY, F.col("fetched_ts").alias("valid_to"), F.lit(True).alias("relisted")
    )
    ended_by = F.when(F.col("relisted"), "renamed").when(
        F.col("valid_to").isNotNull(), "removed"
    )
    return validity_periods.join(
        listed_routes, [*ROUTE_KEY, "valid_to"], "left"
    ).select(
        *ROUTE_KEY, "valid_from", "valid_to", "route_name", ended_by.alias("ended_by")
    )


def join_route_names_as_of_end(paths: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each path to its route name in the latest response fetched at or before its end time.

    Responses and distinct end times are unioned into one timeline per agency, so each path is
    compared with at most one response.
    """
    versions = _catalog_versions(snapshots)
    path_ends = paths.select(
        "path_id", *ROUTE_KEY, (F.col("latest_ts") * MICROS_PER_S).alias("micros")
    )
    timeline = (
        path_ends.select("agency_id", "micros", F.lit(True).alias("is_end"))
        .distinct()
        .unionByName(
            versions.select(
                "agency_id",
                F.unix_micros("fetched_ts").alias("micros"),
                F.lit(False).alias("is_end"),
                "snapshot_id",
            ),
            allowMissingColumns=True,
        )
    )
    seconds = F.col("micros") / MICROS_PER_S
    effective_snapshots = (
        with_neighbors(
            timeline, ["agency_id"], ["micros", "is_end"], seconds, F.col("snapshot_id")
        )
        .filter("is_end")
        .select("agency_id", "micros", F.col("previous").alias("snapshot_id"))
    )
    route_names = catalog.extract_routes(versions).select(
        "snapshot_id", "route_id", "route_name", F.lit(True).alias("listed")
    )
    return (
        path_ends.join(effective_snapshots, ["agency_id", "micros"])
        .transform(join_summary, route_names, ("snapshot_id", "route_id"), "left")
        .select(
            "path_id",
            "snapshot_id",
            F.col("listed").isNotNull().alias("listed"),
            "route_name",
        )
    )


def route_coverage(routes: DataFrame, paths: DataFrame) -> DataFrame:
    """Classify each route as `served`, `unserved` (catalog only) or `uncatalogued` (hidden from daily maps)."""
    is_drawable = (
        F.size(points.filter_drawable(F.col("coordinates"))) >= MIN_DRAWABLE_POINTS
    )
    service_stats = paths.groupBy(*ROUTE_KEY).agg(
        F.count("*").alias("path_count"),
        F.count_if(is_drawable).alias("drawable_paths"),
        F.count_distinct("local_date").alias("service_days"),
        F.max("local_date").alias("last_date"),
    )
    status = (
        F.when(F.col("listed").isNull(), "uncatalogued")
        .when(F.col("path_count").isNull(), "unserved")
        .otherwise("served")
    )
    count_cols = ["path_count", "drawable_paths", "service_days"]
    return (
        routes.withColumn("listed", F.lit(True))
        .join(service_stats, list(ROUTE_KEY), "full")
        .select(
            *ROUTE_KEY, status.alias("status"), "route_name", *count_cols, "last_date"
        )
        .fillna(0, count_cols)
    )
