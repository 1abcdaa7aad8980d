"""Look up stored paths for a single request or a table of requests.

Single-request lookups are plain column filters, so they prune partitions and row groups. Batch
lookups prune partitions by the requested agencies and dates, and match all requests in a single scan.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions import clock
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import AGENCY_DATE_KEY, PATH_COLUMNS, ROUTE_KEY
from vehiclepaths.session import run_in_parallel

EXPORT_SELECTION = (*AGENCY_DATE_KEY, "vehicle_id", "route_id")

# Longer IN lists cost too much to send to every task. Above this limit the join alone gives the same result.
MAX_LISTED_VALUES = 10_000


def search_paths(
    paths: DataFrame,
    agency_id: str,
    iso_date: str | None = None,
    vehicle_id: str | None = None,
    route_id: str | None = None,
) -> DataFrame:
    """Return an agency's paths, optionally filtered by date, vehicle and route."""
    predicate = F.col("agency_id") == agency_id
    if iso_date is not None:
        predicate &= F.col("local_date") == clock.parse_iso_date(F.lit(iso_date))
    if vehicle_id is not None:
        predicate &= F.col("vehicle_id") == vehicle_id
    if route_id is not None:
        predicate &= F.col("route_id") == route_id
    return paths.filter(predicate)


def filter_catalogued_routes(paths: DataFrame, routes: DataFrame) -> DataFrame:
    return paths.join(routes, list(ROUTE_KEY), "left_semi")


def map_selections(requests: DataFrame) -> DataFrame:
    """Return the distinct `selection` structs for map requests.

    Empty date and route strings are treated as null, and the route is ignored unless a date is given.
    """
    iso_date = F.nullif(F.col("iso_date"), F.lit(""))
    route_id = F.when(iso_date.isNotNull(), F.nullif(F.col("route_id"), F.lit("")))
    selection = F.struct(
        "agency_id", iso_date.alias("iso_date"), route_id.alias("route_id")
    )
    return requests.select(selection.alias("selection")).distinct()


def prune_partitions(
    df: DataFrame, requests: DataFrame, columns: tuple[str, ...] = AGENCY_DATE_KEY
) -> DataFrame:
    """Filter each of `columns` to the values in `requests`, using IN predicates that enable partition pruning."""

    def build_filter(column: str) -> Column:
        values = requests.select(column).distinct().take(MAX_LISTED_VALUES + 1)
        return (
            F.col(column).isin([value for (value,) in values])
            if len(values) <= MAX_LISTED_VALUES
            else F.lit(True)
        )

    return reduce(
        DataFrame.where,
        run_in_parallel(
            df.sparkSession, *[partial(build_filter, name) for name in columns]
        ),
        df,
    )


def _join_requested_days(
    paths: DataFrame, requests: DataFrame, request_type: Column
) -> DataFrame:
    """Return paths for the requested agency-dates, once per distinct `request_type` for that agency-date."""
    request_types = requests.groupBy(*AGENCY_DATE_KEY).agg(
        F.collect_set(request_type).alias("form")
    )
    return join_summary(
        prune_partitions(paths, requests), request_types, AGENCY_DATE_KEY
    ).withColumn("form", F.explode("form"))


def _filter_by_selections(
    paths: DataFrame, selections: DataFrame, iso_date: Column, route_id: Column
) -> DataFrame:
    selection = F.struct(
        "agency_id",
        iso_date.cast("string").alias("iso_date"),
        route_id.alias("route_id"),
    )
    keyed_paths = paths.select(selection.alias("selection"), *PATH_COLUMNS)
    return join_summary(keyed_paths, selections, ["selection"], "left_semi")


def select_live_paths(selections: DataFrame, open_paths: DataFrame) -> DataFrame:
    """Return the last stored open paths, including expired ones, for selections without a date."""
    null_string = F.lit(None).cast("string")
    return _filter_by_selections(open_paths, selections, null_string, null_string)


def select_archived_paths(
    selections: DataFrame, archive: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return archived paths for dated selections, excluding uncatalogued routes unless explicitly requested."""
    local_date = clock.parse_iso_date(F.col("selection.iso_date")).alias("local_date")
    requests = selections.select("selection.*", local_date).filter(
        F.col("local_date").isNotNull()
    )
    has_route_filter = F.col("form")
    catalogued = (
        routes.select(*ROUTE_KEY).distinct().withColumn("is_catalogued", F.lit(True))
    )
    candidates = join_summary(
        _join_requested_days(archive, requests, F.isnotnull("route_id")),
        catalogued,
        ROUTE_KEY,
        "left",
    )
    visible_paths = candidates.filter(has_route_filter | F.col("is_catalogued"))
    return _filter_by_selections(
        visible_paths,
        selections,
        F.col("local_date"),
        F.when(has_route_filter, F.col("route_id")),
    )


def select_map_paths(
    selections: DataFrame, open_paths: DataFrame, archive: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return one row per map `selection` and matching path."""
    return select_live_paths(selections, open_paths).unionByName(
        select_archived_paths(selections, archive, routes)
    )


def export_selections(requests: DataFrame) -> DataFrame:
    """Return the distinct `selection` structs for export requests. A null vehicle or route is a wildcard."""
    return requests.select(F.struct(*EXPORT_SELECTION).alias("selection")).distinct()


def select_export_paths(selections: DataFrame, paths: DataFrame) -> DataFrame:
    """Return one row per export `selection` and matching path.

    Each path gets one join key per combination of optional filters requested for its agency and date.
    This allows an equi-join instead of comparing every request with every path on that date.
    """
    optional_keys = ("vehicle_id", "route_id")
    request_type = F.struct(*[F.isnotnull(key).alias(key) for key in optional_keys])
    selection = F.struct(
        *AGENCY_DATE_KEY,
        *[F.when(F.col("form")[key], F.col(key)).alias(key) for key in optional_keys],
    )
    candidates = _join_requested_days(
        paths, selections.select("selection.*"), request_type
    ).withColumn("selection", selection)
    return join_summary(candidates.drop("form"), selections, ["selection"], "left_semi")
