"""Build route catalogs from accepted route feed responses (see `sources.feeds.parse_route_responses`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.operators.groups import last_per
from vehiclepaths.schemas import RESPONSE_ARRIVAL_ORDER


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each agency."""
    return last_per(responses, ["agency_id"], RESPONSE_ARRIVAL_ORDER)


def extract_route_items(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per item with a non-null route id. `seq` is its position in the response."""
    response_columns = [name for name in responses.columns if name != "routes"]
    return (
        responses.select(*response_columns, F.posexplode("routes").alias("seq", "item"))
        .select(
            *response_columns,
            "seq",
            F.col("item.id").alias("route_id"),
            F.col("item.display_name").alias("route_name"),
        )
        .filter(F.col("route_id").isNotNull())
    )


def extract_routes(responses: DataFrame) -> DataFrame:
    """Return one row per response and route, keeping the last listed name for duplicate routes."""
    return last_per(
        extract_route_items(responses), ["snapshot_id", "route_id"], ["seq"]
    ).drop("seq")
