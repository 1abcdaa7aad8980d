"""Keep the stored route catalog in sync with the route feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.operators import catalog
from vehiclepaths.schemas import INPUT_SCHEMAS, RESPONSE_ARRIVAL_ORDER
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import feeds
from vehiclepaths.sources.agency_tables import AgencyTable, InputOrder
from vehiclepaths.sources.quarantine import Quarantine
from vehiclepaths.workspace import cached, materialize

_FETCH_ORDER = InputOrder("responses", *RESPONSE_ARRIVAL_ORDER)


def stored_catalog(spark: SparkSession, store_dir: str) -> AgencyTable:
    """Return a store's route catalog table. `snapshot_id` identifies each row's source response."""
    return AgencyTable(
        spark, f"{store_dir}/routes", f"{INPUT_SCHEMAS['routes']}, snapshot_id bigint"
    )


def import_catalog(routes: DataFrame, store_dir: str) -> None:
    """Initialize a store's catalog from an existing route table."""
    initial_routes = routes.withColumn("snapshot_id", F.lit(None).cast("bigint"))
    stored_catalog(routes.sparkSession, store_dir).initialize(initial_routes)


def refresh_catalog(
    snapshots: DataFrame, store_dir: str, agency_id: str | None = None
) -> DataFrame:
    """Overwrite the catalog of one or all agencies with the routes from each one's latest valid response.

    Agencies with no valid response, or none newer than their catalog, are left unchanged.
    Malformed responses are written to `<store_dir>/quarantine`. Returns the full updated catalog.
    """
    spark = snapshots.sparkSession
    if agency_id is not None:
        snapshots = snapshots.filter(F.col("agency_id") == agency_id)
    table = stored_catalog(spark, store_dir)
    with cached(feeds.parse_route_responses(snapshots)) as responses:
        latest_responses, _ = run_in_parallel(
            spark,
            lambda: materialize(
                table.unapplied(
                    catalog.get_latest_responses(feeds.filter_accepted(responses)),
                    _FETCH_ORDER,
                )
            ),
            lambda: Quarantine(spark, f"{store_dir}/quarantine").add_route_responses(
                responses
            ),
        )
    table.replace(
        catalog.extract_routes(latest_responses), _FETCH_ORDER.reached(latest_responses)
    )
    return table.read()
