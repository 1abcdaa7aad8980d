"""Fleet-wide statistics over all ingested pings, computed from mergeable sketches and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions import geo
from vehiclepaths.functions.geo import CELL, STREET_GRID
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.groups import rollup_grain
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import AGENCY_DATE_KEY, ROUTE_KEY, VEHICLE_KEY

# 2**14 registers keep a sketch near 16 kB at a standard error of 0.8 percent.
SKETCH_LG_K = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_fleet_sketches(pings: DataFrame) -> DataFrame:
    """Compute the ping count and a HyperLogLog sketch of `vehicles` for each route and day."""
    return (
        pings.filter(ping_rules.is_assigned())
        .groupBy(*ROUTE_KEY, "local_date")
        .agg(
            F.count("*").alias("ping_count"),
            F.hll_sketch_agg(F.xxhash64(*VEHICLE_KEY), SKETCH_LG_K).alias("vehicles"),
        )
    )


def estimate_fleet_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per route-day, route, agency and overall from `build_fleet_sketches` output."""
    return (
        sketches.rollup(*ROUTE_KEY, "local_date")
        .agg(
            rollup_grain(),
            F.sum("ping_count").alias("ping_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias(
                "vehicle_estimate"
            ),
        )
        .select("grain", *ROUTE_KEY, "local_date", "ping_count", "vehicle_estimate")
    )


def report_age_quantiles(pings: DataFrame) -> DataFrame:
    """Estimate quantiles of report age at fetch time, per agency-day and per agency (null date)."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    estimates = F.percentile_approx(
        "seconds_since_report", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return pings.groupingSets([AGENCY_DATE_KEY, ["agency_id"]], *AGENCY_DATE_KEY).agg(
        F.count("*").alias("ping_count"),
        F.max("seconds_since_report").alias("max_age_s"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def find_heavy_hitter_cells(
    pings: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return the street cells that contain at least 1 / `share_denominator` of an agency's pings.

    Cell cardinality is bounded by geography, and counts are partially aggregated before the shuffle.
    Exact counts therefore cost no more than a frequency sketch would.
    """
    cell_counts = (
        pings.filter(geo.is_plausible(geo.row_position()))
        .withColumn("cell", geo.cell(geo.row_position(), STREET_GRID))
        .groupBy("agency_id", "cell.cell_x", "cell.cell_y")
        .agg(F.count("*").alias("ping_estimate"))
    )
    agency_totals = cell_counts.groupBy("agency_id").agg(
        F.sum("ping_estimate").alias("agency_pings")
    )
    return (
        join_summary(cell_counts, agency_totals, ["agency_id"])
        .filter(F.col("ping_estimate") * share_denominator >= F.col("agency_pings"))
        .select("agency_id", *CELL, "agency_pings", "ping_estimate")
    )
