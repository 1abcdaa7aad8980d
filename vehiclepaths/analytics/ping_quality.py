"""Measure the data quality of ingested pings and the effect of the rules applied to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import MAX_SPEED_MPS, MIN_DRAWABLE_POINTS, PATH_TIMEOUT_S
from vehiclepaths.functions import geo
from vehiclepaths.operators import paths
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.groups import sum_where
from vehiclepaths.operators.ordered import number_segments, with_neighbors
from vehiclepaths.schemas import AGENCY_DATE_KEY, PATH_KEY, VEHICLE_KEY
from vehiclepaths.workspace import materialize

CANDIDATE_TIMEOUTS_S = (120, 300, 600, 1200, 1800)


def daily_quality(pings: DataFrame) -> DataFrame:
    """Count incomplete, duplicate, zero-coordinate and retained pings per agency and day."""
    raw_counts = pings.groupBy(*AGENCY_DATE_KEY).agg(
        F.count("*").alias("ping_count"),
        F.count_if(~ping_rules.is_complete()).alias("incomplete"),
    )
    is_retained = ~geo.has_zero(geo.row_position())
    metric_conditions = {
        "zeroed": ~is_retained,
        "kept": is_retained,
        "out_of_range": is_retained & geo.is_out_of_range(geo.row_position()),
        "runless": is_retained & F.col("run_id").isNull(),
        "stale": is_retained
        & (F.unix_seconds("fetched_ts") - F.unix_seconds("event_ts") >= PATH_TIMEOUT_S),
    }
    deduplicated_counts = (
        ping_rules.deduplicate_pings(pings.drop("seconds_since_report"))
        .groupBy(*AGENCY_DATE_KEY)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    duplicate_count = (
        F.col("ping_count") - F.col("incomplete") - F.col("zeroed") - F.col("kept")
    )
    return (
        raw_counts.join(deduplicated_counts, list(AGENCY_DATE_KEY), "left")
        .fillna(0, list(metric_conditions))
        .select(
            *raw_counts.columns, duplicate_count.alias("repeated"), *metric_conditions
        )
    )


def timeout_sweep(
    pings: DataFrame, timeouts_s: Sequence[int] = CANDIDATE_TIMEOUTS_S
) -> DataFrame:
    """Count total and drawable paths per agency for each candidate timeout.

    Pings are first sessionized into fragments using the shortest timeout. Only the fragments,
    which are far fewer than the pings, are then replicated for each timeout.
    """
    fragments = paths.build_daily_fragments(paths.clean_points(pings), min(timeouts_s))
    spans = materialize(
        fragments.select(
            *PATH_KEY, "first_ts", "latest_ts", F.size("coordinates").alias("points")
        )
    )
    segments = number_segments(
        spans.withColumn("timeout_s", F.explode(F.lit(list(timeouts_s)))),
        (*PATH_KEY, "timeout_s"),
        order=["first_ts"],
        time=F.col("first_ts"),
        value=F.struct("first_ts", "latest_ts", "timeout_s"),
        breaks=lambda previous, current: current.first_ts - previous.latest_ts
        > current.timeout_s,
    )
    is_drawable = F.col("points") >= MIN_DRAWABLE_POINTS
    return (
        segments.groupBy(*PATH_KEY, "timeout_s", "segment_no")
        .agg(
            F.sum("points").alias("points"),
            (F.max("latest_ts") - F.min("first_ts")).alias("duration_s"),
        )
        .groupBy("agency_id", "timeout_s")
        .agg(
            F.count("*").alias("path_count"),
            F.count_if(is_drawable).alias("drawable_paths"),
            sum_where(~is_drawable, "points").alias("hidden_points"),
            F.max("duration_s").alias("longest_s"),
        )
    )


def position_jumps(pings: DataFrame, max_speed_mps: float = MAX_SPEED_MPS) -> DataFrame:
    """Detect single-point GPS outliers.

    A report is an outlier if its incoming and outgoing speeds both exceed `max_speed_mps` while
    the speed between its two neighbors does not.
    """

    def compute_speed(start: Column, end: Column) -> Column:
        return geo.distance_m(start, end) / (end.ts - start.ts)

    current = F.struct("lng", "lat", "ts")
    previous = F.col("previous")
    following = F.col("following")
    reports = materialize(
        ping_rules.get_distinct_reports(pings, ("lng", "lat")).drop("fetched_ts")
    )
    return (
        with_neighbors(reports, VEHICLE_KEY, ["ts"], F.col("ts"), current)
        .withColumns(
            {
                "speed_in_mps": compute_speed(previous, current),
                "speed_out_mps": compute_speed(current, following),
            }
        )
        .filter(
            (F.col("speed_in_mps") > max_speed_mps)
            & (F.col("speed_out_mps") > max_speed_mps)
            & (compute_speed(previous, following) <= max_speed_mps)
        )
        .select("ping_id", *VEHICLE_KEY, "speed_in_mps", "speed_out_mps")
    )
