"""Sessionize pings into paths (vehicle trips).

Two rules are available for determining path boundaries:

* By *gap*: each (vehicle, route, run) has its own path, which ends at an inactivity gap longer than
  the timeout. Briefly switching to another run does not end it.
* By *assignment*: each vehicle has one path at a time, which ends when the route or run changes or
  the timeout is reached. The run sequence A, B, A produces three paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import DAY_S, LOCAL_ZONE, PATH_TIMEOUT_S
from vehiclepaths.functions import arrays, clock, points
from vehiclepaths.operators import pings as ping_rules
from vehiclepaths.operators.joins import null_safe_join
from vehiclepaths.operators.ordered import number_segments
from vehiclepaths.schemas import PATH_KEY, PING_ARRIVAL_ORDER, VEHICLE_KEY
from vehiclepaths.workspace import materialize


def _as_path_no(segments: DataFrame) -> DataFrame:
    return segments.withColumn("path_no", F.col("segment_no").cast("int")).drop(
        "segment_no"
    )


def clean_points(
    pings: DataFrame, arrival_order: Sequence[str] = PING_ARRIVAL_ORDER
) -> DataFrame:
    """Clean pings and select the columns needed to build paths."""
    required_columns = (*PATH_KEY, "lng", "lat", "local_date")
    cleaned_pings = ping_rules.clean_pings(
        pings.select(*required_columns, "event_ts", *arrival_order), arrival_order
    )
    return ping_rules.with_epoch_seconds(cleaned_pings).select(*required_columns, "ts")


def _number_by_gap(
    df: DataFrame, timeout_s: int, start: str = "first_ts", end: str = "latest_ts"
) -> DataFrame:
    segments = number_segments(
        materialize(df),
        PATH_KEY,
        order=[start],
        time=F.col(start),
        value=F.struct(F.col(start).alias("start"), F.col(end).alias("end")),
        breaks=lambda previous, current: current.start - previous.end > timeout_s,
    )
    return _as_path_no(segments)


def segment_by_gap(
    cleaned_points: DataFrame, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Add `path_no` and `is_last` to the output of `clean_points` using the gap rule."""
    return _number_by_gap(cleaned_points, timeout_s, start="ts", end="ts")


def build_daily_fragments(
    cleaned_points: DataFrame, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Build path fragments per UTC day from the output of `clean_points`, splitting paths at midnight.

    Cleaning leaves at most one ping per key per second, so a key's daily pings fit in one row regardless
    of raw volume. Downstream steps process one row per fragment instead of one per ping.
    """
    utc_day = clock.bucket(F.col("ts"), DAY_S)
    ping = F.struct("ts", "lng", "lat", "local_date")
    fragment = F.col("piece")
    return (
        # Put the hash first because Spark sorts fastest on a high-cardinality numeric key.
        cleaned_points.groupBy(F.xxhash64(*PATH_KEY, utc_day), *PATH_KEY, utc_day)
        .agg(F.sort_array(F.collect_list(ping)).alias("pings"))
        .withColumn(
            "piece",
            F.explode(
                arrays.split_runs(F.col("pings"), lambda a, b: b.ts - a.ts <= timeout_s)
            ),
        )
        .select(
            *PATH_KEY,
            fragment[0].ts.alias("first_ts"),
            arrays.last(fragment).ts.alias("latest_ts"),
            fragment[0].local_date.alias("local_date"),
            points.zip_points(fragment.lng, fragment.lat, fragment.ts).alias(
                "coordinates"
            ),
        )
    )


def segment_by_assignment(
    df: DataFrame,
    order: Sequence[str],
    processing_time: Column,
    timeout_s: int = PATH_TIMEOUT_S,
) -> DataFrame:
    """Add `path_no` and `is_last` using the assignment rule.

    The timeout is evaluated against each row's `processing_time`, in epoch seconds.
    """

    def starts_new_path(previous: Column, current: Column) -> Column:
        is_reassigned = previous.assignment != current.assignment
        return is_reassigned | ~points.is_active(previous.ts, current.now, timeout_s)

    state = F.struct(
        F.struct("route_id", "run_id").alias("assignment"),
        "ts",
        processing_time.alias("now"),
    )
    return _as_path_no(
        number_segments(df, VEHICLE_KEY, order, processing_time, state, starts_new_path)
    )


def segment_arrivals(pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S) -> DataFrame:
    """Assign path numbers to ingested pings in arrival order, as a live tracker would."""
    valid_pings = ping_rules.drop_zero_positions(
        pings.filter(ping_rules.is_complete()), "both"
    )
    return segment_by_assignment(
        ping_rules.with_epoch_seconds(valid_pings),
        PING_ARRIVAL_ORDER,
        F.unix_seconds("fetched_ts"),
        timeout_s,
    )


def collect_points(order: Sequence[str]) -> Column:
    """Aggregate a path's pings into an array of points sorted by `order`."""
    return F.sort_array(
        F.collect_list(F.struct(*order, points.row_point().alias("point")))
    ).point


def assemble_paths(segments: DataFrame, order: Sequence[str] = ("ts",)) -> DataFrame:
    """Aggregate segmented pings into one row per path, using the first ping's local date."""
    return segments.groupBy(*PATH_KEY, "path_no", "is_last").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("latest_ts"),
        F.min_by("local_date", F.struct(*order)).alias("local_date"),
        collect_points(order).alias("coordinates"),
    )


def concat_fragments(order: str, column: str = "coordinates") -> Column:
    """Aggregate a path's fragments by concatenating their point arrays in `order`."""
    return F.flatten(
        F.array_compact(F.sort_array(F.collect_list(F.struct(order, column)))[column])
    )


def gap_paths(
    pings: DataFrame,
    timeout_s: int = PATH_TIMEOUT_S,
    arrival_order: Sequence[str] = PING_ARRIVAL_ORDER,
) -> DataFrame:
    """Build paths from ingested pings using the gap rule. Each key's last path is marked `is_open`."""
    fragments = build_daily_fragments(clean_points(pings, arrival_order), timeout_s)
    return (
        _number_by_gap(fragments, timeout_s)
        .groupBy(*PATH_KEY, "path_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("latest_ts").alias("latest_ts"),
            F.min_by("local_date", "first_ts").alias("local_date"),
            F.bool_or("is_last").alias("is_open"),
            concat_fragments("first_ts").alias("coordinates"),
        )
        .drop("path_no")
    )


def assignment_paths(
    pings: DataFrame, timeout_s: int = PATH_TIMEOUT_S, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build paths from ingested pings using the assignment rule, with points in arrival order."""
    return assemble_paths(
        segment_arrivals(pings, timeout_s), PING_ARRIVAL_ORDER
    ).select(
        *VEHICLE_KEY,
        "path_no",
        "route_id",
        "run_id",
        clock.local_date(F.col("coordinates")[0].ts, zone).alias("local_date"),
        "latest_ts",
        "is_last",
        "coordinates",
    )


def _merge_points(paths: DataFrame, zone: str) -> DataFrame:
    """Merge any sorted `new` points into `coordinates`, updating `local_date` if the path now starts earlier."""
    stored_points = F.col("coordinates")
    new_points = F.coalesce("new", F.array())
    first_new_ts = F.get(new_points, 0).ts
    return paths.withColumns(
        {
            "local_date": F.when(
                first_new_ts < F.array_min(stored_points.ts),
                clock.local_date(first_new_ts, zone),
            ).otherwise(F.col("local_date")),
            "stored_points": F.size(stored_points).cast("bigint"),
            "new_points": F.size(new_points).cast("bigint"),
            "coordinates": points.sort_by_time(F.concat(stored_points, new_points)),
        }
    )


def _with_stored_end(pings: DataFrame, open_paths: DataFrame, how: str) -> DataFrame:
    end_times = open_paths.select(*PATH_KEY, F.col("latest_ts").alias("stored_end"))
    return null_safe_join(pings, end_times, PATH_KEY, how)


def insert_in_order(
    open_paths: DataFrame,
    pings: DataFrame,
    timeout_s: int = PATH_TIMEOUT_S,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Merge pings into the open path with the same key, up to `timeout_s` after its stored end time.

    Points are sorted by timestamp, with stored points first on ties. `added` is the number of new points.
    """
    # Duplicates of a ping all pass or all fail this filter, so it is safe to apply before deduplication.
    eligible_pings = _with_stored_end(pings, open_paths, "inner").filter(
        F.unix_seconds("event_ts") <= F.col("stored_end") + timeout_s
    )
    new_points = (
        clean_points(eligible_pings)
        .groupBy(*PATH_KEY)
        .agg(collect_points(["ts"]).alias("new"))
    )
    return _merge_points(
        null_safe_join(open_paths, new_points, PATH_KEY, "left"), zone
    ).select(
        *PATH_KEY,
        "local_date",
        arrays.last(F.col("coordinates")).ts.alias("latest_ts"),
        F.col("new_points").alias("added"),
        "coordinates",
    )


def carry_forward(
    open_paths: DataFrame,
    pings: DataFrame,
    timeout_s: int = PATH_TIMEOUT_S,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Extend open paths with a new batch of pings using the gap rule.

    Returns all stored and new paths. A late-arriving ping timestamped before a stored path's end
    is merged into that path regardless of its age.
    """
    new_fragments = build_daily_fragments(
        clean_points(pings), timeout_s
    ).withColumnRenamed("coordinates", "new")
    effective_end_ts = F.greatest("latest_ts", "stored_end")
    fragments = _with_stored_end(new_fragments, open_paths, "left").withColumn(
        "latest_ts", effective_end_ts
    )
    # Stored paths have a null `first_ts`, so they sort first.
    combined = open_paths.unionByName(fragments, allowMissingColumns=True)
    paths = (
        _number_by_gap(combined, timeout_s)
        .groupBy(*PATH_KEY, "path_no", F.col("is_last").alias("is_open"))
        .agg(
            F.max("latest_ts").alias("latest_ts"),
            F.min_by("local_date", F.struct("first_ts")).alias("local_date"),
            concat_fragments("first_ts").alias("coordinates"),
            concat_fragments("first_ts", "new").alias("new"),
        )
    )
    return (
        _merge_points(paths, zone)
        .drop("new")
        .withColumn("first_ts", F.col("coordinates")[0].ts)
    )
