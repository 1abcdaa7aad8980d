"""Find the trips inside a map viewport using a covering spatiotemporal index.

A *cell* is an (agency, map tile, hour) combination. The index stores each visit of a path to a cell with
its points, plus a table of non-empty cells. Queries drill down that table from region and day to tile to
hour, so they touch only non-empty cells, however large the bounding box or time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.analytics.map_layers import INDEX_ZOOM
from vehiclepaths.defaults import DAY_S, HOUR_S, MICROS_PER_S
from vehiclepaths.functions import arrays, clock, geo
from vehiclepaths.operators import lookup, tracks
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import PATH_KEY, POINTS_TYPE
from vehiclepaths.sources import versions
from vehiclepaths.sources.folders import PartitionedTable
from vehiclepaths.workspace import materialize

_PARTITION_KEY = ("agency_id", "day")
_TILE_KEY = ("tile_x", "tile_y")
_CELL_KEY = (*_PARTITION_KEY, *_TILE_KEY, "hour")
_CELL_SCHEMA = "agency_id string, day bigint, tile_x int, tile_y int, hour bigint"
_VISIT_SCHEMA = f"{_CELL_SCHEMA}, path_id bigint, vehicle_id string, route_id string, run_id string, points {POINTS_TYPE}"
_BBOX_COLUMNS = ("min_lng", "min_lat", "max_lng", "max_lat")

# A region is 16 by 16 tiles, about one town.
_REGION_BITS = 4
# Prevents projection rounding errors from moving a bounding box edge into the adjacent tile.
_MARGIN_DEGREES = 1e-9


def _build_tile_visits(paths: DataFrame) -> DataFrame:
    def assign_cell(point: Column) -> Column:
        cell = geo.tile(point, INDEX_ZOOM).withField(
            "hour", clock.bucket(point.ts, HOUR_S)
        )
        return F.struct(point.alias("point"), cell.alias("cell"))

    visit = F.col("stay")
    return (
        tracks.with_track(paths)
        .select(
            "path_id",
            *PATH_KEY,
            arrays.once(
                F.transform(F.filter("track", geo.is_on_map), assign_cell)
            ).alias("all"),
        )
        .withColumn(
            "stay",
            F.explode(arrays.split_runs(F.col("all"), lambda a, b: a.cell == b.cell)),
        )
        .withColumns(
            {
                "cell": visit[0].cell,
                "day": clock.bucket(visit[0].point.ts, DAY_S),
                "points": visit.point,
            }
        )
        .select("path_id", *PATH_KEY, "cell.*", "day", "points")
    )


def _with_ranges(viewports: DataFrame) -> DataFrame:
    """Add each viewport's first and last second and corner tiles, dropping viewports that cannot match."""

    def ceil_to_second(ts_column: str) -> Column:
        return F.unix_seconds(ts_column) + (
            F.unix_micros(ts_column) % MICROS_PER_S != 0
        ).cast("int")

    def get_corner_tile(lng: Column, lat: Column) -> Column:
        def clamp(degrees: Column, limit: int) -> Column:
            return F.greatest(F.least(degrees, F.lit(limit)), F.lit(-limit))

        return geo.tile(
            F.struct(
                clamp(lng, 180).alias("lng"), clamp(lat, geo.MAX_TILE_LAT).alias("lat")
            ),
            INDEX_ZOOM,
        )

    west, south, east, north = map(F.col, _BBOX_COLUMNS)
    ranges = {
        "from_s": ceil_to_second("from_ts"),
        "to_s": ceil_to_second("to_ts") - 1,
        "northwest": get_corner_tile(west, north + _MARGIN_DEGREES),
        "southeast": get_corner_tile(east, south - _MARGIN_DEGREES),
    }
    has_valid_bounds = (
        (west <= east) & (south <= north) & (F.col("from_s") <= F.col("to_s"))
    )
    return (
        viewports.dropna(subset=list(_BBOX_COLUMNS))
        .withColumns(ranges)
        .filter(has_valid_bounds)
        .drop("from_ts", "to_ts")
    )


def _overlaps_tile_range(viewport: Column, bits: int = 0) -> Column:
    """Check whether a row's tile, or its block of 2^`bits` tiles per side, overlaps the viewport's bounding box."""
    overlaps_x, overlaps_y = (
        F.col(axis).between(
            *[
                F.shiftright(viewport[corner][axis], bits)
                for corner in ("northwest", "southeast")
            ]
        )
        for axis in _TILE_KEY
    )
    return overlaps_x & overlaps_y


def _overlaps_time_range(viewport: Column, column: str, unit_s: int) -> Column:
    return F.col(column).between(
        clock.bucket(viewport.from_s, unit_s), clock.bucket(viewport.to_s, unit_s)
    )


def _find_trips_in_viewport(visits: DataFrame, viewport: Column) -> DataFrame:
    def is_inside(point: Column) -> Column:
        in_bbox = point.lng.between(
            viewport.min_lng, viewport.max_lng
        ) & point.lat.between(viewport.min_lat, viewport.max_lat)
        return in_bbox & point.ts.between(viewport.from_s, viewport.to_s)

    return (
        visits.withColumn("ts", F.explode(F.filter("points", is_inside).ts))
        .groupBy(viewport.viewport_id.alias("viewport_id"), "path_id", *PATH_KEY)
        .agg(
            F.count("*").alias("point_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


class ViewportIndex:
    """A viewport index stored in one directory. Rebuilding replaces its visit and cell tables atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def build(self, paths: DataFrame) -> None:
        """Index the tracks of `paths`, excluding points outside the map bounds."""
        with versions.publishing(self._spark, self._path) as version:
            visits, cells = self._tables(version)
            visits.append(_build_tile_visits(paths))
            cells.append(visits.read().select(*_CELL_KEY).distinct())

    def views(self, requests: DataFrame) -> DataFrame:
        """Return one row per viewport and path with points inside it, with the count and time range of those points.

        Bounding boxes include their edges and never wrap the antimeridian; time ranges are [start, end).
        A viewport with a null, NaN or reversed bound matches nothing.
        """
        visits, cells = (table.read() for table in self._current())
        viewport = F.col("view")
        region_columns = [
            F.shiftright(axis, _REGION_BITS).alias(axis) for axis in _TILE_KEY
        ]
        cells = cells.withColumn("region", F.struct(*region_columns))
        candidates = _with_ranges(requests).select(
            "agency_id", F.struct("*").alias("view")
        )

        def drill_down(
            df: DataFrame,
            join_keys: Sequence[str],
            detail_columns: Sequence[Column | str],
        ) -> DataFrame:
            return join_summary(
                df.select("view", *join_keys),
                cells.select(*join_keys, *detail_columns).distinct(),
                join_keys,
            )

        candidates = drill_down(
            candidates, ["agency_id"], ["day", "region", *region_columns]
        )
        candidates = candidates.filter(
            _overlaps_time_range(viewport, "day", DAY_S)
            & _overlaps_tile_range(viewport, _REGION_BITS)
        )
        candidates = drill_down(
            candidates, [*_PARTITION_KEY, "region"], _TILE_KEY
        ).filter(_overlaps_tile_range(viewport))
        candidates = materialize(
            drill_down(candidates, [*_PARTITION_KEY, *_TILE_KEY], ["hour"]).filter(
                _overlaps_time_range(viewport, "hour", HOUR_S)
            )
        )
        return _find_trips_in_viewport(
            lookup.prune_partitions(visits, candidates, _PARTITION_KEY).join(
                candidates, list(_CELL_KEY)
            ),
            viewport,
        )

    def view(
        self, agency_id: str, bbox: Sequence[float], start: datetime, end: datetime
    ) -> DataFrame:
        """Like `views`, for one `bbox` (west, south, east, north). Reads only the matching agency and day partitions."""
        request = {
            "viewport_id": 0,
            **dict(zip(_BBOX_COLUMNS, map(float, bbox))),
            "from_ts": start,
            "to_ts": end,
        }
        ranges = _with_ranges(
            self._spark.range(1).select(
                *[F.lit(value).alias(name) for name, value in request.items()]
            )
        )

        def to_literal(value: object) -> Column:
            if isinstance(value, Row):
                return F.struct(
                    *[
                        to_literal(field).alias(name)
                        for name, field in value.asDict().items()
                    ]
                )
            return F.lit(value)

        viewport = to_literal(ranges.first()).cast(ranges.schema.toNullable())
        predicate = (
            (F.col("agency_id") == agency_id)
            & _overlaps_time_range(viewport, "day", DAY_S)
            & _overlaps_tile_range(viewport)
        )
        visits, _ = self._current()
        return _find_trips_in_viewport(visits.read().filter(predicate), viewport).drop(
            "viewport_id"
        )

    def _current(self) -> tuple[PartitionedTable, PartitionedTable]:
        version = versions.get_current_version(self._spark, self._path)
        if version is None:
            raise FileNotFoundError(f"No viewport index has been built at {self._path}")
        return self._tables(version)

    def _tables(self, version: str) -> tuple[PartitionedTable, PartitionedTable]:
        version_dir = versions.folder(self._path, version)
        visits = PartitionedTable(
            self._spark,
            f"{version_dir}/stays",
            _VISIT_SCHEMA,
            _PARTITION_KEY,
            cluster_by=(*_TILE_KEY, "hour"),
        )
        return visits, PartitionedTable(
            self._spark,
            f"{version_dir}/cells",
            _CELL_SCHEMA,
            ["day"],
            cluster_by=["agency_id"],
        )
