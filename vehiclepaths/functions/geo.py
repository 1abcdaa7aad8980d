"""Positions, distances, grid cells and map tiles.

A position (`place`) is a struct column with `lng` and `lat` fields, in degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
METERS_PER_DEGREE = 111_195

# Grid resolutions in cells per degree. Cells are about 1 km, 500 m and 20 m on a side.
DISTRICT_GRID = 100
STREET_GRID = 200
CURB_GRID = 5000

# Approximate latitude limit of the Web Mercator projection.
MAX_TILE_LAT = 85

CELL = ("cell_x", "cell_y")
_CELL_X_STRIDE = 2**32


def row_position() -> Column:
    """Build a position struct from the row's `lng` and `lat` columns."""
    return F.struct("lng", "lat")


def has_zero(place: Column) -> Column:
    """Check whether either coordinate is 0, which GPS receivers report when they have no fix."""
    return (place.lng == 0) | (place.lat == 0)


def is_origin(place: Column) -> Column:
    """Check whether both coordinates are 0."""
    return (place.lng == 0) & (place.lat == 0)


def is_out_of_range(place: Column) -> Column:
    return (F.abs(place.lng) > 180) | (F.abs(place.lat) > 90)


def is_plausible(place: Column) -> Column:
    """Check whether both coordinates are non-zero and in range."""
    return ~has_zero(place) & ~is_out_of_range(place)


def is_on_map(place: Column) -> Column:
    """Check whether a position is within the Web Mercator latitude bounds."""
    return F.abs(place.lat) <= MAX_TILE_LAT


def distance_m(a: Column, b: Column) -> Column:
    """Compute the great-circle distance in meters using the haversine formula."""
    lat_term = F.sin(F.radians(b.lat - a.lat) / 2)
    lng_term = F.sin(F.radians(b.lng - a.lng) / 2)
    haversine = F.pow(lat_term, 2) + F.cos(F.radians(a.lat)) * F.cos(
        F.radians(b.lat)
    ) * F.pow(lng_term, 2)
    # For antipodal points, floating-point error can push the sum above 1, where asin is NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def is_within(a: Column, b: Column, meters: float) -> Column:
    """Check whether two positions are at most `meters` apart. A cheap latitude check rejects most pairs."""
    return (F.abs(b.lat - a.lat) <= 1.001 * meters / METERS_PER_DEGREE) & (
        distance_m(a, b) <= meters
    )


def earth_centered_m(place: Column) -> Column:
    """Convert a position to an Earth-centered Cartesian struct (`x`, `y`, `z`) in meters.

    Unlike degrees, these coordinates have no discontinuity at the poles or the antimeridian.
    """
    lng = F.radians(place.lng)
    lat = F.radians(place.lat)
    unit_vector = {
        "x": F.cos(lat) * F.cos(lng),
        "y": F.cos(lat) * F.sin(lng),
        "z": F.sin(lat),
    }
    return F.struct(
        *[
            (component * EARTH_RADIUS_M).alias(axis)
            for axis, component in unit_vector.items()
        ]
    )


def cell(place: Column, cells_per_degree: int) -> Column:
    """Return the grid cell containing a position as a (`cell_x`, `cell_y`) struct."""
    return F.struct(
        F.floor(place.lng * cells_per_degree).cast("int").alias("cell_x"),
        F.floor(place.lat * cells_per_degree).cast("int").alias("cell_y"),
    )


def pack_cell(x: Column, y: Column) -> Column:
    """Pack a cell into one bigint, which is a cheaper join key and sorts by x, then y."""
    return x.cast("bigint") * _CELL_X_STRIDE + y + _CELL_X_STRIDE // 2


def unpack_cell(packed: Column) -> tuple[Column, Column]:
    """Unpack a cell id into `cell_x` and `cell_y`."""
    x = F.shiftright(packed, 32)
    y = packed.bitwiseAND(_CELL_X_STRIDE - 1) - _CELL_X_STRIDE // 2
    return x.cast("int").alias("cell_x"), y.cast("int").alias("cell_y")


def cell_id(place: Column, cells_per_degree: int) -> Column:
    """Return the packed id of the grid cell containing a position."""
    return pack_cell(
        F.floor(place.lng * cells_per_degree), F.floor(place.lat * cells_per_degree)
    )


def neighborhood_cell_ids(packed: Column) -> Column:
    """Return the packed ids of a cell and its eight neighbors."""
    return F.array(
        *[packed + (dx * _CELL_X_STRIDE + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    )


def tile(place: Column, zoom: int) -> Column:
    """Return the Web Mercator tile containing a position as a (`tile_x`, `tile_y`) struct."""
    tiles_per_axis = 2**zoom
    lat = F.radians(place.lat)
    x_fraction = (place.lng + 180) / 360
    y_fraction = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2

    def to_tile_index(fraction: Column) -> Column:
        return F.least(
            F.greatest(F.floor(fraction * tiles_per_axis), F.lit(0)),
            F.lit(tiles_per_axis - 1),
        ).cast("int")

    return F.struct(
        to_tile_index(x_fraction).alias("tile_x"),
        to_tile_index(y_fraction).alias("tile_y"),
    )
