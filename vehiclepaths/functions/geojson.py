"""GeoJSON serialization. Positions are [lng, lat, alt, ts], the format that animated trip layers expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclepaths.defaults import NO_RUN

COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
COLLECTION_SUFFIX = "]}"


def run_label() -> Column:
    """Return `run_id`, replacing null with the `NO_RUN` sentinel used in messages and GeoJSON."""
    return F.coalesce("run_id", F.lit(NO_RUN))


def positions(points: Column) -> Column:
    """Convert points to numeric positions with zero altitude."""
    return F.transform(
        points,
        lambda point: F.array(
            point.lng, point.lat, F.lit(0.0), point.ts.cast("double")
        ),
    )


def format_positions(points: Column, on_ground: bool = False) -> Column:
    """Format each point as a comma-separated string. Manual concatenation keeps `ts` an integer."""
    return F.transform(
        points,
        lambda point: F.concat_ws(
            ",", point.lng, point.lat, F.lit(0.0) if on_ground else point.alt, point.ts
        ),
    )


def line_feature(formatted_positions: Column, properties: Column) -> Column:
    """Build a LineString Feature from a non-empty `format_positions` array and a struct of properties."""
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(properties),
        F.lit(',"geometry":{"type":"LineString","coordinates":[['),
        F.concat_ws("],[", formatted_positions),
        F.lit("]]}}"),
    )


def feature_collection(features: Column) -> Column:
    """Build a FeatureCollection from an array of serialized Features. Null yields an empty collection."""
    return F.concat(
        F.lit(COLLECTION_PREFIX), F.concat_ws(",", features), F.lit(COLLECTION_SUFFIX)
    )
