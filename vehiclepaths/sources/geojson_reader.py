"""Read paths from GeoJSON files.

Files with one Feature per line, as written by `geojson_files`, are splittable and may be of any
size. A file in any other layout is parsed in full by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.defaults import NO_RUN
from vehiclepaths.functions import arrays, clock
from vehiclepaths.functions.geojson import COLLECTION_SUFFIX, COLLECTION_PREFIX
from vehiclepaths.workspace import materialize, materialize_counted

_PROPERTIES = (
    "id",
    "vehicle_id",
    "agency_id",
    "local_date",
    "local_iso_date",
    "route_id",
    "run_id",
)
_FEATURES_TYPE = (
    f"array<struct<type:string,properties:struct<{','.join(f'{name}:string' for name in _PROPERTIES)}>,"
    "geometry:struct<type:string,coordinates:array<array<double>>>>>"
)
_READ_OPTIONS = {"pathGlobFilter": "*.{geojson,json}", "recursiveFileLookup": True}


def _read_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each `feature` with its source `file`. Raise if a file is truncated or not a FeatureCollection."""
    line = F.col("value")
    file = F.col("_metadata.file_path").alias("file")
    parsed_line = F.from_json(
        F.concat(F.lit("["), F.rtrim(line, F.lit(",")), F.lit("]")), _FEATURES_TYPE
    )
    line_features = arrays.bind(
        parsed_line,
        lambda items: F.when(F.forall(items, lambda x: x.type == "Feature"), items),
    )
    wrapper = F.when(line.isin(COLLECTION_PREFIX, COLLECTION_SUFFIX), line).alias(
        "frame"
    )
    lines = materialize(
        spark.read.text(input_dir, **_READ_OPTIONS).select(
            file, wrapper, line_features.alias("features")
        )
    )

    is_splittable = (F.count_distinct("frame") == 2) & F.bool_and(
        F.isnotnull("frame") | F.isnotnull("features")
    )
    unsplittable, unsplittable_count = materialize_counted(
        lines.groupBy("file").agg(is_splittable.alias("fits")).filter(~F.col("fits"))
    )
    features = lines.join(unsplittable, "file", "left_anti").select("file", "features")
    if unsplittable_count:
        file_paths = [row.file for row in unsplittable.collect()]
        whole_files = spark.read.text(
            input_dir, wholetext=True, **_READ_OPTIONS
        ).filter(file.isin(file_paths))
        file_features = F.from_json(line, f"features {_FEATURES_TYPE}").features
        parse_error = F.raise_error(F.concat(F.lit("Not a FeatureCollection: "), file))
        features = features.union(
            whole_files.select(file, F.coalesce(file_features, parse_error))
        )
    return features.select("file", F.explode("features").alias("feature"))


def read_paths(
    spark: SparkSession, input_dir: str, skip_invalid: bool = False
) -> DataFrame:
    """Read one path per Feature under `input_dir`, exactly as saved, along with its source `file`.

    Supports the property names of both exports and map responses. A Feature missing its vehicle, agency,
    route, date or [lng, lat, alt, ts] positions raises an error, or is skipped if `skip_invalid` is set.
    """

    def to_point(position: Column) -> Column:
        lng, lat, alt, ts = (F.get(position, i) for i in range(4))
        return F.struct(
            lng.alias("lng"),
            lat.alias("lat"),
            alt.alias("alt"),
            ts.try_cast("bigint").alias("ts"),
        )

    properties = F.col("feature.properties")
    paths = _read_features(spark, input_dir).select(
        "file",
        properties.agency_id.alias("agency_id"),
        F.coalesce(properties.id, properties.vehicle_id).alias("vehicle_id"),
        properties.route_id.alias("route_id"),
        F.nullif(properties.run_id, F.lit(NO_RUN)).alias("run_id"),
        clock.parse_iso_date(
            F.coalesce(properties.local_date, properties.local_iso_date)
        ).alias("local_date"),
        arrays.once(F.transform("feature.geometry.coordinates", to_point)).alias(
            "coordinates"
        ),
    )
    is_valid_path = (
        F.isnotnull(
            F.concat(
                "agency_id",
                "vehicle_id",
                "route_id",
                F.col("local_date").cast("string"),
            )
        )
        & (F.size("coordinates") > 0)
        & F.forall(
            "coordinates",
            lambda point: F.isnotnull(point.lng + point.lat + point.alt + point.ts),
        )
    )
    on_invalid = (
        F.lit(False)
        if skip_invalid
        else F.raise_error(F.concat(F.lit("A Feature is no path in "), "file"))
    )
    valid_paths = paths.filter(F.when(is_valid_path, True).otherwise(on_invalid))
    return valid_paths.withColumn("latest_ts", F.array_max("coordinates.ts"))
