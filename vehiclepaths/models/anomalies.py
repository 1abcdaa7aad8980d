"""Score how anomalous each trip is for its route and time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import LOCAL_ZONE, STATIONARY_THRESHOLD_M
from vehiclepaths.functions import arrays, clock, geo, points
from vehiclepaths.functions.geo import STREET_GRID
from vehiclepaths.models.trips import filter_moving_trips
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import ROUTE_KEY
from vehiclepaths.workspace import materialize

# Time bands with fewer trips fall back to the route's all-day baseline.
MIN_PEERS = 20
_BAND_HOURS = 3

# A street cell visited by at least this fraction of a route's trips counts as part of the route or one of its branches.
_COMMON_SHARE = 0.1

# Lower bound on each feature's spread, so that low-variance routes do not amplify noise.
_MIN_SPREAD = {"shape": 0.1, "pace": 0.25, "halts": 0.03}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_QUARTILE_ACCURACY = 1000


def _extract_trip_features(trips: DataFrame, zone: str) -> DataFrame:
    """Compute each trip's street rarity within its route (`shape`), moving speed (`pace`) and stationary time fraction (`halts`)."""
    track = F.col("track")
    steps = F.col("steps")
    moving = F.col("moving")
    stationary = F.filter(steps, lambda step: step.meters <= STATIONARY_THRESHOLD_M)
    trip_metrics = materialize(
        trips.withColumn("steps", arrays.once(points.steps(track)))
        .withColumn(
            "moving",
            F.filter(
                steps,
                lambda step: (step.meters > STATIONARY_THRESHOLD_M)
                & points.is_drivable(step),
            ),
        )
        .select(
            "path_id",
            *ROUTE_KEY,
            clock.local_hour(track[0].ts, zone, _BAND_HOURS).alias("band_hour"),
            F.coalesce(
                F.try_divide(arrays.total(moving.meters), arrays.total(moving.seconds)),
                F.lit(0),
            ).alias("pace"),
            (arrays.total(stationary.seconds) / points.duration_s(track)).alias(
                "halts"
            ),
            F.array_distinct(
                F.transform(track, lambda point: geo.cell_id(point, STREET_GRID))
            ).alias("cells"),
        )
    )
    visits = trip_metrics.select(
        "path_id", *ROUTE_KEY, F.explode("cells").alias("cell")
    )
    surprisal = F.greatest(
        F.log(_COMMON_SHARE * F.col("count") / F.col("visitors")), F.lit(0.0)
    )
    cell_rarity = (
        visits.groupBy("cell", *ROUTE_KEY)
        .agg(F.count("*").alias("visitors"))
        .join(trip_metrics.groupBy(*ROUTE_KEY).count(), list(ROUTE_KEY))
        .select("cell", *ROUTE_KEY, surprisal.alias("surprise"))
    )
    shape_scores = (
        visits.join(cell_rarity, ["cell", *ROUTE_KEY])
        .groupBy("path_id")
        .agg(F.avg("surprise").alias("shape"))
    )
    return materialize(trip_metrics.drop("cells").join(shape_scores, "path_id"))


def compute_anomaly_scores(trips: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each trip's robust z-scores for shape, pace and halts, their norm as `score`, and the main `reason`.

    Scores use the median and quartiles of the trip's peer group, so that outliers do not
    skew the baseline. Typical trips score below about 3.
    """
    features = _extract_trip_features(trips, zone)
    quartiles = F.struct(
        *[
            F.percentile_approx(feature, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(
                feature
            )
            for feature in _MIN_SPREAD
        ]
    )
    band_key = [*ROUTE_KEY, "band_hour"]
    route_key = list(ROUTE_KEY)
    band_stats = features.groupBy(band_key).agg(
        F.when(F.count("*") >= MIN_PEERS, quartiles).alias("in_band")
    )
    route_stats = features.groupBy(route_key).agg(quartiles.alias("all_day"))

    def z_score(feature: str) -> Column:
        q1, median, q3 = (
            F.coalesce("in_band", "all_day")[feature][i] for i in range(3)
        )
        return (F.col(feature) - median) / F.greatest(
            (q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD[feature])
        )

    # Clamp negative shape scores: using especially common streets is not an anomaly.
    deviations = {
        "shape": F.greatest("shape_z", F.lit(0.0)),
        "pace": F.abs("pace_z"),
        "halts": F.abs("halts_z"),
    }
    max_deviation = F.greatest(
        *[
            F.struct(z.alias("z"), F.lit(feature).alias("trait"))
            for feature, z in deviations.items()
        ]
    )
    return (
        join_summary(features, band_stats.join(route_stats, route_key), band_key)
        .select(
            "path_id",
            *band_key,
            *[z_score(feature).alias(f"{feature}_z") for feature in _MIN_SPREAD],
        )
        .withColumns(
            {
                "score": F.sqrt(sum(z * z for z in deviations.values())),
                "reason": max_deviation.trait,
            }
        )
    )


def score_paths(paths: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Run `compute_anomaly_scores` on a whole archive. Paths without a step get the reason `too_short` and a null score."""
    scores = compute_anomaly_scores(filter_moving_trips(paths), zone).drop(*ROUTE_KEY)
    return (
        paths.select("path_id", *ROUTE_KEY)
        .join(scores, "path_id", "left")
        .fillna({"reason": "too_short"})
    )
