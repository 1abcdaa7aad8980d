"""Predict a trip's route or run from its positions with multinomial naive Bayes.

A trip is represented as a set of *tokens*, such as the grid cells it visited. Weights are sparse: only
observed (token, label) pairs are stored, so a trip is scored only against labels it shares a token with.

The number of (trip, label) candidate pairs grows quickly with network density, so they are never
materialized or shuffled. Instead, trips are hash-partitioned into shards, each shard is joined with the
weights for its tokens, and each task scores trips in small batches and keeps only the best label per trip.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions import arrays, geo, points
from vehiclepaths.functions.geo import DISTRICT_GRID, STREET_GRID
from vehiclepaths.operators.joins import join_summary
from vehiclepaths.schemas import ROUTE_KEY
from vehiclepaths.session import get_fixed_partition_count
from vehiclepaths.workspace import materialize, materialize_counted

TRIPS_PER_SHARD = 10_000
MATCHES_PER_PASS = 100_000

# Likelihood assigned to a token that never occurs with a label in training.
_UNSEEN_TOKEN_SMOOTHING = 1e-3


def _score_shard(tokens: pa.Table, weights: pa.Table) -> pa.Table:
    """Return the best `label` and the total candidate likelihood (`all`) for each trip with a known token."""
    tokens, weights = tokens.sort_by(
        [("path_id", "ascending"), ("size", "ascending")]
    ), weights.sort_by("token")
    labels = weights["label"].unique().sort(null_placement="at_start")
    label_idx = pc.index_in(weights["label"], labels).to_numpy()
    known_tokens, weight, prior = (
        weights[name].to_numpy() for name in ("token", "weight", "prior")
    )
    low, high = (
        np.searchsorted(known_tokens, tokens["token"].to_numpy(), side)
        for side in ("left", "right")
    )
    match_counts = high - low
    path_id = tokens["path_id"].to_numpy()
    token_counts = tokens["size"].to_numpy()
    is_trip_start = (np.diff(path_id, prepend=0) != 0) | (
        np.diff(token_counts, prepend=0) != 0
    )
    trip_idx = is_trip_start.cumsum()
    match_offsets = match_counts.cumsum() - match_counts

    def score_batch(start: int, end: int) -> pa.Table:
        token_idx = np.repeat(np.arange(start, end), match_counts[start:end])
        weight_idx = (
            low[token_idx]
            + np.arange(len(token_idx))
            + match_offsets[token_idx[:1]]
            - match_offsets[token_idx]
        )
        pair_key = trip_idx[token_idx] * len(labels) + label_idx[weight_idx]
        order = np.argsort(pair_key)
        pair_starts = np.flatnonzero(np.diff(pair_key[order], prepend=-1))
        log_likelihood = np.add.reduceat(weight[weight_idx[order]], pair_starts) / 1e6
        overlap = np.diff(pair_starts, append=len(pair_key))
        token_idx = token_idx[order[pair_starts]]
        weight_idx = weight_idx[order[pair_starts]]
        score = log_likelihood + prior[weight_idx]
        likelihood = np.exp(log_likelihood / token_counts[token_idx])
        is_first_candidate = np.diff(trip_idx[token_idx], prepend=0) != 0
        candidate_starts = np.flatnonzero(is_first_candidate)
        is_top_score = (
            score
            == np.maximum.reduceat(score, candidate_starts)[
                is_first_candidate.cumsum() - 1
            ]
        )
        # Break ties by taking the label that sorts last.
        best_idx = np.maximum.reduceat(
            is_top_score * np.arange(len(token_idx)), candidate_starts
        )
        return pa.table(
            {
                "path_id": path_id[token_idx[best_idx]],
                "score": score[best_idx],
                "label": labels.take(label_idx[weight_idx[best_idx]]),
                "likelihood": likelihood[best_idx],
                "explained": overlap[best_idx] / token_counts[token_idx[best_idx]],
                "all": np.add.reduceat(likelihood, candidate_starts),
            }
        )

    trip_starts = np.flatnonzero(is_trip_start)
    batch_boundaries = trip_starts[
        np.diff(match_offsets[trip_starts] // MATCHES_PER_PASS, prepend=0) != 0
    ]
    return pa.concat_tables(
        score_batch(start, end)
        for start, end in pairwise([0, *batch_boundaries, len(tokens)])
    )


def _find_best_labels(
    tokenized_trips: DataFrame, trip_count: int, weights: DataFrame, scope: list[str]
) -> DataFrame:
    """Return the `best` label and the total candidate likelihood (`all`) for each `path_id` with a known token."""
    shard_key = [*scope, "shard"]
    shard_counts = tokenized_trips.groupBy(scope).agg(
        F.ceil(F.count("*") / TRIPS_PER_SHARD).alias("shards")
    )
    tokens = materialize(
        join_summary(
            tokenized_trips.filter(F.col("path_id").isNotNull()), shard_counts, scope
        ).select(
            *scope,
            F.pmod(F.xxhash64("path_id"), F.col("shards")).alias("shard"),
            "path_id",
            F.size("tokens").alias("size"),
            F.explode("tokens").alias("token"),
        )
    )
    shard_weights = weights.join(
        tokens.select("token", *shard_key).distinct(), ["token", *scope]
    )
    num_partitions = max(
        get_fixed_partition_count(tokenized_trips.sparkSession),
        math.ceil(trip_count / TRIPS_PER_SHARD),
    )
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *shard_key).groupBy(shard_key)
        for df in (tokens, shard_weights)
    )
    scored = left.cogroup(right).applyInArrow(
        _score_shard,
        "path_id bigint, score double, label string, likelihood double, explained double, all double",
    )
    return scored.groupBy("path_id").agg(
        F.max(F.struct("score", "label", "likelihood", "explained")).alias("best"),
        F.sum("all").alias("all"),
    )


def _classify(
    training: DataFrame,
    trips: DataFrame,
    tokens: Column,
    scope: Sequence[str],
    label: str,
    output: str,
) -> DataFrame:
    """Predict each trip's `label`, with a confidence, from the training trips in the same `scope`.

    Confidence is the best label's per-token likelihood, normalized over all candidates, times the fraction of
    the trip's tokens it matches. Trips with no matching token get the most frequent label with confidence 0.
    """
    scope = list(scope)
    examples = materialize(
        training.select(*scope, F.col(label).alias(output), tokens.alias("tokens"))
    )
    label_counts = examples.groupBy(*scope, output).agg(
        F.count("*").alias("trips"), F.sum(F.size("tokens")).alias("all")
    )
    # Fixed-point weights make sums order-independent, so tie-breaking is deterministic across reruns.
    weight = (
        F.log1p(F.col("count") / F.col("all") / _UNSEEN_TOKEN_SMOOTHING) * 1e6
    ).cast("bigint")
    weights = materialize(
        examples.select(*scope, output, F.explode("tokens").alias("token"))
        .groupBy("token", *scope, output)
        .count()
        .join(label_counts, [*scope, output])
        .select(
            "token",
            *scope,
            F.col(output).alias("label"),
            weight.alias("weight"),
            F.log("trips").alias("prior"),
        )
    )
    fallback_labels = label_counts.groupBy(scope).agg(
        F.max(F.struct("trips", output))[output].alias("commonest")
    )

    tokenized_trips, trip_count = materialize_counted(
        trips.select("path_id", *scope, label, tokens.alias("tokens"))
    )
    best = F.col("best")
    confidence = F.coalesce(best.likelihood / F.col("all") * best.explained, F.lit(0.0))
    return (
        tokenized_trips.join(
            _find_best_labels(tokenized_trips, trip_count, weights, scope),
            "path_id",
            "left",
        )
        .transform(join_summary, fallback_labels, scope, "left")
        .select(
            "path_id",
            *scope,
            label,
            F.coalesce(best.label, "commonest").alias(output),
            F.when(F.col("commonest").isNotNull(), confidence).alias("confidence"),
        )
    )


def _street_tokens() -> Column:
    return F.array_distinct(
        F.transform("track", lambda point: geo.cell_id(point, STREET_GRID))
    )


def _heading_tokens() -> Column:
    """Build tokens for the east/west and north/south direction of travel in each district cell."""

    def tokenize_step(start: Column, end: Column) -> Column:
        district = geo.cell_id(start, DISTRICT_GRID)
        headings = [
            F.xxhash64(district, F.lit(axis), end[axis] > start[axis])
            for axis in ("lng", "lat")
        ]
        return F.when(~points.is_still(start, end), F.array(*headings))

    track = F.col("track")
    return F.flatten(
        F.array_compact(F.zip_with(track, arrays.without_first(track), tokenize_step))
    )


def predict_routes(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict each trip's route within its agency, using only its positions."""
    return _classify(
        training,
        trips,
        _street_tokens(),
        ["agency_id"],
        "route_id",
        "predicted_route_id",
    )


def predict_runs(training: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict each trip's run within its route. Street tokens identify the pattern and heading tokens the direction."""
    return _classify(
        training,
        trips,
        F.array_union(_street_tokens(), _heading_tokens()),
        ROUTE_KEY,
        "run_id",
        "predicted_run_id",
    )
