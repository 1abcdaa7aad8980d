"""Find trips that follow the same streets as a trip on another route, suggesting an incorrect sign-on.

Each path is represented by its set of district cells, and similarity is the Jaccard index of two
cell sets. One match per path is sufficient, so the search avoids enumerating all pairs:

1. Paths on the same route with identical cell sets are deduplicated into one *shape*.
2. MinHash LSH gives each shape at most one candidate from another route per bucket. This takes
   linear time and resolves nearly every shape that has a match.
3. The remaining shapes go through an exact search, so none with a high-similarity match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.functions import arrays, bitsets, geo
from vehiclepaths.functions.geo import DISTRICT_GRID
from vehiclepaths.operators.joins import join_summary, salted_join
from vehiclepaths.schemas import ROUTE_KEY
from vehiclepaths.workspace import materialize

MIN_CELLS = 5
MIN_SIMILARITY = 0.6
HIGH_SIMILARITY_PERCENT = 80

_BANDS = 6
_HASHES_PER_BAND = 3
_CELL_JOIN_KEY = ["cell", "agency_id"]


def _path_cell_sets(paths: DataFrame) -> DataFrame:
    cell_ids = F.transform(
        F.filter("coordinates", geo.is_plausible),
        lambda point: geo.cell_id(point, DISTRICT_GRID),
    )
    cells = F.sort_array(F.array_distinct(cell_ids))
    return paths.select(
        "path_id", *ROUTE_KEY, arrays.once(cells).alias("cells")
    ).filter(F.size("cells") >= MIN_CELLS)


def _distinct_shapes(cell_sets: DataFrame) -> DataFrame:
    """Return each route's distinct cell sets, keyed by minimum path id, with a 64-bit bitmap `signature`."""

    def set_cell_bit(signature: Column, cell: Column) -> Column:
        return signature.bitwiseXOR(
            bitsets.bit_mask(F.pmod(F.xxhash64(cell), F.lit(bitsets.WORD_BITS)))
        )

    return (
        cell_sets.groupBy(*ROUTE_KEY, "cells")
        .agg(F.min("path_id").alias("shape"))
        .withColumns(
            {
                "size": F.size("cells"),
                "signature": F.aggregate(
                    "cells", F.lit(0).cast("bigint"), set_cell_bit
                ),
            }
        )
    )


def _delegate_candidates(shapes: DataFrame) -> DataFrame:
    """Pair each shape with one candidate from another route in each of its MinHash buckets.

    Each bucket has two representatives, from its first and last route in a bucket-specific hash order.
    For any shape, at least one of them is on a different route, unless the bucket has only one route.
    """

    def hash_band(band: Column) -> Column:
        seeds = F.sequence(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND - 1)
        minhashes = F.transform(
            seeds,
            lambda seed: F.array_min(
                F.transform("cells", lambda cell: F.xxhash64(seed, cell))
            ),
        )
        return F.xxhash64(minhashes)

    bucket_members = shapes.select(
        "shape",
        *ROUTE_KEY,
        F.explode(F.transform(F.lit(list(range(_BANDS))), hash_band)).alias("bucket"),
    )
    sort_key = F.struct(
        F.xxhash64("bucket", "route_id"),
        "route_id",
        F.xxhash64("bucket", "shape"),
        "shape",
    )
    first, last = F.col("first"), F.col("last")
    representatives = (
        bucket_members.groupBy("bucket", "agency_id")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .filter(first.route_id != last.route_id)
    )
    other_route_shape = F.when(
        first.route_id != F.col("route_id"), first["shape"]
    ).otherwise(last["shape"])
    candidates = join_summary(bucket_members, representatives, ("bucket", "agency_id"))
    return candidates.select("shape", other_route_shape.alias("partner")).distinct()


def _explode_cells(shapes: DataFrame) -> DataFrame:
    return shapes.select(
        "shape", *ROUTE_KEY, "size", "signature", F.explode("cells").alias("cell")
    )


def _prefix_filter_probes(unmatched: DataFrame, shapes: DataFrame) -> DataFrame:
    """Use prefix filtering to build the (`cell`, `other_route`) join keys to probe for each unmatched shape.

    A high-similarity match lacks at most 20% of a shape's cells, so it must overlap any larger
    subset of them. Each shape's prefix consists of the cells least frequent on other routes. Often
    no other route uses any of them, leaving nothing to probe.
    """
    route_counts = (
        _explode_cells(shapes)
        .groupBy(*_CELL_JOIN_KEY, "route_id")
        .agg(F.count("*").alias("own"))
    )
    cell_frequencies = join_summary(
        route_counts,
        route_counts.groupBy(_CELL_JOIN_KEY).agg(F.sum("own").alias("all")),
        _CELL_JOIN_KEY,
    ).select(
        *_CELL_JOIN_KEY, "route_id", (F.col("all") - F.col("own")).alias("foreign")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("shape").orderBy("foreign", "cell")
    )
    return materialize(
        _explode_cells(unmatched)
        .join(cell_frequencies, [*_CELL_JOIN_KEY, "route_id"])
        .withColumn("place", frequency_rank)
        .filter(
            (
                (F.col("place") - 1) * 100
                <= F.col("size") * (100 - HIGH_SIMILARITY_PERCENT)
            )
            & (F.col("foreign") > 0)
        )
        # Including the other route in the join key avoids generating same-route pairs.
        .join(
            route_counts.select(
                *_CELL_JOIN_KEY, F.col("route_id").alias("other_route")
            ),
            _CELL_JOIN_KEY,
        )
        .filter(F.col("route_id") != F.col("other_route"))
        .select(*_CELL_JOIN_KEY, "other_route", "shape", "size", "signature")
    )


def _exact_candidates(unmatched: DataFrame, shapes: DataFrame) -> DataFrame:
    """Pair each unmatched shape with every possible high-similarity match on another route.

    The Hamming distance between two signatures is a lower bound on the number of unshared cells (Sandes,
    Teodoro and Melo, 2017). This bitmap filter prunes nearly all other pairs during the join.
    """
    candidate_cells = _explode_cells(shapes).withColumnsRenamed(
        {
            "shape": "partner",
            "route_id": "other_route",
            "size": "other_size",
            "signature": "other_signature",
        }
    )
    hamming_distance = F.bit_count(
        F.col("signature").bitwiseXOR(F.col("other_signature"))
    )
    return (
        salted_join(
            _prefix_filter_probes(unmatched, shapes),
            candidate_cells,
            [*_CELL_JOIN_KEY, "other_route"],
        )
        .filter(
            hamming_distance * (100 + HIGH_SIMILARITY_PERCENT)
            <= (F.col("size") + F.col("other_size")) * (100 - HIGH_SIMILARITY_PERCENT)
        )
        .select("shape", "partner")
        .distinct()
    )


def _select_best_matches(candidates: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity and keep each shape's best match at or above `MIN_SIMILARITY`."""
    intersection_size = F.col("common")
    similarity = intersection_size / (
        F.size("cells") + F.size("partner_cells") - intersection_size
    )
    candidate_shapes = shapes.select(
        F.col("shape").alias("partner"), F.col("cells").alias("partner_cells")
    )
    return (
        candidates.join(candidate_shapes, "partner")
        .join(shapes, "shape")
        .withColumn(
            "common", arrays.once(F.size(F.array_intersect("cells", "partner_cells")))
        )
        .filter(similarity >= MIN_SIMILARITY)
        .groupBy("shape")
        .agg(F.max(F.struct(similarity.alias("similarity"), "partner")).alias("best"))
    )


def find_similar_paths(paths: DataFrame) -> DataFrame:
    """Match paths to a similar path on another route of the same agency and return their similarity.

    Every path with a match at or above `HIGH_SIMILARITY_PERCENT` is returned. Paths with only weaker
    matches, down to `MIN_SIMILARITY`, are returned on a best-effort basis.
    """
    cell_sets = materialize(_path_cell_sets(paths))
    shapes = materialize(_distinct_shapes(cell_sets))
    lsh_matches = materialize(
        _select_best_matches(_delegate_candidates(shapes), shapes)
    )
    fallback_matches = _select_best_matches(
        _exact_candidates(shapes.join(lsh_matches, "shape", "left_anti"), shapes),
        shapes,
    )
    matched = shapes.join(lsh_matches.unionByName(fallback_matches), "shape")
    return cell_sets.join(matched, [*ROUTE_KEY, "cells"]).select(
        "path_id", F.col("best.partner").alias("partner_path_id"), "best.similarity"
    )
