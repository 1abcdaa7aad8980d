"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its output is materialized as Parquet in
shared storage, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vehiclepaths.llm import (
    markov,
    mixing,
    quality_rules,
    queries,
    secret_scan,
    simhash,
)
from vehiclepaths.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass every quality rule. Drops null and empty texts, but does not deduplicate."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and rows with null text are unchanged."""
    redacted_df = secret_scan.redact(
        docs, markov.train(markov.generate_labelled_samples(docs))
    )
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight and shuffle. Each row appears zero to three times; null counts as its own source."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS).draws.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their ids. Upsampled rows are packed once per occurrence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    Empty input produces empty output. Extra columns pass through every stage except the last unchanged.
    """
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
