"""Queries that run each operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vehiclepaths.llm import (
    embedding_dedup,
    markov,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_counts,
)
from vehiclepaths.llm.text import word_count
from vehiclepaths.llm.tokenizing import load_encoder, get_vocabulary_path
from vehiclepaths.operators.joins import null_safe_join
from vehiclepaths.sources import filesystem
from vehiclepaths.workspace import materialize, new_folder

SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_SCORE_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
ROW_GROUP_BYTES = 128 << 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table. A single small file is one row group read by one task, so repartition it across all cores."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    is_small = filesystem.is_small_file(spark, path, ROW_GROUP_BYTES)
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, and their output `shards`."""
    join_keys = ["doc_id", "digest", "source"]
    columns = [
        F.xxhash64("text").alias("digest"),
        "source",
        word_count(F.col("text")).alias("size"),
    ]
    docs = materialize(load(spark, data_dir, "documents").select("doc_id", *columns))
    mixture = mixing.mix(docs, SOURCE_WEIGHTS, size=F.col("size"), identity=join_keys)
    doc_shards = mixture.draws.groupBy(
        *[F.col("document")[name].alias(name) for name in join_keys]
    ).agg(F.sort_array(F.collect_set(F.struct("epoch", "shard"))).shard.alias("shards"))
    docs_with_stats = null_safe_join(docs, F.broadcast(mixture.sources), ["source"])
    shards = F.coalesce("shards", F.array())
    sampled_words = F.col("size") * F.size(shards)
    return null_safe_join(
        docs_with_stats, doc_shards.hint("rebalance"), join_keys, "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        shards.alias("shards"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(load(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts per kind and a digest of the regex spans."""

    def format_spans(*kinds: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind.isin(*kinds))
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    docs = load(spark, data_dir, "documents")
    return secret_scan.scan(
        docs, markov.train(markov.generate_labelled_samples(docs)), with_names=True
    ).select(
        "doc_id",
        *[
            F.size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        F.sha2(F.concat_ws(",", format_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        F.concat_ws(
            ",", format_spans(*secret_scan.PATTERNS, secret_scan.RANDOM_KIND)
        ).alias("spans"),
        F.size(format_spans(secret_scan.RANDOM_KIND)).cast("bigint").alias("n_random"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and tokens in each document."""
    pieces = token_counts.read_pieces(get_vocabulary_path(COUNTING_VOCABULARY))
    return token_counts.count_tokens(
        load(spark, data_dir, "documents"),
        token_counts.build_unigram_vocabulary(pieces),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read them back to report each document's shard and that shard's size."""
    sharded_docs = sharding.assign_shards(load(spark, data_dir, "documents"))
    written_docs = sharding.write_shards(sharded_docs, new_folder(spark, "shards"))
    return written_docs.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard"
    ).select(
        "*",
        (F.length(F.substring_index("shard", "-", 1)) - 1).alias("depth"),
        F.sum("n_bytes").over(Window.partitionBy("shard")).alias("shard_bytes"),
        F.lit(sharding.MAX_SHARD_BYTES).cast("bigint").alias("max_bytes"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the one to keep per cluster."""
    clusters = embedding_dedup.cluster_near_duplicates(
        load(spark, data_dir, "embeddings"), within="label"
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Run `packing.pack` with the production vocabulary and add a checksum of each piece's token ids."""
    encode = load_encoder(
        docs.sparkSession, get_vocabulary_path(PACKING_VOCABULARY), ignores_spacing=True
    )
    return packing.pack(docs, encode, EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(load(spark, data_dir, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it fails a base rule, and whether it passes all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    return quality_rules.evaluate_rules(load(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the labels of the `held_out` fold."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(HELD_OUT_FOLD)
    features = quality_classifier.extract_features(load(spark, data_dir, "documents"))
    model = quality_classifier.train(
        features, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return quality_classifier.score(features, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )
