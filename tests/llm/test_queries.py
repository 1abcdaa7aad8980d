"""Tests for the LLM data queries against the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import assert_same_table
from tests.llm.test_simhash import expected_clusters
from vehiclepaths.llm import queries, sql

pytestmark = pytest.mark.whole_tables


@pytest.fixture(scope="module")
def labelled(sample_dir) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.drop(columns="source").merge(labels, how="left")


@pytest.fixture
def run(spark, sample_dir, labelled):
    """Return a function that runs a query, asserts one row per document and joins the labelled documents."""

    def run_and_join_documents(query) -> pd.DataFrame:
        result = query(spark, sample_dir).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(labelled.doc_id)
        return result.merge(labelled, on="doc_id")

    return run_and_join_documents


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_verdicts, sql.QUALITY_COUNTS_SQL),
        (queries.secret_findings, sql.SECRET_COUNTS_SQL),
    ],
    ids=["quality", "secrets"],
)
def test_counts_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(statement))
    assert_same_table(query(spark, sample_dir).select(expected.column_names), expected)


def test_quality_rules_match_labels(run):
    rows = run(queries.quality_verdicts).query("quality.notna() and not base_failed")
    assert (rows.kept == rows.quality).all()


def test_classifier_accuracy_on_held_out_documents(run):
    rows = run(queries.quality_scores)
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    held_out = rows.query("held_out and quality.notna()")
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_markov_chains_flag_keys_but_not_prose(run):
    rows = run(queries.secret_findings)
    assert (rows.query("n_assign + n_access > 0").n_random > 0).mean() > 0.9
    assert rows.query("n_assign + n_access + n_hex == 0").spans.eq("").all()


def test_source_mix_is_within_half_a_document_of_each_target(run):
    rows = run(queries.source_mix)
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, group in rows.groupby("source"):
        assert group["size"].sum() == group.source_size.max()
        assert (
            abs(group.taken.sum() - group.target.max()) <= (group["size"].max() + 1) / 2
        )


def test_fingerprints_and_clusters_match_brute_force(run):
    rows = run(queries.simhash_classes)
    expected = expected_clusters(list(zip(rows.doc_id, rows.text)))
    assert set(zip(rows.doc_id, rows.fingerprint, rows.component_id)) == {
        (i, f"{f:016x}", c) for i, f, c in expected
    }


def test_shards_count_all_bytes_and_respect_size_limit(run):
    rows = run(queries.document_shards)
    assert (rows.n_bytes == rows.text.str.encode("utf-8").str.len() + 1).all()
    assert (rows.shard_bytes <= rows.max_bytes).all()


@pytest.mark.usefixtures("tokenizer_dir")
def test_token_counts_are_between_word_and_character_counts(run):
    rows = run(queries.unigram_token_counts)
    assert rows.n_tokens.between(
        rows.text.str.split().str.len(), rows.n_chars + 1
    ).all()


@pytest.mark.usefixtures("tokenizer_dir")
def test_all_sequences_but_the_last_are_full(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).toArrow().to_pandas()
    assert set(pieces.groupby("sequence_id").length.sum().iloc[:-1]) == {4096}


def test_every_embedding_is_assigned_to_a_cluster(spark, sample_dir):
    rows = queries.embedding_classes(spark, sample_dir).toArrow().to_pandas()
    assert sorted(rows.vec_id) == sorted(
        pd.read_parquet(f"{sample_dir}/embeddings.parquet").vec_id
    )
    assert (rows.kept == (rows.vec_id == rows.component_id)).all()


@pytest.mark.usefixtures("tokenizer_dir")
@pytest.mark.parametrize("docs", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_tables_return_one_row_per_document(
    request, spark, tmp_path, docs
):
    docs = request.getfixturevalue(docs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def count_doc_ids(query) -> Counter:
        result = query(spark, str(tmp_path))
        per_doc_df = (
            result.where("start = 0") if query is queries.packed_pieces else result
        )
        return Counter(per_doc_df.toArrow()["doc_id"].to_pylist())

    doc_queries = [
        queries.source_mix,
        queries.simhash_classes,
        queries.secret_findings,
        queries.document_shards,
    ]
    doc_queries += [
        queries.unigram_token_counts,
        queries.packed_pieces,
        queries.quality_verdicts,
    ]
    with ThreadPoolExecutor(4) as pool:
        for id_counts in pool.map(
            count_doc_ids, [*doc_queries, queries.quality_scores]
        ):
            assert id_counts == Counter(
                row.doc_id for row in docs.select("doc_id").collect()
            )
