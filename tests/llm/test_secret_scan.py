"""Tests for secret scanning and redaction. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
    create_df,
    sort_rows,
)
from vehiclepaths.llm import markov, queries, secret_scan

FAKE_SECRET = "q7Zr2XkP9vLm4TbW8sYd1Hc6"


@pytest.fixture(scope="module")
def chains(spark):
    return markov.train(
        markov.generate_labelled_samples(
            create_documents_df(spark, [(i, generate_text(i)) for i in range(200)]), 150
        )
    )


def collect_secret_spans(
    spark, chains, texts: list[str], **options
) -> list[list[tuple]]:
    scanned = (
        secret_scan.scan(
            create_documents_df(spark, enumerate(texts)), chains, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, text[start:end]) for kind, start, end in row.spans]
        for text, row in zip(texts, scanned)
    ]


def test_pattern_boundary_cases(spark, chains):
    cases = {
        "😀 PassWord' :  \"hello.world!": [],
        "😀 PassWord' :  \"hello.world=!": [("assign", "hello.world=")],
        "apikey=token=twelve-chars": [("assign", "token=twelve-chars")],
        "token\t= twelve-chars, ſecret=twelve-chars": [],
        "AKIA" + "X" * 13: [],
        "api_key=AKIA"
        + "1"
        * 16: [
            ("assign", "AKIA" + "1" * 16),
            ("access", "AKIA" + "1" * 16),
            ("hex", "1" * 16),
        ],
        "xAKIA" + "X" * 14: [("access", "AKIA" + "X" * 14)],
        f"{'a' * 15}F{'b' * 16}": [("hex", "b" * 16)],
    }
    assert collect_secret_spans(
        spark, chains, list(cases), min_evidence=np.inf
    ) == list(cases.values())


def test_assignment_findings_start_at_variable_name(spark, tmp_path):
    text = f'😀 Token = "{"0" * 16}", password: too-short, api_key=AKIA{"X" * 14}'
    create_documents_df(spark, [(1, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    base_spans = ["assign:2:27", "hex:11:27", "assign:51:77", "access:59:77"]
    assert [
        span for span in row.spans.split(",") if not span.startswith("random")
    ] == base_spans
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)
    assert row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()


def test_markov_chains_detect_keys_missed_by_patterns(spark, chains):
    texts = [
        f"é Bearer {FAKE_SECRET}== and",
        "AbstractConnectionFactoryBuilder max_retry_interval_seconds 2024-11-04-report",
    ]
    assert collect_secret_spans(spark, chains, texts) == [
        [("random", f"{FAKE_SECRET}==")],
        [],
    ]


def test_markov_chains_distinguish_held_out_keys_from_identifiers(chains):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789abcdef",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(300)
    ]
    identifiers = [
        name
        for namespace in (np, pa, F, DataFrame)
        for name in dir(namespace)
        if len(name) >= 16
    ]
    long_words = ["".join(rng.choices(SYLLABLES, k=8)) for _ in range(300)]
    assert (chains.evidence(keys) >= secret_scan.MIN_LOG_LIKELIHOOD_RATIO).mean() > 0.97
    assert (
        chains.evidence(identifiers + long_words)
        >= secret_scan.MIN_LOG_LIKELIHOOD_RATIO
    ).mean() < 0.005


def test_training_counts_character_bigrams_and_skips_nulls(spark):
    schema = pa.schema({"token": pa.string(), "is_random": pa.bool_()})
    model = markov.train(
        create_df(
            spark, schema, [("ab ab", True), ("é", False), (None, True), ("ab", None)]
        )
    )
    num_states = len(markov.STATES)
    assert model.evidence(["ab"]) == pytest.approx(
        [3 * np.log(3 / (num_states + 2) * num_states)]
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, chains):
    text = f'{generate_text(1, 20_000)} token = "{"0f" * 20}", é {FAKE_SECRET}'
    redacted = secret_scan.redact(create_documents_df(spark, [(1, text)]), chains)
    assert (
        redacted.first().text
        == f'{generate_text(1, 20_000)} token = "[REDACTED]", é [REDACTED]'
    )
    assert secret_scan.scan(redacted, chains).first().spans == []


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs):
    chains = markov.train(markov.generate_labelled_samples(odd_docs))
    assert sort_rows(secret_scan.scan(odd_docs, chains).collect()) == sort_rows(
        (row[0], []) for row in edge_case_rows()
    )
    assert sort_rows(secret_scan.redact(odd_docs, chains).collect()) == sort_rows(
        odd_docs.collect()
    )


def test_empty_corpus_trains_usable_markov_chains(no_docs):
    chains = markov.train(markov.generate_labelled_samples(no_docs))
    assert (
        chains.evidence([FAKE_SECRET, "internationalization"])
        >= secret_scan.MIN_LOG_LIKELIHOOD_RATIO
    ).tolist() == [True, False]
    assert secret_scan.scan(no_docs, chains).collect() == []
