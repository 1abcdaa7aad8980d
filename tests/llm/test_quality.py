from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    create_df,
    sort_rows,
)
from vehiclepaths.llm import boosting, quality_classifier, quality_rules
from vehiclepaths.llm.quality_rules import Rule
from vehiclepaths.llm.sampling import bounded_sample, random_position

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

# Functions that corrupt synthetic text, keyed by the rule each one violates.
RULE_VIOLATIONS = {
    "n_words": lambda text: " ".join(text.split()[:49]),
    "repeat_word_ratio": lambda text: f"{text} {text}".replace("\n", " "),
    "mean_word_length": lambda text: re.sub(
        r"\w{5,}", lambda match: match[0] * 4, text
    ),
    "symbol_ratio": lambda text: text.replace(" ", " ## "),
    "stop_word_ratio": lambda text: text.replace(" ", "x "),
    "capital_ratio": str.upper,
    "non_letter_ratio": lambda text: re.sub(
        r"\w{5,}", lambda match: str(1_000_000 + match.start()), text
    ),
    "dup_line_ratio": lambda text: "\nmenu\n".join(["", *text.split(), ""]) + "menu",
    "bullet_line_ratio": lambda text: re.sub("(?m)^", "- ", text),
    "ellipsis_line_ratio": lambda text: re.sub("(?m)$", "...", text),
}


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_brute_force(spark):
    rng = np.random.default_rng(0)
    parts = ["a", "b", "a!", "1", "#", "😀", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c",
        *("".join(rng.choice(parts, size)) for size in range(200)),
    ]
    counts_df = quality_rules.evaluate_rules(
        create_documents_df(spark, enumerate(texts))
    ).select(COUNT_COLUMNS)
    assert sort_rows(counts_df.collect()) == sort_rows(
        reference_counts(*row) for row in enumerate(texts)
    )


def test_each_violation_fails_only_its_corresponding_rule(spark):
    texts = [
        generate_text(1),
        " ".join(generate_text(1).split()[:50]),
        *(corrupt(generate_text(1)) for corrupt in RULE_VIOLATIONS.values()),
    ]
    results = (
        quality_rules.evaluate_rules(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in results] == [
        [],
        [],
        *([rule.name] for rule in quality_rules.RULES),
    ]
    assert [row.kept for row in results] == [True, True] + [False] * len(
        RULE_VIOLATIONS
    )


def test_edge_case_counts_match_reference_and_filter_preserves_valid_rows(odd_docs):
    counts_df = quality_rules.evaluate_rules(odd_docs).select(COUNT_COLUMNS)
    assert sort_rows(counts_df.collect()) == sort_rows(
        reference_counts(*row[:2]) for row in edge_case_rows()
    )
    valid_df = quality_rules.filter_by_rules(odd_docs)
    assert valid_df.columns == odd_docs.columns
    assert sort_rows(row[:3] for row in valid_df.collect()) == sort_rows(
        edge_case_rows()[i] for i in (3, 4, 5, 6, 8)
    )


def test_filter_accepts_custom_rules(spark):
    docs = create_documents_df(spark, [(1, "one"), (2, "one two")])
    assert [
        row.doc_id
        for row in quality_rules.filter_by_rules(
            docs, [Rule("n_words", at_most=1)]
        ).collect()
    ] == [1]
    assert quality_rules.filter_by_rules(docs, []).count() == 2


def test_rules_run_in_jvm_without_shuffle(spark, no_docs):
    valid_df = quality_rules.evaluate_rules(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).filter("kept")
    plan = valid_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("zip_with") == 1
    assert quality_rules.evaluate_rules(no_docs).collect() == []


def test_boosted_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = (features[:, 0] ** 2 + features[:, 1] ** 2 < 0.6).astype(float)
    model = boosting.fit_boosted_trees(features[:3000], labels[:3000])
    assert ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.96

    def predict_tree(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        exceeds_threshold = (
            row[model.features[tree, node]] > model.thresholds[tree, node]
        )
        return predict_tree(tree, row, 2 * node + (2 if exceeds_threshold else 1))

    margins = np.array(
        [
            model.prior + sum(predict_tree(tree, row) for tree in range(boosting.TREES))
            for row in features[:20]
        ]
    )
    assert model.probabilities(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_classifier_separates_clean_and_corrupted_text_on_held_out_set(spark):
    corruptions = list(RULE_VIOLATIONS.values())
    texts = [
        (
            generate_text(i, 80 + i % 90)
            if i % 2
            else corruptions[i // 2 % 10](generate_text(i, 80 + i % 90))
        )
        for i in range(600)
    ]
    features_df = quality_classifier.extract_features(
        create_documents_df(spark, enumerate(texts))
    )
    model = quality_classifier.train(
        features_df, create_df(spark, LABELS, [(i, i % 2) for i in range(450)]), 400
    )
    held_out = (
        quality_classifier.score(features_df, model).filter("doc_id >= 450").collect()
    )
    assert np.mean([(row.score >= 0.7) == row.doc_id % 2 for row in held_out]) > 0.95


def test_classifier_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    features_df = quality_classifier.extract_features(odd_docs)
    labels_df = create_df(
        spark,
        LABELS,
        [(4, 1), (4, 1), (7, 1), (7, 0), (1, 0), (2, None), (None, 1), (99, 1), (8, 5)],
    )
    model = quality_classifier.train(features_df, labels_df)
    scores = quality_classifier.score(features_df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(0.5 < row.score < 1 for row in scores)
    assert (
        quality_classifier.score(
            quality_classifier.extract_features(no_docs), model
        ).collect()
        == []
    )

    model_without_labels = quality_classifier.train(
        features_df, create_df(spark, LABELS, [])
    )
    assert {
        row.score
        for row in quality_classifier.score(features_df, model_without_labels).collect()
    } == {0.5}


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sort_key = random_position(0, "id")
    samples = [
        bounded_sample(spark.range(5000, numPartitions=n), 50, sort_key, "id").collect()
        for n in (2, 7)
    ]
    assert samples[0] == samples[1] == spark.range(5000).orderBy(sort_key).take(50)
