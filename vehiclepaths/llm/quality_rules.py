"""Filter documents with threshold rules that are compiled into a single Spark projection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions.arrays import bind, once
from vehiclepaths.llm.measures import STOP_WORDS, compute_text_metrics


class Rule(NamedTuple):
    """Inclusive bounds on a count or ratio from `measures.compute_text_metrics`."""

    name: str
    at_least: float = -math.inf
    at_most: float = math.inf


# Reject text that is too short or too repetitive, regardless of language or genre.
BASE_RULES = (
    Rule("n_words", at_least=50),
    Rule("repeat_word_ratio", at_most=0.5),
)

# Based on Rae et al. (2021). For other languages, pass their stop words or omit the stop word rule.
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbol_ratio", at_most=0.1),
    Rule("stop_word_ratio", at_least=0.02),
    Rule("capital_ratio", at_most=0.5),
    Rule("non_letter_ratio", at_most=0.5),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.3),
)


def _failed_rule_names(metrics: Column, rules: Sequence[Rule]) -> Column:
    checks = [
        F.when(~metrics[rule.name].between(rule.at_least, rule.at_most), rule.name)
        for rule in rules
    ]
    return F.array_compact(F.array(*checks).cast("array<string>"))


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, all metrics, the names of the `failed_rules`, and a `kept` flag for each input row.

    All metrics are 0 for null or empty text, so it fails the minimum length rule. There is no maximum
    length. Thresholds are inclusive. Rows are evaluated independently, even if their ids are null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    return (
        docs.select(
            "doc_id",
            once(compute_text_metrics(F.col("text"), stop_words)).alias("measures"),
        )
        .select(
            "doc_id",
            "measures.*",
            _failed_rule_names(F.col("measures"), rules).alias("failed_rules"),
        )
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_rules` marks as `kept`, preserving all input columns."""
    return docs.filter(
        bind(
            compute_text_metrics(F.col("text"), stop_words),
            lambda metrics: F.size(_failed_rule_names(metrics, rules)) == 0,
        )
    )
