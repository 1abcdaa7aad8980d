"""Distinguish random strings from ordinary identifiers with two character-level Markov chains.

Each chain models the probability of a character given the previous one. A token's score is the
log-likelihood ratio of the random chain to the ordinary chain.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vehiclepaths.functions.arrays import bind
from vehiclepaths.llm.sampling import bounded_sample, random_position
from vehiclepaths.llm.text import null_to_empty

# Characters allowed in keys and identifiers. A space marks the start or end of a token.
TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
TOKEN_CLASS = f"[{re.escape(TOKEN_CHARACTERS)}]"
STATES = " " + TOKEN_CHARACTERS

MAX_DOCUMENTS = 5000
SAMPLES_PER_DOCUMENT = 8
WORDS_PER_SAMPLE = 3
GENERATED_SAMPLES = 10_000

# Common programming terms, so identifiers score as ordinary even when the corpus is prose.
PROGRAM_WORDS = (
    "abstract access account action adapter add address analyze application array async attribute auth "
    "background batch block buffer build button byte cache callback change check child class client column "
    "command config connection content context controller copy count create current data database debug default "
    "delete device display document download element empty engine error event exception execute export factory "
    "field file filter find format function get global graph group handler hash header height http image index "
    "input instance interface item job json key label layout length library link list load lock login manager "
    "map max memory message method module name network next node number object offset option output package "
    "page parse path policy process project property proxy public query queue read request response result "
    "row schema search security server service session set size source start state stream string support "
    "switch system table task text thread time type update user util value version view width window work write"
).split()


class MarkovChains(NamedTuple):
    """`log_ratios[a, b]` is the random-to-ordinary log-likelihood ratio of a transition from ASCII code a to b."""

    log_ratios: np.ndarray

    def evidence(self, tokens: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each token. Tokens must contain only `TOKEN_CHARACTERS`."""
        codes = np.frombuffer(" ".join(["", *tokens, ""]).encode("ascii"), np.uint8)
        token_starts = np.flatnonzero(codes[:-1] == ord(" "))
        return np.add.reduceat(self.log_ratios[codes[:-1], codes[1:]], token_starts)


def train(samples: DataFrame) -> MarkovChains:
    """Fit both chains to all labelled `samples` (`token`, `is_random`), with add-one smoothing.

    Characters outside `TOKEN_CHARACTERS` act as delimiters, and rows with a null are skipped. Only
    character bigram counts are collected to the driver.
    """
    subtokens = F.explode(F.regexp_extract_all("token", F.lit(f"{TOKEN_CLASS}+"), 0))
    bigrams = F.explode(
        F.regexp_extract_all(
            F.concat(F.lit(" "), "run", F.lit(" ")), F.lit("(?=(..))"), 1
        )
    )
    bigram_counts = (
        samples.filter(F.isnotnull("is_random"))
        .select("is_random", subtokens.alias("run"))
        .select("is_random", bigrams.alias("pair"))
        .groupBy("is_random", "pair")
        .count()
    )
    transition_counts = np.ones((2, len(STATES), len(STATES)))
    for is_random, (prev_char, next_char), count in bigram_counts.collect():
        transition_counts[
            int(is_random), STATES.index(prev_char), STATES.index(next_char)
        ] += count
    ordinary_log_probs, random_log_probs = np.log(
        transition_counts / transition_counts.sum(axis=2, keepdims=True)
    )
    codes = list(STATES.encode("ascii"))
    log_ratios = np.zeros((128, 128))
    log_ratios[np.ix_(codes, codes)] = random_log_probs - ordinary_log_probs
    return MarkovChains(log_ratios)


def _random_choice(choices: Column, *seeds: Column) -> Column:
    return F.get(
        choices,
        F.pmod(F.xxhash64(*seeds), F.greatest(F.size(choices), F.lit(1))).cast("int"),
    )


def _random_key(seed: Column) -> Column:
    """Generate a key of 16 to 47 characters in a hex, base64 or base62 variant."""
    hex_digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    variants = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    return F.left(
        _random_choice(F.array(*variants), seed),
        (16 + F.pmod(seed, F.lit(32))).cast("int"),
    )


def _random_placeholder(seed: Column) -> Column:
    """Generate a placeholder key of one repeated character, like the `xxxx` used in examples."""
    return F.repeat(_random_choice(F.split(F.lit(TOKEN_CHARACTERS), ""), seed), 4)


def _random_identifier(vocabulary: Column, seed: Column) -> Column:
    """Join a few random words with spaces or in a common naming style, sometimes adding a number."""

    def apply_naming_style(words: Column) -> Column:
        spaced = F.concat_ws(" ", words)
        number = F.pmod(
            seed, _random_choice(F.lit([10, 100, 10_000, 10**9]), seed)
        ).cast("string")
        pascal_case = F.translate(F.initcap(spaced), " ", "")
        joined = [
            F.translate(F.lower(spaced), " ", separator)
            for separator in ("", "_", "-", "/")
        ]
        numbered = [F.concat(pascal_case, number), F.concat_ws("_", joined[1], number)]
        numbered += [
            F.concat_ws("-", number, joined[2], number),
            F.concat_ws("/", joined[3], number, words[0]),
        ]
        variants = [
            spaced,
            F.upper(spaced),
            pascal_case,
            F.upper(joined[1]),
            *joined,
        ] * 2 + numbered
        return _random_choice(F.array(*variants), seed, F.lit("style"))

    return bind(
        F.array(
            *[
                _random_choice(vocabulary, seed, F.lit(i))
                for i in range(WORDS_PER_SAMPLE)
            ]
        ),
        apply_naming_style,
    )


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Generate samples for `train` from an unlabelled corpus.

    Random samples are synthetic keys. Ordinary samples are placeholders, or identifiers built from
    `PROGRAM_WORDS` or from the purely alphabetic words of at most `max_documents` documents. The
    latter adapt the model to the corpus's languages.
    """
    position = random_position(0, "doc_id", "text")
    alphabetic_words = F.regexp_extract_all(
        null_to_empty(F.col("text")), F.lit(r"(?<!\S)\p{L}{1,40}(?=\p{P}*(?!\S))"), 0
    )
    identifiers = bind(
        F.struct(alphabetic_words.alias("words"), position.alias("seed")),
        lambda doc: F.transform(
            F.sequence(F.lit(1), F.lit(SAMPLES_PER_DOCUMENT)),
            lambda i: _random_identifier(doc.words, F.xxhash64(doc.seed, i)),
        ),
    )
    corpus_samples = bounded_sample(
        docs, max_documents, position, identifiers.alias("tokens")
    )
    seeds = docs.sparkSession.range(GENERATED_SAMPLES).select(
        F.xxhash64("id").alias("seed")
    )
    program_words = F.split(F.lit(" ".join(PROGRAM_WORDS)), " ")
    return (
        seeds.select(
            _random_key(F.col("seed")).alias("token"), F.lit(True).alias("is_random")
        )
        .union(
            seeds.select(_random_identifier(program_words, F.col("seed")), F.lit(False))
        )
        .union(seeds.select(_random_placeholder(F.col("seed")), F.lit(False)))
        .union(corpus_samples.select(F.explode("tokens"), F.lit(False)))
    )
