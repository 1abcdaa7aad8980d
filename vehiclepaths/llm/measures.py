"""Compute text metrics as a single Spark expression, without UDFs or shuffles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclepaths.functions.arrays import bind, without_first
from vehiclepaths.llm.text import WORD_PATTERN, null_to_empty, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 3
POSITION_BITS = 32

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as are be this by at from have not or".split(),
    *"der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    *"de la le et les des en un du une que est pour qui dans par sur pas au plus".split(),
    *"de la que el en y a los del se las por un para con no una su al lo".split(),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "distinct_word_ratio": ("n_distinct_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "non_letter_ratio": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _candidate_ngram_positions(tokens: Column) -> Column:
    """Return the positions of n-grams whose truncated hashes collide, found by sorting integer keys."""

    def build_sort_key(word: Column, position: Column) -> Column:
        ngram_hash = F.xxhash64(
            word, *[tokens[position + k] for k in range(1, NGRAM_SIZE)]
        )
        return F.shiftleft(ngram_hash, POSITION_BITS).bitwiseOR(position)

    def pair_if_same_hash(left: Column, right: Column) -> Column:
        return F.when(
            F.shiftright(left.bitwiseXOR(right), POSITION_BITS) == 0,
            F.array(left, right),
        ).otherwise(F.array())

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - NGRAM_SIZE + 1, F.lit(0))
    )
    collisions = bind(
        F.sort_array(F.transform(start_tokens, build_sort_key)),
        lambda keys: F.zip_with(keys, without_first(keys), pair_if_same_hash),
    )
    return F.transform(
        F.array_distinct(F.flatten(collisions)),
        lambda key: key.bitwiseAND(2**POSITION_BITS - 1).cast("int"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Return the exact number of words covered by a repeated n-gram, in O(n log n) time.

    Each candidate n-gram is serialized with its position appended, so sorting makes duplicates adjacent.
    """
    offsets = range(NGRAM_SIZE)
    candidates = F.transform(
        _candidate_ngram_positions(tokens),
        lambda i: F.concat_ws(" ", *[tokens[i + k] for k in offsets], i.cast("string")),
    )

    def keep_duplicates(entries: Column) -> Column:
        return bind(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", NGRAM_SIZE)
            ),
            lambda ngrams: F.filter(
                entries,
                lambda _, i: (ngrams[i] == F.get(ngrams, i - 1))
                | (ngrams[i] == F.get(ngrams, i + 1)),
            ),
        )

    positions = F.transform(
        bind(F.sort_array(candidates), keep_duplicates),
        lambda e: F.substring_index(e, " ", -1).cast("int"),
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(positions, lambda i: F.array(*[i + k for k in offsets]))
            )
        )
    )


def _compute_counts(
    text: Column, tokens: Column, lines: Column, stop_words: tuple[str, ...]
) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_stop_words": F.size(
            F.filter(tokens, lambda word: word.isin(stop_word_variants))
        ),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return F.struct(
        *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _with_ratios(counts: Column) -> Column:
    metrics = counts
    for name, (numerator, denominator) in RATIOS.items():
        metrics = metrics.withField(
            name, counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        )
    return metrics


def compute_text_metrics(
    text: Column, stop_words: tuple[str, ...] = STOP_WORDS
) -> Column:
    """Return a struct of the `RATIOS` and their underlying counts. All are 0 for null or empty text.

    Characters are counted as code points. Lines are split on line feeds and counted only if they
    contain a word; a line is a duplicate if it equals an earlier one. The repeated word count includes
    the first occurrence of each repeated n-gram.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed_text = F.struct(words(text).alias("tokens"), lines.alias("lines"))
    return bind(
        bind(
            parsed_text,
            lambda parsed: _compute_counts(
                text, parsed.tokens, parsed.lines, stop_words
            ),
        ),
        _with_ratios,
    )
