from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpus import edge_case_rows, sort_rows
from vehiclepaths.llm import token_counts
from vehiclepaths.llm.tokenizing import get_vocabulary_path


def all_segmentations(word: str) -> Iterator[list[str]]:
    if not word:
        yield []
    for start in range(len(word)):
        yield from (
            [*prefix, word[start:]] for prefix in all_segmentations(word[:start])
        )


def brute_force_token_count(word: str, pieces: dict[str, float]) -> int:
    byte_score = min(pieces.values()) - token_counts.BYTE_PENALTY
    candidates = [
        parts
        for parts in all_segmentations(word)
        if all(part in pieces or len(part) == 1 for part in parts)
    ]
    best = max(
        candidates,
        key=lambda parts: sum(
            pieces.get(part, byte_score * len(part.encode())) for part in parts
        ),
    )
    return sum(1 if part in pieces else len(part.encode()) for part in best)


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
        max_size=20,
    ),
    st.lists(st.text("aabbé😀", max_size=7), max_size=12),
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_viterbi_counts_match_brute_force(pieces, words):
    counts = token_counts.viterbi_token_counts(
        pa.array(words, pa.string()), token_counts.build_unigram_vocabulary(pieces)
    )
    assert counts.tolist() == [brute_force_token_count(word, pieces) for word in words]


def test_sequential_and_level_wise_counts_match_on_long_branches(monkeypatch):
    vocabulary = token_counts.build_unigram_vocabulary(
        {"a": -2.0, "b": -2.0, "ab": -4.0, "bab": -5.0, "éa": -3.0}
    )
    rng = random.Random(0)
    words = pa.array(
        [
            "abab" + "".join(rng.choices("aabbé😀", k=length))
            for length in (0, 5, 3000, 4000)
        ]
    )
    sequential_counts = token_counts.viterbi_token_counts(words, vocabulary)
    monkeypatch.setattr(token_counts, "FEW_BRANCHES", 0)
    assert (
        token_counts.viterbi_token_counts(words, vocabulary).tolist()
        == sequential_counts.tolist()
    )


def test_edge_case_counts_match_unigram_tokenizer(odd_docs, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_counts, "COUNTED_AT_ONCE", 1000)
    pieces = token_counts.read_pieces(
        get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    byte_tokens = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *byte_tokens, *pieces.items()], 0, byte_fallback=True
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        pre_tokens = (
            re.findall("\n|▁[^▁\n]*|[^▁\n]+", f" {text}".replace(" ", "▁"))
            if text
            else []
        )
        return (
            doc_id,
            len(pre_tokens),
            sum(len(model.tokenize(pre_token)) for pre_token in pre_tokens),
        )

    counts_df = token_counts.count_tokens(
        odd_docs, token_counts.build_unigram_vocabulary(pieces)
    )
    assert sort_rows(counts_df.collect()) == sort_rows(
        build_expected_row(*row[:2]) for row in edge_case_rows()
    )


def test_empty_input_produces_no_counts(no_docs):
    assert (
        token_counts.count_tokens(
            no_docs, token_counts.build_unigram_vocabulary({"a": -1.0})
        ).collect()
        == []
    )
