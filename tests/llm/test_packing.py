from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, edge_case_rows, sort_rows
from vehiclepaths.llm import packing, tokenizing

END, PAD = 2, 7


@pytest.fixture(scope="module")
def word_vocabulary(tokenizer_dir) -> str:
    return tokenizing.get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)


@pytest.fixture(scope="module")
def encode(spark, word_vocabulary):
    return tokenizing.load_encoder(spark, word_vocabulary, ignores_spacing=True)


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def test_cached_word_encoder_matches_full_text_tokenization(
    word_vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "WORDS_PER_CALL", 5)
    tokenizer = Tokenizer.from_file(word_vocabulary)
    cached_encoder = tokenizing.CachedWordEncoder(tokenizer)
    edge_cases = st.sampled_from(
        [*"  \n\x0b\x1c\x85\xa0 ཱི́̈́İΣ가", "'s", "It", "<|endoftext|>"]
    )

    @given(
        st.lists(
            st.lists(edge_cases | st.characters(codec="utf-8"), max_size=30).map(
                "".join
            ),
            min_size=1,
        )
    )
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            cached_encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
            == expected
        )

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, ignores_spacing", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_segments_are_contiguous_and_reconstruct_each_document(
    odd_docs, tokenizer_dir, name, ignores_spacing
):
    path = tokenizing.get_vocabulary_path(name, tokenizer_dir)
    segments = packing.pack(
        odd_docs,
        tokenizing.load_encoder(odd_docs.sparkSession, path, ignores_spacing),
        END,
        100,
    )
    reconstructed, position = [], 0
    for segment in segments.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(
            position, 100
        ) and 0 < segment.length <= 100 - segment.offset
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(decode_token_ids(segment))
        position += segment.length

    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids + [END])
        for i, text, _ in edge_case_rows()
    ]
    assert sort_rows(reconstructed) == sort_rows(
        (i, len(ids), ids) for i, ids in encoded
    )


@pytest.mark.parametrize("words, padding", [(8, 0), (9, 5), (10, 0), (14, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encode, words, padding
):
    docs = create_documents_df(
        spark, [(1, None), (2, "a " * words)], partitions=1
    ).sortWithinPartitions("doc_id")
    first, last = (
        packing.assemble_sequences(packing.pack(docs, encode, END, 8), PAD, 8)
        .orderBy("sequence_id")
        .collect()
    )
    token_id = decode_token_ids(first)[1]
    assert decode_token_ids(first) + decode_token_ids(last) == [
        END,
        *[token_id] * words,
        END,
        *[PAD] * padding,
    ]
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, 1, 1, 0),
        (1, 7, 2, 0),
    ]
    assert (last.n_tokens, [tuple(boundary) for boundary in last.boundaries]) == (
        words - 6,
        [(0, words - 6, 2, 7)],
    )


def test_empty_input_returns_no_sequences(no_docs, encode):
    assert (
        packing.assemble_sequences(packing.pack(no_docs, encode, END), PAD).collect()
        == []
    )
