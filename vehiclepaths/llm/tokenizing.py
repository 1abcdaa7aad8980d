"""Encode text as token ids inside Spark tasks, using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Takes an array of non-null texts and returns a list of uint32 token ids for each.
Encoder = Callable[[pa.Array], pa.ListArray]

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 256


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Caches the token ids of each distinct word. Requires a tokenizer that ignores whitespace.

    Words are cached in first-seen order, so frequent words tend to come first. When the cache
    is full, the newer half is evicted.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_boundaries = np.cumsum([-1, *(len(word) + 1 for word in words)])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, word_boundaries),
            pa.array(encoding.ids, pa.uint32()),
        )

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        batches = (
            misses[start : start + WORDS_PER_CALL].to_pylist()
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        self.ids, self.words = (
            pa.concat_arrays([self.ids, *map(self._encode_words, batches)]),
            pa.concat_arrays([self.words, misses]),
        )
        return cache_indices

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids = self.ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def load_encoder(
    spark: SparkSession, path: str, ignores_spacing: bool = False
) -> Encoder:
    """Load an encoder that adds no special tokens. The driver broadcasts the file, so executors need no copy.

    Set `ignores_spacing` if no token in the vocabulary contains or depends on whitespace. This enables
    per-word caching, which produces the same ids several times faster.
    """
    # Workers reuse a broadcast value across tasks, so the encoder cached in it is reused too.
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        if "memory" not in broadcast_state.value:
            tokenizer = Tokenizer.from_str(broadcast_state.value["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            broadcast_state.value["memory"] = CachedWordEncoder(tokenizer)
        encoder = broadcast_state.value["memory"]
        if ignores_spacing:
            return encoder.encode(texts)
        return pa.array(
            [
                encoder.tokenizer.encode(t.as_py(), add_special_tokens=False).ids
                for t in texts
            ],
            TOKEN_IDS_TYPE,
        )

    return encode
