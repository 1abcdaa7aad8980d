"""Count tokens under a unigram model (Kudo, 2018) by running the Viterbi algorithm over a trie.

The best segmentation of a prefix does not depend on what follows it, so each task builds a trie of its
distinct pre-tokens, computes the forward score once per node, and reads each pre-token's count from
its terminal node. The trie is built level by level, vectorized within each level. No shuffle is needed.

Spaces are replaced with U+2581. A pre-token begins at each space and at the start of the text. A newline
is a separate pre-token. Out-of-vocabulary characters fall back to one token per UTF-8 byte.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.llm.text import null_to_empty, slices_by_size

SPACE_MARK = "▁"
# Log-probability penalty for a byte-fallback token, relative to the rarest piece.
BYTE_PENALTY = 10.0
COUNTED_AT_ONCE = 8 << 20
# Switch to the scalar path once at most FEW_BRANCHES remain, each with at least LONG_BRANCH characters left.
FEW_BRANCHES, LONG_BRANCH = 16, 1000

# A trie edge is packed into one integer: the parent node, followed by the code point in this many low bits.
CODE_BITS = 21
UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
NO_NODE = -1


class Vocabulary(NamedTuple):
    """A trie of vocabulary pieces. Node 0 is the root, and the last score is a sentinel for `NO_NODE`."""

    edges: np.ndarray
    children: np.ndarray
    scores: np.ndarray
    byte_score: float

    def step(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        edge_keys = nodes << CODE_BITS | code_points
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(
            self.edges[indices] == edge_keys, self.children[indices], NO_NODE
        )


def build_unigram_vocabulary(log_probabilities: Mapping[str, float]) -> Vocabulary:
    """Build a vocabulary trie from a mapping of pieces to log probabilities."""
    prefixes = sorted(
        {piece[:end] for piece in log_probabilities for end in range(len(piece) + 1)}
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    edges = np.array(
        [
            node_ids[prefix[:-1]] << CODE_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
    )
    scores = np.array(
        [*(log_probabilities.get(prefix, -math.inf) for prefix in prefixes), -math.inf]
    )
    return Vocabulary(
        np.sort(edges),
        np.argsort(edges) + 1,
        scores,
        min(log_probabilities.values()) - BYTE_PENALTY,
    )


def read_pieces(path: str) -> dict[str, float]:
    """Read the non-special pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities directly. BPE models store integer merge ranks instead,
    so probabilities are derived from piece order using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def _viterbi_single_branch(
    code_points: list[int],
    matches: list[tuple[int, float, int]],
    vocabulary: Vocabulary,
) -> int:
    """Run the Viterbi recurrence along a single unshared branch, where vectorization would only add overhead."""
    children = dict(zip(vocabulary.edges.tolist(), vocabulary.children.tolist()))
    piece_scores = vocabulary.scores.tolist()
    for code_point in code_points:
        matches = [
            (children.get(node << CODE_BITS | code_point, NO_NODE), *rest)
            for node, *rest in matches
            if node != NO_NODE
        ]
        candidates = [
            (score + piece_scores[node], count + 1) for node, score, count in matches
        ]
        if candidates[-1][0] == -math.inf:
            (_, score, count), num_bytes = matches[-1], len(chr(code_point).encode())
            candidates[-1] = (
                score + num_bytes * vocabulary.byte_score,
                count + num_bytes,
            )
        matches.append((0, *max(candidates, key=itemgetter(0))))
    return matches[-1][2]


def viterbi_token_counts(pre_tokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Count the tokens in the most likely segmentation of each pre-token. Ties prefer the longer last piece.

    Matrix rows are the trie nodes at the current depth. Columns are the ancestors where a piece may
    have started, shallowest first. `matched` holds the vocabulary trie node reached from each ancestor,
    while `scores` and `counts` hold that ancestor's forward score and token count.
    """
    lengths = pc.utf8_length(pre_tokens).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        "".join(pre_tokens.to_pylist()).encode("utf-32-le"), "<u4"
    )
    result = np.zeros(len(lengths), np.int64)
    active = np.flatnonzero(lengths)
    ends = lengths.cumsum()
    cursor = (ends - lengths)[active]
    node = np.zeros(len(active), np.int64)
    matched = np.zeros((1, 1), np.int64)
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int64)
    while len(active) > FEW_BRANCHES or (ends[active] - cursor < LONG_BRANCH).any():
        edges, node = np.unique(
            node << CODE_BITS | code_points[cursor], return_inverse=True
        )
        parent = edges >> CODE_BITS
        code_point = edges & (1 << CODE_BITS) - 1
        matched = matched[parent]
        scores = scores[parent]
        counts = counts[parent]
        row, column = np.nonzero(matched != NO_NODE)
        matched[row, column] = vocabulary.step(matched[row, column], code_point[row])

        candidate_scores = scores + vocabulary.scores[matched]
        candidate_counts = counts + 1
        is_unknown = np.isinf(candidate_scores[:, -1])
        num_bytes = np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, code_point[is_unknown], side="right"
        )
        candidate_scores[is_unknown, -1] = (
            scores[is_unknown, -1] + num_bytes * vocabulary.byte_score
        )
        candidate_counts[is_unknown, -1] += num_bytes - 1
        best = np.arange(len(edges)), candidate_scores.argmax(axis=1)

        has_match = (matched != NO_NODE).any(axis=0)
        matched = np.column_stack(
            [matched[:, has_match], np.zeros(len(edges), np.int64)]
        )
        scores = np.column_stack([scores[:, has_match], candidate_scores[best]])
        counts = np.column_stack([counts[:, has_match], candidate_counts[best]])

        has_next = cursor + 1 < ends[active]
        result[active[~has_next]] = counts[node[~has_next], -1]
        active = active[has_next]
        cursor = cursor[has_next] + 1
        node = node[has_next]

    for index, start, row in zip(active, cursor, node):
        matches = list(
            zip(matched[row].tolist(), scores[row].tolist(), counts[row].tolist())
        )
        result[index] = _viterbi_single_branch(
            code_points[start : ends[index]].tolist(), matches, vocabulary
        )
    return result


def _count_batch_tokens(texts: pa.Array, vocabulary: Vocabulary) -> pa.StructArray:
    delimited_texts = pc.replace_substring(
        pc.replace_substring(texts, " ", f" {SPACE_MARK}"), "\n", " \n "
    )
    pre_tokens = pc.split_pattern(delimited_texts, " ")
    dict_encoded = pre_tokens.values.dictionary_encode()
    token_counts = viterbi_token_counts(dict_encoded.dictionary, vocabulary)[
        dict_encoded.indices.to_numpy()
    ]
    starts = pre_tokens.offsets.to_numpy()[:-1]
    sums = [
        np.add.reduceat(values, starts, dtype=np.int64)
        for values in (token_counts > 0, token_counts)
    ]
    return pa.StructArray.from_arrays(sums, ["n_pre_tokens", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens` and `n_tokens` for each input row.

    Both counts are 0 for null or empty text. Texts and pre-tokens are never truncated. Each row is
    counted independently, even if its id is null or duplicated. Other columns are ignored, and empty
    input gives an empty result.
    """

    @F.arrow_udf("n_pre_tokens bigint, n_tokens bigint")
    def unigram_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count_batch_tokens(texts[chunk], vocabulary)
                for chunk in slices_by_size(texts, COUNTED_AT_ONCE)
            ]
        )

    prefixed_text = null_to_empty(F.concat(F.lit(" "), F.nullif("text", F.lit(""))))
    return docs.select("doc_id", unigram_counts(prefixed_text).alias("counts")).select(
        "doc_id", "counts.*"
    )
