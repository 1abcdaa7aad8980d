"""Detect and redact credentials, using regexes for known formats and a randomness score for the rest.

| Kind | Span |
| --- | --- |
| `assign` | A value of 12 or more characters assigned to a password, secret, token or API key |
| `access` | `AKIA` followed by 14 or more uppercase letters and digits |
| `hex` | 16 or more lowercase hexadecimal digits |
| `random` | A token of 16 or more characters that the Markov chains in `markov` classify as random |

Each kind is matched independently from left to right, so spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.llm.markov import TOKEN_CLASS, MarkovChains
from vehiclepaths.llm.text import null_to_empty

# Maps each kind to its regex, whose first group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
CANDIDATE_PATTERN = f"({TOKEN_CLASS}{{16,}})={{0,2}}"

# A token is flagged if it is at least e^12 (about 160,000) times more likely under the random chain.
MIN_LOG_LIKELIHOOD_RATIO = 12.0
PLACEHOLDER = "[REDACTED]"

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _find_secret_spans(
    text: str, chains: MarkovChains, min_evidence: float, with_names: bool = False
) -> list[Span]:
    spans = [
        Span(kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    if candidates := list(re.finditer(CANDIDATE_PATTERN, text)):
        scores = chains.evidence([match[1] for match in candidates])
        spans += [
            Span(RANDOM_KIND, *match.span())
            for match, score in zip(candidates, scores)
            if score >= min_evidence
        ]
    return sorted(spans, key=lambda span: span.start)


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def scan(
    docs: DataFrame,
    chains: MarkovChains,
    min_evidence: float = MIN_LOG_LIKELIHOOD_RATIO,
    with_names: bool = False,
) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` (`kind`, `start`, `end`) for each input row.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then by kind in the order
    of the table above. Null or empty text has no spans. Each row is scanned in full and independently, even
    if its id is null or duplicated. Other columns are ignored, and empty input gives an empty result.

    If `with_names` is set, an `assign` span covers the full match, from the key (e.g. `token`) through the value.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_secret_spans(text.as_py(), chains, min_evidence, with_names)
                for text in texts
            ],
            SPANS_TYPE,
        )

    return docs.select(
        "doc_id", find_secrets(null_to_empty(F.col("text"))).alias("spans")
    )


def redact(
    docs: DataFrame,
    chains: MarkovChains,
    min_evidence: float = MIN_LOG_LIKELIHOOD_RATIO,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the secrets that `scan` detects in `text` with `placeholder`, merging overlapping spans.

    All rows are returned. Null text, text without secrets and all other columns are left unchanged.
    """

    def redact_or_none(text: str) -> str | None:
        spans = _find_secret_spans(text, chains, min_evidence)
        return _redact_spans(text, spans, placeholder) if spans else None

    @F.arrow_udf("string")
    def redact_secrets(texts: pa.Array) -> pa.Array:
        return pa.array([redact_or_none(text.as_py()) for text in texts], pa.string())

    return docs.withColumn(
        "text", F.coalesce(redact_secrets(null_to_empty(F.col("text"))), "text")
    )
