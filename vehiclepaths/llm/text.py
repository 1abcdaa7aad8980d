"""Text utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with `\s` in the JVM and with `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(null_to_empty(text), r"\s"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most `max_bytes` excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))
