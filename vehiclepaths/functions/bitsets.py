"""Bitsets of small non-negative integers, stored as (word, bits) rows with 64 values per bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(number: Column) -> Column:
    return F.shiftright(number, 6)


def bit_mask(number: Column) -> Column:
    """Return the bit mask for a number within its word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (number % WORD_BITS).cast("int")
    )


def decode_word(word_no: Column, bits: Column) -> Column:
    """Return the integers whose bits are set in a word."""
    set_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda offset: F.bit_get(bits, offset) == 1,
    )
    return F.transform(set_offsets, lambda offset: word_no * WORD_BITS + offset)
