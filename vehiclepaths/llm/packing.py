"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
over the partition totals give each partition's global offset, and the second pass splits the
documents in place. Splitting does not shuffle token ids, and only the last sequence needs padding.

Token ids are stored as binary, four bytes each, unsigned and little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.llm.text import null_to_empty, slices_by_size
from vehiclepaths.llm.tokenizing import Encoder
from vehiclepaths.workspace import materialize

SEQUENCE_TOKENS = 4096
ID_BYTES = 4
ENCODE_BATCH_BYTES = 4 << 20
# Broadcast the offsets (12 bytes each) of up to this many partitions. Beyond that, use a shuffle join.
MAX_BROADCAST_PARTITIONS = 4_000_000


def _tokenize(docs: DataFrame, encode: Encoder, eos_id: int) -> DataFrame:
    """Return each document's token `ids`, token count, `partition` and offset within that partition (`before`)."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_size(batch["text"], ENCODE_BATCH_BYTES)
        ):
            encoded = encode(sub_batch["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.flatten().to_numpy(), token_counts.cumsum(), eos_id
            ).astype("<u4", copy=False)
            doc_offsets = np.append(0, (token_counts + 1).cumsum())
            buffers = [
                None,
                pa.array(doc_offsets * ID_BYTES, pa.int32()).buffers()[1],
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "partition": sub_batch["partition"],
                    "before": batch_offset + doc_offsets[:-1],
                    "doc_tokens": token_counts + 1,
                    "ids": pa.Array.from_buffers(pa.binary(), len(sub_batch), buffers),
                }
            )
            batch_offset += len(token_ids)
            # Arrow would otherwise retain the encoder's scratch memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    id_type = docs.select("doc_id").dtypes[0][1]
    input_df = docs.select(
        "doc_id", null_to_empty(F.col("text")), F.spark_partition_id()
    ).toDF("doc_id", "text", "partition")
    return input_df.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, partition int, before bigint, doc_tokens bigint, ids binary",
    )


def _partition_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Compute each partition's global token offset (`earlier`), collecting one row per partition."""
    totals = (
        tokenized_df.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    token_counts = totals["tokens"].to_numpy()
    offsets = tokenized_df.sparkSession.createDataFrame(
        pa.table(
            {
                "partition": totals["partition"].to_numpy(),
                "earlier": token_counts.cumsum() - token_counts,
            }
        )
    )
    return F.broadcast(offsets) if len(totals) <= MAX_BROADCAST_PARTITIONS else offsets


def pack(
    docs: DataFrame,
    encode: Encoder,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents in input order, append `eos_id` to each, and split them at sequence boundaries.

    Each output row is a segment of `length` of a document's `doc_tokens` tokens, beginning at `start`
    in the document and placed at `offset` in sequence `sequence_id`. Offsets and sequence ids are
    zero-based and contiguous. Every token belongs to exactly one segment.

    Null or empty text produces only the EOS token, and long text spans as many sequences as needed.
    Every row is packed, even if its `doc_id` is null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    tokenized_df = materialize(_tokenize(docs, encode, eos_id))
    sequence_ids = F.expr(
        f"sequence(begin div {sequence_tokens}, (begin + doc_tokens - 1) div {sequence_tokens})"
    )
    sequence_start = F.col("sequence_id") * sequence_tokens
    segment_start = F.greatest("begin", sequence_start)
    length = (
        F.least(F.col("begin") + F.col("doc_tokens"), sequence_start + sequence_tokens)
        - segment_start
    )
    offset_in_doc = segment_start - F.col("begin")
    return (
        tokenized_df.join(_partition_offsets(tokenized_df), "partition")
        .withColumn("begin", F.col("earlier") + F.col("before"))
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            F.substring(
                "ids",
                (offset_in_doc * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its `ids`, `n_tokens` before padding, and document `boundaries`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "start"))
        ).alias("boundaries"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = F.rpad(
        "ids",
        F.lit(sequence_tokens * ID_BYTES),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )
