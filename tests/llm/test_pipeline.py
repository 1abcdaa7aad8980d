from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from vehiclepaths.workspace import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def with_lengths(docs):
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i), ["books", "web", "web"][i % 3]) for i in range(100, 160)
    ]
    # The spam text and the password are synthetic.
    dirty_rows = [
        (200, "buy now " * 90, "web"),
        (201, generate_text(100).replace(" ", "  "), "web"),
    ]
    dirty_rows += [(202, f"{generate_text(202)} password: not-a-real-one", None)]
    docs = with_conflicting_columns(
        with_lengths(
            create_documents_df(spark, clean_rows + dirty_rows + edge_case_rows())
        )
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())

    filtered, deduplicated, redacted, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert filtered == Counter([*range(100, 160), 201, 202, 4, 4, 4, None, 7])
    assert deduplicated == redacted == filtered - Counter([201, 4])
    (redacted_row,) = [row for row in stage_outputs[2] if row.doc_id == 202]
    assert redacted_row.text.endswith(
        "password: [REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert mixed[202] == 3 and set(mixed) <= set(redacted)
    assert (
        Counter(segment.doc_id for segment in stage_outputs[4] if segment.start == 0)
        == mixed
    )


def test_empty_input_returns_no_segments(spark, no_docs, tmp_path):
    with_lengths(no_docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
