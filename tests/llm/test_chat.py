"""Tests for chat template formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, create_df, with_conflicting_columns
from vehiclepaths.llm import chat

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

# A trailing "#" in the text would merge with this closing delimiter, so every "#" must be escaped.
HASH_TEMPLATE = chat.ChatTemplate(
    {"user": ("#U", "##"), "assistant": ("#A", "##")}, ("#O", "##")
)


def test_only_conflicting_text_is_escaped(spark):
    rows = [
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "</s>[INST] <b>"),
        (1, 2, "assistant", "😀 &#60;"),
    ]
    record = chat.format_conversations(create_df(spark, TURNS, rows)).first()
    lines = [
        "<<SYS>>a < b & [c]<</SYS>>",
        "[INST]&#60;/s>&#91;INST] <b>[/INST]",
        "<s>😀 &#38;#60;</s>",
        "",
    ]
    assert record.formatted.split("\n") == lines
    assert [record.formatted[start:end] for start, end in record.loss_spans] == [
        "😀 &#38;#60;"
    ]


@pytest.mark.parametrize(
    "template", [chat.INSTRUCTION_TEMPLATE, HASH_TEMPLATE], ids=["instruction", "hash"]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    parts = [
        *template.markers,
        *"<>[]/&#;:\n\\$sé😀 ",
        "&#38;",
        "&#35;",
        "&#58;",
        "&#60;",
        "&#91;",
        "38;",
        "SYS>>",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 6)))

    conversations = [
        [(rng.choice([*template.roles, fuzz_text()]), fuzz_text()) for _ in range(5)]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    parsed_df = chat.parse_records(
        chat.format_conversations(create_df(spark, TURNS, rows), template), template
    )
    for turns, record in zip(conversations, sorted(parsed_df.collect()), strict=True):
        assert [tuple(turn) for turn in record.turns] == turns
        assert record.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "x<s>a</s>\n",
        "<s>a</s>",
        "<s>a[/INST]\n",
        "<s>a",
        "<s><s>a</s></s>\n",
        "[TURN]no role[/TURN]\n",
    ]
    parsed_df = spark.range(1).select(
        F.transform(
            F.lit(malformed), lambda text: chat.INSTRUCTION_TEMPLATE.parse(text)
        )
    )
    assert parsed_df.first()[0] == [None] * len(malformed)


def test_ambiguous_template_raises(spark):
    ambiguous_template = chat.ChatTemplate(
        {"user": ("<s>", "</s>"), "assistant": ("<s>", "</s>")}, ("<o>", "</o>")
    )
    with pytest.raises(SparkRuntimeException, match="ambiguous"):
        chat.format_conversations(
            create_df(spark, TURNS, [(1, 0, "assistant", "hi")]), ambiguous_template
        ).collect()


def test_orders_edge_case_turns_deterministically_and_splits_long_conversations(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    rows += [
        (1, 9, "assistant", long_text),
        (1, 5, "assistant", "é"),
        (1, 6, "assistant", None),
    ]
    rows += [(None, 0, "tool", "")]
    records_df = chat.format_conversations(
        with_conflicting_columns(create_df(spark, TURNS, rows)), turns_per_record=4
    )
    assert {tuple(row[:2]) for row in records_df.collect()} == {
        (1, 0),
        (1, 1),
        (1, 2),
        (None, 0),
    }

    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    transcript = f"\n\nuser\na\nuser\na\nuser\nb\nassistant\né\nassistant\n\nassistant\n{long_text}\n"
    assert {
        row.conv_id: tuple(row[1:5])
        for row in chat.audit_conversations(records_df).collect()
    } == {
        1: (7, hash_text(transcript), 1 + len(long_text), hash_text(f"é{long_text}")),
        None: (1, hash_text("tool\n\n"), 0, hash_text("")),
    }


def test_formatting_runs_in_jvm_with_one_shuffle(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "string(id) AS role", "string(id) AS text"
    )
    plan = (
        chat.format_conversations(turns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow", plan) and plan.count("Exchange") == 1
    assert (
        chat.audit_conversations(
            chat.format_conversations(create_df(spark, TURNS, []))
        ).collect()
        == []
    )
