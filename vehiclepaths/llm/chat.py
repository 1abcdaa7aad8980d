r"""Render conversations for training, with round-trip validation to prevent marker injection.

    record  = { turn }
    turn    = opener content closer "\n"

Each turn is rendered verbatim and parsed back. If the result differs from the original turn, only
the conflicting characters are escaped, falling back to every character that could start a marker.
Escapes are written as `&#N;`, where N is the code point, and ordinary text reaches the model
unchanged. Rendering, parsing and comparison are all Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vehiclepaths.functions.arrays import bind, once
from vehiclepaths.llm.text import null_to_empty
from vehiclepaths.operators.joins import null_safe_join
from vehiclepaths.workspace import materialize

TURNS_PER_RECORD = 256
ESCAPE = "&"
ROLE_END = ":"
TURN_END = "\n"


def _to_char_entity(character: str) -> str:
    return f"{ESCAPE}#{ord(character)};"


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


class ChatTemplate(NamedTuple):
    """Opening and closing markers per role. Unlisted roles are written as `role:text` between the `other` markers."""

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]
    trained_role: str = "assistant"

    @property
    def markers(self) -> list[str]:
        return sorted(
            {marker for pair in (*self.roles.values(), self.other) for marker in pair}
        )

    @property
    def initials(self) -> list[str]:
        """The characters that may need escaping, in the order they are escaped."""
        return [ESCAPE, *sorted({marker[0] for marker in self.markers} - {ESCAPE})]

    def escape_conflicts(self, text: Column) -> Column:
        reserved = [*self.markers, *map(_to_char_entity, [*self.initials, ROLE_END])]
        for first_char in self.initials:
            suffix_pattern = _alternation_pattern(
                token[1:] for token in reserved if token[0] == first_char
            )
            text = F.regexp_replace(
                text,
                f"{re.escape(first_char)}(?={suffix_pattern})",
                _to_char_entity(first_char),
            )
        return text

    def escape_all(self, text: Column) -> Column:
        return reduce(
            lambda acc, c: F.replace(acc, F.lit(c), F.lit(_to_char_entity(c))),
            self.initials,
            text,
        )

    def unescape(self, text: Column) -> Column:
        characters = [ROLE_END, *reversed(self.initials)]
        return reduce(
            lambda acc, c: F.replace(acc, F.lit(_to_char_entity(c)), F.lit(c)),
            characters,
            text,
        )

    def render(
        self, role: Column, text: Column, escape: Callable[[Column], Column]
    ) -> Column:
        def get_marker(side: int, default: Column) -> Column:
            return F.coalesce(
                *[
                    F.when(role == name, pair[side])
                    for name, pair in self.roles.items()
                ],
                default,
            )

        escaped_role = F.replace(
            escape(role), F.lit(ROLE_END), F.lit(_to_char_entity(ROLE_END))
        )
        opener = get_marker(
            0, F.concat(F.lit(self.other[0]), escaped_role, F.lit(ROLE_END))
        )
        return F.concat(
            opener, escape(text), get_marker(1, F.lit(self.other[1])), F.lit(TURN_END)
        )

    def parse(self, record: Column) -> Column:
        """Parse a record into turns (`role`, `text`), or return null if it does not match the grammar.

        The lexer splits on markers using leftmost-longest matching. Markers must then pair up, with
        only a line feed after each pair.
        """
        marker_pattern = f"(?=[{re.escape(''.join(self.initials))}])(?:{_alternation_pattern(self.markers)})"

        def parse_turn(tokens: Column, idx: Column) -> Column:
            def is_enclosed_by(pair: tuple[str, str]) -> Column:
                is_closed = (F.get(tokens.markers, idx + 1) == pair[1]) & (
                    F.get(tokens.texts, idx + 2) == TURN_END
                )
                return (tokens.markers[idx] == pair[0]) & is_closed

            content = tokens.texts[idx + 1]
            known_role = F.coalesce(
                *[
                    F.when(is_enclosed_by(pair), name)
                    for name, pair in self.roles.items()
                ],
                F.lit(None),
            )
            role, text = (
                self.unescape(F.split(content, ROLE_END, 2)[side]) for side in (0, 1)
            )
            return F.when(
                known_role.isNotNull(), _turn_struct(known_role, self.unescape(content))
            ).when(
                is_enclosed_by(self.other) & content.contains(ROLE_END),
                _turn_struct(role, text),
            )

        def parse_tokens(tokens: Column) -> Column:
            opener_indices = F.filter(
                F.transform(tokens.markers, lambda _, idx: idx),
                lambda idx: idx % 2 == 0,
            )
            return bind(
                F.transform(opener_indices, lambda idx: parse_turn(tokens, idx)),
                lambda turns: F.when(
                    (tokens.texts[0] == "")
                    & F.forall(turns, lambda turn: turn.isNotNull()),
                    turns,
                ),
            )

        markers = F.regexp_extract_all(record, F.lit(marker_pattern), 0)
        texts = F.split(record, marker_pattern, -1)
        return bind(
            F.struct(markers.alias("markers"), texts.alias("texts")), parse_tokens
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)


def _render_lossless(template: ChatTemplate, role: Column, text: Column) -> Column:
    """Render a turn with the least escaping that round-trips. Fallbacks are evaluated only if needed."""

    def keep_if_round_trips(rendered: Column) -> Column:
        return F.when(
            template.parse(rendered) == F.array(_turn_struct(role, text)), rendered
        )

    escape_fns = (
        lambda verbatim: verbatim,
        template.escape_conflicts,
        template.escape_all,
    )
    attempts = [
        bind(template.render(role, text, escape), keep_if_round_trips)
        for escape in escape_fns
    ]
    return F.coalesce(
        *attempts,
        F.raise_error("The chat template is ambiguous: a turn does not parse back"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Build records (`conv_id`, `part`, `formatted`, `loss_spans`) from rows (`conv_id`, `turn`, `role`, `text`).

    `loss_spans` (`start`, `end`) locate the trained role's text as zero-based, end-exclusive code point
    offsets. A new `part` starts every `turns_per_record` turn numbers, so very long conversations are
    distributed across tasks. Each complete record is parsed again and validated against its turns.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Null
    turn numbers sort first. Ties are broken by role, then by rendered text, and duplicate rows are
    kept. Text is never truncated. Other columns are ignored, and empty input returns no records.
    """
    role, text = F.col("role"), F.col("text")
    rendered = turns.select(
        "conv_id",
        "turn",
        null_to_empty(role).alias("role"),
        null_to_empty(text).alias("text"),
    ).select(
        "conv_id",
        F.greatest(F.expr(f"turn div {turns_per_record}"), F.lit(0)).alias("part"),
        "turn",
        "role",
        F.xxhash64(role, text).alias("digest"),
        once(_render_lossless(template, role, text)).alias("rendered"),
    )
    record_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", "rendered"
    )
    end_offset = F.sum(F.length("rendered")).over(
        record_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    records = (
        rendered.withColumn("end", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("end", "role", "digest", "rendered"))
            ).alias("turns")
        )
    )

    def validate_record(record: Column) -> Column:
        parsed_digests = F.transform(
            template.parse(record), lambda turn: F.xxhash64(turn.role, turn.text)
        )
        error = F.raise_error(
            "The chat template is ambiguous: a record does not parse back"
        )
        return F.when(parsed_digests == F.col("turns.digest"), record).otherwise(error)

    def get_loss_span(turn: Column) -> Column:
        opener, closer = template.roles[template.trained_role]
        start = turn.end - F.length(turn.rendered) + len(opener)
        return F.struct(
            start.alias("start"), (turn.end - len(closer + TURN_END)).alias("end")
        )

    trained_turns = F.filter("turns", lambda turn: turn.role == template.trained_role)
    return records.select(
        "conv_id",
        "part",
        once(bind(F.concat_ws("", "turns.rendered"), validate_record)).alias(
            "formatted"
        ),
        F.transform(trained_turns, get_loss_span).alias("loss_spans"),
    )


def parse_records(
    records: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add each record's parsed `turns` and its `loss_text`, the unescaped text selected by its loss mask."""

    def extract_span_text(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = (span.end - span.start).cast("int")
        return template.unescape(F.substring("formatted", start, length))

    loss_text = F.concat_ws("", F.transform("loss_spans", extract_span_text))
    return records.withColumn(
        "turns", once(template.parse(F.col("formatted")))
    ).withColumn("loss_text", loss_text)


def audit_conversations(
    records: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's transcript and loss text.

    `turns_sha256` covers each turn's role and text, both followed by a line feed. Single-record
    conversations are hashed before aggregation. Partial digests cannot be merged, so the text of a
    multi-record conversation is concatenated and, unlike in formatting, must fit in a single value.
    """
    multipart_ids = materialize(
        records.filter(F.col("part") > 0)
        .select("conv_id", F.lit(True).alias("is_long"))
        .distinct()
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )

    def hash_if_single_part(text: Column) -> Column:
        return F.when(F.col("is_long"), text).otherwise(F.sha2(text, 256))

    def hash_if_multipart(name: str) -> Column:
        concatenated = F.concat_ws("", F.col("parts")[name])
        return F.when(F.col("is_long"), F.sha2(concatenated, 256)).otherwise(
            concatenated
        )

    texts = {"transcript": F.concat_ws("", turn_texts), "loss_text": F.col("loss_text")}
    part = F.struct(
        "part", *[hash_if_single_part(text).alias(name) for name, text in texts.items()]
    )
    return (
        null_safe_join(
            parse_records(records, template), multipart_ids, ["conv_id"], "left"
        )
        .groupBy("conv_id", "is_long")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("loss_text")).alias("loss_chars"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .withColumns(
            {
                "turns_sha256": hash_if_multipart("transcript"),
                "loss_sha256": hash_if_multipart("loss_text"),
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )
