"""Strict parsing of untrusted JSON using Spark's variant type, which preserves each value's type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclepaths.functions.arrays import bind

NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# Match a member whose key is duplicated later in the same object. Intervening values may nest to this depth.
_MAX_NESTING_DEPTH = 12
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = (
    rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|' * _MAX_NESTING_DEPTH
    + "(?!)"
    + r")*+[\]}]" * _MAX_NESTING_DEPTH
)
_TO_NEXT_MEMBER = rf"\s*+:\s*+(?:{_STRING}|{NUMBER}|true|false|null|{_NESTED})\s*+,"
_DUPLICATE_KEY_PATTERN = rf"(?<=[{{,])\s*+({_STRING}){_TO_NEXT_MEMBER}(?=(?:\s*+(?!\1){_STRING}{_TO_NEXT_MEMBER})*+\s*+\1)"


def parse_object(text: Column, fields: str) -> Column:
    """Parse `fields` of a JSON object into a struct, returning null unless the text is exactly one object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose second element must be the text's own digest, which the input cannot forge.

    Spark also rejects duplicate keys. Such input is parsed again with only the last occurrence of
    each key, matching the behavior of other JSON parsers.
    """

    def parse_with_digest(payload: Column) -> Column:
        envelope = F.concat(
            F.lit("["), payload.text, F.lit(',"'), payload.seal, F.lit('"]')
        )
        parsed = F.coalesce(
            F.try_parse_json(envelope),
            F.try_parse_json(F.regexp_replace(envelope, _DUPLICATE_KEY_PATTERN, "")),
        )
        return bind(
            parsed,
            lambda array: F.when(
                F.try_variant_get(array, "$[1]", "string") == payload.seal,
                F.try_variant_get(array, "$[0]", f"struct<{fields}>"),
            ),
        )

    return bind(
        bind(text, lambda raw: F.struct(raw.alias("text"), F.md5(raw).alias("seal"))),
        parse_with_digest,
    )


def quote_fractions(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numbers under `keys` that parsing would normalize, such as `12.50`, `1e2` and `-0`."""
    key_pattern = "|".join(keys)
    member_pattern = rf'([{{,]\s*+"(?:{key_pattern})"\s*+:\s*+)(?=-0|-?\d++[.eE])({NUMBER})(?=\s*+[,}}])'
    return F.regexp_replace(text, member_pattern, '$1"$2"')


def as_type(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null if it is incompatible."""
    return F.try_variant_get(value, "$", data_type)


def as_number(value: Column) -> Column:
    """Convert a JSON number to a double. Unlike a plain cast, return null for quoted numbers and booleans."""
    return F.to_json(value).try_cast("double")


def type_name(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    first_char = F.substring(F.to_json(value), 1, 1)
    type_names = {
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "{": "object",
        "[": "array",
        "n": "null",
    }
    type_by_first_char = F.create_map(
        *[F.lit(text) for entry in type_names.items() for text in entry]
    )
    return F.coalesce(type_by_first_char[first_char], F.lit("number"))
