"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = (
    "an ber cal do en fi gor ha is lo mun ne or pra qui ros sti ta ul ver".split()
)
FUNCTION_WORDS = "the of and to in that".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id node a b size position hash bytes bucket block epoch number name document fingerprint component_id "
    "partition before begin ids start length offset measures kept n_words counts spans features score content "
    "group vector part end digest rendered slot origin"
).split() + ["dotted.name"]


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.25 else pseudoword

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def create_df(
    spark: SparkSession,
    schema: pa.Schema,
    rows: Iterable[Sequence],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return create_df(spark, DOCUMENTS, rows, partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate rows and ids, and unusual Unicode."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, generate_text(4), "books"),
        (4, generate_text(4), "books"),
        (4, generate_text(5), "web"),
        (None, generate_text(6), None),
        (None, None, None),
        (7, generate_text(7, 70_000), "books"),
        (8, "x" * 5000, "web"),
        (9, "ÉCOLE Straße İx 😀 漢字 a b\x85c\x1fd \x00 é ̈́", "wéb"),
        (-10, "Two Words", "web"),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as deterministically sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def brute_force_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in list(components[dst]):
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
