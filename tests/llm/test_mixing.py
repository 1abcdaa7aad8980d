from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, sort_rows
from vehiclepaths.llm import mixing

SOURCES = ["hot"] * 6 + ["Z", "b", "é", None]
ROWS = [(i, "word " * (1 + i * 7 % 40), SOURCES[i % 10]) for i in range(900)]


@pytest.mark.parametrize(
    "sizes, weights, total, expected",
    [
        ([100, 100, 200], [5, 2, 1], 400, [250, 100, 50]),
        ([10, 100, 890], [5, 2, 1], 1000, [30, 300, 670]),
        ([0, 10, 10], [5, 1, 0], 20, [0, 20, 0]),
        ([1, 1], [1, 1], 100, [3, 3]),
    ],
)
def test_excess_over_cap_is_redistributed(sizes, weights, total, expected):
    assert mixing.compute_capped_targets(sizes, weights, total, 3) == expected


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance():
    quotas = np.array([30_000, 0, 9_000, 1_001])
    _, offsets, counts = map(
        np.array, zip(*mixing.split_quotas(quotas, 400, range(400), seed=1))
    )
    assert (counts.sum(axis=0) == quotas).all() and set(counts.sum(axis=1)) == {
        100,
        101,
    }
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.2)
    ((_, _, single_shard_counts),) = mixing.split_quotas(
        quotas, 400, range(123, 124), seed=1
    )
    assert (single_shard_counts == counts[123]).all()


def test_mix_meets_targets_and_interleaves_sources_regardless_of_partitioning(spark):
    mixed, rerun = (
        mixing.mix(
            create_documents_df(spark, ROWS, n),
            (5, 2, 1),
            block_size=60,
            shard_blocks=40,
        )
        for n in (3, 5)
    )
    sources = mixed.sources.collect()
    draws = mixed.draws.collect()
    assert [(row.source, row.weight) for row in sources] == [
        ("Z", 5),
        ("b", 2),
        ("hot", 1),
        ("é", 5),
        (None, 2),
    ]
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    for source in sources:
        sampled_words = sum(
            len(draw.document.text.split())
            for draw in draws
            if draw.document.source == source.source
        )
        assert abs(sampled_words - source.target) <= 20.5

    assert (
        max(Counter((draw.document.doc_id, draw.epoch) for draw in draws).values()) == 1
    )
    assert {draw.epoch for draw in draws} == {0, 1, 2}
    shards = [
        [draw.document.source for draw in group]
        for _, group in groupby(draws, lambda draw: draw.shard)
    ]
    assert len(shards) == -(-sum(row.blocks for row in sources) // 40)
    assert all(len(list(groupby(shard))) > len(shard) / 2 for shard in shards)
    sorted_draws = [
        sorted(rows, key=lambda draw: draw.shard)
        for rows in (draws, rerun.draws.collect())
    ]
    assert sorted_draws[0] == sorted_draws[1]


def test_source_without_weight_is_excluded(spark):
    draws_df = mixing.mix(
        create_documents_df(spark, ROWS), {"b": 1, None: 3}, fraction=0.1
    ).draws
    assert {row.source for row in draws_df.select("document.source").collect()} == {
        "b",
        None,
    }


def test_edge_case_rows_are_sampled_unchanged(odd_docs):
    sampled_df = mixing.mix(odd_docs, [1], fraction=2, max_epochs=2).draws.select(
        "document.*"
    )
    assert sampled_df.columns == odd_docs.columns
    assert sort_rows(row[:3] for row in sampled_df.collect()) == sort_rows(
        edge_case_rows() * 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", None)]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_returns_no_samples(spark, rows):
    assert mixing.mix(create_documents_df(spark, rows), [1]).draws.collect() == []


def test_too_many_sources_raises(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="at most 4 sources"):
        mixing.mix(create_documents_df(spark, ROWS), [1])
