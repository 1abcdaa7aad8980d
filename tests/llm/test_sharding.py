from __future__ import annotations

from collections import defaultdict

from tests.llm.corpus import create_documents_df, edge_case_rows, sort_rows
from vehiclepaths.llm import sharding
from vehiclepaths.llm.sampling import POSITION_BITS, random_position


def reference_shard_assignments(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Map IDs to shards by recursively splitting (id, hash bits, size) rows on their hash prefix."""
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
        return {row[0]: f"h{prefix}" for row in rows}
    low, high = (
        [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    )
    return reference_shard_assignments(
        low, max_bytes, prefix + "0"
    ) | reference_shard_assignments(high, max_bytes, prefix + "1")


def sizes_by_shard(rows) -> list[list[int]]:
    sizes = defaultdict(list)
    for row in rows:
        sizes[row.shard].append(len((row.text or "").encode()) + 1)
    return list(sizes.values())


def test_only_oversized_buckets_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 3)
    docs = create_documents_df(
        spark, [(i, "é" * (3000 if i % 200 == 0 else i % 50)) for i in range(600)]
    )
    hashed = docs.select(
        "doc_id", random_position(0, "doc_id", "text"), sharding.text_bytes()
    ).collect()
    expected = reference_shard_assignments(
        [(i, f"{bits:0{POSITION_BITS}b}", size) for i, bits, size in hashed], 4000
    )
    assert len(set(map(len, expected.values()))) > 4
    assert (
        dict(sharding.assign_shards(docs, 4000).select("doc_id", "shard").collect())
        == expected
    )


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    docs = create_documents_df(spark, [(1, "abcd"), (2, "efgh")])
    assert [
        len(sizes_by_shard(sharding.assign_shards(docs, max_bytes).collect()))
        for max_bytes in (10, 9)
    ] == [1, 2]


def test_duplicate_rows_are_split_into_shards_within_size_limit(spark):
    rows = [(1, "same row")] * 100 + [(i, "other") for i in range(2, 30)]
    assigned = sharding.assign_shards(create_documents_df(spark, rows), 100).collect()
    assert sort_rows(row[:2] for row in assigned) == sort_rows(rows)
    assert max(map(sum, sizes_by_shard(assigned))) == 99


def test_edge_case_rows_round_trip_with_one_file_per_shard(odd_docs, tmp_path):
    docs = odd_docs.withColumn("shard", odd_docs.doc_id)
    written = sharding.write_shards(
        sharding.assign_shards(docs, 1000), f"{tmp_path}/out"
    )
    rows = written.collect()
    assert written.columns == docs.columns
    assert sort_rows(row[:3] for row in rows) == sort_rows(edge_case_rows())
    assert all(sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard(rows))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(sizes_by_shard(rows))


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(no_docs), f"{tmp_path}/out"
        ).collect()
        == []
    )
