"""Shards: whole, contiguous and balanced, with every row in them once."""

from __future__ import annotations

from collections import defaultdict

import pytest

from logstats.llm.sharding import assign_shards, write_shards


def plain_shards(sizes: list[int], shards: int) -> list[int]:
    out, before = [], 0
    for size in sizes:
        out.append(min((2 * before + size) * shards // (2 * sum(sizes)), shards - 1))
        before += size
    return out


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_matches_running_sums_in_one_list(spark, shards):
    rows = [(i, None if i % 50 == 0 else "é" * (i * 37 % 101), "beside") for i in range(3000)] + [(3000, "long" * 50_000, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string").repartition(9)
    got = sorted((r.row.doc_id, r["size"], r.shard, r.slot) for r in assign_shards(docs, shards, ["doc_id"]).collect())
    sizes = [len((t or "").encode()) + 1 for _, t, _ in rows]
    assert [g[1] for g in got] == sizes
    assert [g[2] for g in got] == plain_shards(sizes, shards)
    slots = defaultdict(list)
    for _, _, shard, slot in got:
        slots[shard].append(slot)
    assert all(own == list(range(len(own))) for own in slots.values())


def test_equal_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "same")] * 4000 + [(1, "x")], "doc_id bigint, text string")
    counts = {r.shard: r["count"] for r in assign_shards(docs, 8, ["doc_id"]).groupBy("shard").count().collect()}
    assert sum(counts.values()) == 4001 and max(counts.values()) - min(counts.values()) <= 1
    assert assign_shards(docs.limit(0), 8, ["doc_id"]).count() == 0


def test_written_folders(spark, scratch):
    docs = spark.createDataFrame([(i, "text", i) for i in range(80)], "doc_id bigint, text string, Shard int")
    write_shards(docs, scratch, 4, ["doc_id"])
    for shard in range(4):
        own = spark.read.parquet(f"{scratch}/shard={shard}")
        assert sorted(r.doc_id for r in own.collect()) == list(range(20 * shard, 20 * shard + 20))
