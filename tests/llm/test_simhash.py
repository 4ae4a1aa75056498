"""Fingerprints and groups against a plain re-computation over all pairs."""

from __future__ import annotations

import re

import xxhash

from logstats.llm.components import connected_components
from logstats.llm.simhash import keep_one_of_each_group, near_duplicate_groups

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def plain_simhash(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def invented_texts() -> list[tuple[int, str | None]]:
    long = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] + str(i % 37) for i in range(600))
    rows = [(1, None), (2, ""), (3, "   \n"), (4, "One two"), (5, "ONE  TWO"), (6, "É é x y"), (7, "é É x y")]
    rows += [(10 + i, long + f" end{i}") for i in range(12)]  # near copies
    rows += [(30 + i, " ".join(WORDS[(i * 7 + k) % 19] for k in range(9 + i))) for i in range(12)]
    return rows + [(50, long), (51, long), (52, "x" * 100_000)]


def test_groups_match_all_pairs(spark):
    rows = invented_texts()
    prints = {i: plain_simhash(t) for i, t in rows}
    expected = plain_groups(prints)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.simhash % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(rows) - 10


def test_one_row_of_each_group_stays(spark):
    rows = invented_texts()
    groups = set(plain_groups({i: plain_simhash(t) for i, t in rows}).values())
    docs = spark.createDataFrame([(i, t, "kept") for i, t in [*rows, rows[8], (None, rows[8][1])]],
                                 "doc_id bigint, text string, _fp string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (None, "other words stand here")],
                                 "doc_id bigint, text string")
    assert near_duplicate_groups(docs).select("component_id").distinct().collect() == [(None,)]
    assert keep_one_of_each_group(docs).count() == 2
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(99)] + [(200, 201), (201, 200), (300, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect())
    chain = {x for link in links[:99] for x in link}
    assert got == {**dict.fromkeys(chain, min(chain)), 200: 200, 201: 200}
