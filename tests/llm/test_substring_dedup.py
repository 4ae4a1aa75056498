"""Removed passages against a plain search for repeated windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstats.llm.substring_dedup import LEAST_WIDTH, MOST_WIDTH, _may_repeat, _repeated_cells, remove_repeated_passages, sketch_width


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i:i + window])] > 1:
                gone |= set(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def invented_texts(window: int) -> list[str | None]:
    pick = random.Random(5)

    def words(n: int) -> list[str]:
        return [pick.choice(["é", "a", "the", "of"]) if pick.random() < 0.4 else f"w{pick.randrange(4000)}" for _ in range(n)]

    shared = words(window + 15)
    texts = [" ".join(words(pick.randrange(5, 200))) for _ in range(30)]
    texts += [" ".join(words(20) + shared + words(pick.randrange(30))) for _ in range(20)]  # one passage in many texts
    texts += ["\n".join(shared[:window]), " ".join(shared[1:window]), " ".join(shared[3:3 + window] + words(9))]
    copy = words(300)
    texts += [" ".join(copy)] * 3 + [" ".join(copy[:150] + ["new"] + copy[150:])]
    return texts + [None, "", " \t\n", "tick " * (window * 3), " ".join(["on", "off"] * window), " ".join(words(20_000))]


@pytest.mark.parametrize("window", [35, 14])
def test_matches_a_plain_search(spark, window):
    texts = invented_texts(window)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int").repartition(5)
    got = remove_repeated_passages(docs, window=window).collect()
    expected = plain_removal(texts, window)
    assert len(got) == len(texts)
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == dict(enumerate(expected))


def test_equal_rows_without_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (None, None)], "doc_id bigint, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 40, 40]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_sketch_tells_apart_as_well_in_longer_corpora(spark):
    assert sketch_width(0) == LEAST_WIDTH and sketch_width(10**15) == MOST_WIDTH
    anchors = np.random.Generator(np.random.PCG64(3)).integers(0, 2**63, 200_000).astype(np.uint64)
    passed = []
    for texts in (200, 1600):  # 5 and 40 MB of words in an order that never comes again
        words = F.expr("transform(sequence(1, 5000), i -> substr(hex(xxhash64(id, i)), 1, 4))")
        sketch = _repeated_cells(spark.range(texts).select(F.array_join(words, " ").alias("text")), 35)
        passed.append(_may_repeat(np.frombuffer(sketch, np.uint8), anchors).mean())
    assert len(sketch) * 4 > LEAST_WIDTH and max(passed) < 0.01


def test_sketch_finds_what_comes_twice_in_any_partitions(spark):
    texts = [" ".join(f"{i}-{j}" for j in range(35)) for i in range(300)]
    for copies in (1, 2):
        docs = spark.createDataFrame([(t,) for t in texts * copies], "text string").repartition(7)
        assert sum(b.bit_count() for b in _repeated_cells(docs, 35)) // 590 == copies - 1
