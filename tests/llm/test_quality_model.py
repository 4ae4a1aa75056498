"""Held-out accuracy on invented texts, odd tables, and the calibration step."""

from __future__ import annotations

import random

import numpy as np

from logstats.llm.quality_model import isotonic, score_quality


def invented_rows(n: int) -> list[tuple[int, str, int]]:
    pick = random.Random(1)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices("etaoinshr", k=pick.randrange(2, 9))) for _ in range(pick.randrange(5, 150))]
        good = i % 3 != 0
        rows.append((i, " ".join(words) if good else "### ".join(words) + " ***", int(good)))
    return rows


def test_tells_held_out_texts_apart(spark):
    rows = invented_rows(600)
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows], "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:400]] + [(1, None), (None, 1), (9999, 0)],
                                   "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scores) == len(rows)
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows[400:]]) > 0.97


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "some words"), (3, "w" * 50_000)],
                                 "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5] * 5
    one = spark.createDataFrame([(1, 1), (3, 1)], "doc_id bigint, quality int")
    assert {r.score for r in score_quality(docs, one).collect()} == {1.0}
    assert score_quality(docs.limit(0), one).count() == 0


def test_isotonic_steps():
    got = isotonic(np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1, 1, 1, 2, 1]))
    assert np.allclose(got, [0.1, 0.3, 0.3, 0.3, 0.9])
