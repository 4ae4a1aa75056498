"""Held-out accuracy where two words are toxic together and harmless alone, and odd tables; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from logstats.llm.toxicity import SLOTS, FactorizationMachine, _slots, score_toxicity


def invented_rows(n: int, groups: tuple[str, ...] = ("northerners",)) -> list[tuple[int, str, int]]:
    """Harsh words are aimed at a group in toxic texts only; either alone is harmless."""
    pick = random.Random(4)
    rows = []
    for i in range(n):
        words = ["".join(pick.choices("aeioustrn", k=5)) for _ in range(pick.randrange(5, 80))]
        harsh, group = pick.random() < 0.5, pick.random() < 0.5
        words += ["rotten"] * harsh + [pick.choice(groups)] * group
        pick.shuffle(words)
        rows.append((i, " ".join(words), int(harsh and group)))
    return rows


def test_learns_pairs_of_words(spark):
    rows = invented_rows(1500)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:1000]] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(rows)
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rows[1000:]]) > 0.97


def test_learns_an_insult_beside_any_of_many_groups(spark):
    pick = random.Random(9)
    rows = invented_rows(5000, tuple("".join(pick.choices("bcdfghklm", k=8)) for _ in range(100)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:4000]], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    insulting = [(scores[i], y) for i, text, y in rows[4000:] if "rotten" in text]
    toxic, clean = ([s for s, y in insulting if y == label] for label in (1, 0))
    assert np.mean([(t > c) + (t == c) / 2 for t in toxic for c in clean]) > 0.95  # area under the curve


def test_pairs_add_up_like_a_double_sum():
    values = np.random.Generator(np.random.PCG64(2)).normal(0, 0.3, (SLOTS, 4)).astype(np.float32)
    machine = FactorizationMachine(-0.5, values)
    texts = ["one two three", "", "one one", "a", "Two, three four fives sixes"]
    for text, score in zip(texts, machine.score(pa.array(texts)), strict=True):
        own = values[_slots(pa.array([text]))[1]].astype(float)
        odds = -0.5 + own[:, 0].sum() + sum(own[i, 1:] @ own[j, 1:] for i in range(len(own)) for j in range(i))
        assert abs(score - 1 / (1 + np.exp(-odds))) < 1e-5


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "some words"), (3, "w" * 50_000)],
                                 "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert len({r.score for r in score_toxicity(docs, none).collect()}) == 1
    both = spark.createDataFrame([(1, 1), (3, 0), (2, 0)], "doc_id bigint, toxic int")
    scores = score_toxicity(docs, both).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert score_toxicity(docs.limit(0), both).count() == 0
