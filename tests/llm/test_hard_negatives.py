"""Hard negatives against exact scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logstats.llm.hard_negatives import Codes, coded_vectors, hard_negatives


def plain_search(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows
              if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    size = max((len(v) for _, v, _ in usable), default=0)
    ids, labels = [r[0] for r in usable], [r[2] for r in usable]
    vectors = np.array([v + [0] * (size - len(v)) for _, v, _ in usable], np.int64)
    out = []
    for a, own in enumerate(ids):
        if own % 10:
            continue
        scores = (vectors @ vectors[a]).tolist()
        order = sorted((j for j in range(len(ids)) if ids[j] != own), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[a]][:positives]:
            hard = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out += [(own, ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 70])
def test_matches_scores_of_all_pairs(spark, size):
    pick = random.Random(size)
    rows = [(i, [round(pick.gauss(0.1 * (i % 4), 0.3), 2) for _ in range(size)], i % 4) for i in range(400)]
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(60)]  # ties
    rows += [(2000, None, 1), (2010, [0.5] * (size - 1) + [None], 1), (2020, [float("nan")] * size, 1), (2030, [float("inf")] * size, 1),
             (2040, [0.2] * size, None), (None, [0.2] * size, 1), (2050, [0.0] * size, 2), (2060, [0.3], 2), (2070, [], 0),
             (2080, [-0.4] * size, 7), (2090, [90.0] * size, 3)]
    docs = spark.createDataFrame([(*r, "beside") for r in rows], "vec_id bigint, embedding array<double>, label int, code string")
    found = hard_negatives(coded_vectors(docs), F.col("id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 3, 4)


def test_bounds_hold_the_inner_product():
    vectors = np.random.Generator(np.random.PCG64(1)).normal(size=(300, 100)) * 40
    vectors[0] = 0
    codes = Codes.of(vectors)
    low, high = codes.bounds(codes)
    exact = vectors @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    assert codes.left.sum() < 0.2 * codes.length.sum()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives(coded_vectors(none), F.lit(True)).count() == 0
    lone = spark.createDataFrame([(1, [0.5], 1), (2, [0.5], 2)], "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives(coded_vectors(lone), F.lit(True)).count() == 0
