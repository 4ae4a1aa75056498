"""Brute-force checks of the operators that avoid per-group windows: top-k with ties and running maxima."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logstats.operators.ranking import rank_scores, top_k_with_ties
from logstats.operators.sequence import beside_heads, distinct_lines_in_blocks, running_max

_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 6))),
                 min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=_rows, k=st.integers(1, 4))
def test_top_k_with_ties_matches_rank(spark, rows, k):
    df = spark.createDataFrame([(g, s, i) for i, (g, s) in enumerate(rows)], "g string, s int, i int")
    got = sorted((r.g, r.s, r.i, r["rank"]) for r in top_k_with_ties(df, ["g"], "s", k).collect())
    pdf = pd.DataFrame([(g, s, i) for i, (g, s) in enumerate(rows) if s is not None], columns=["g", "s", "i"])
    expected = []
    if len(pdf):
        pdf["rank"] = pdf.groupby("g")["s"].rank(method="min", ascending=False).astype(int)
        expected = sorted(tuple(x) for x in pdf[pdf["rank"] <= k][["g", "s", "i", "rank"]].itertuples(index=False))
    assert got == [(g, s, i, int(r)) for g, s, i, r in expected]


def _brute_running_max(rows, inclusive):
    out = {}
    best = {}
    for f, n, v in sorted(set(rows)):
        prev = best.get(f)
        if inclusive and v is not None:
            prev = v if prev is None else max(prev, v)
        out[(f, n)] = prev
        if v is not None:
            best[f] = v if best.get(f) is None else max(best[f], v)
    return out


def test_running_max_across_blocks(spark):
    rnd = random.Random(7)
    rows = []
    for f in range(3):
        for n in rnd.sample(range(1, 60), 40):  # gaps in line numbers
            v = rnd.choice([None, rnd.randint(0, 100)])
            rows.append((f, n, v))
    rows += rows[:15]  # re-delivered copies
    df = spark.createDataFrame(rows, "file_id int, line_no long, v int")
    for inclusive in (False, True):
        for levels in (0, 1, 2):
            blocked = distinct_lines_in_blocks(df, block_rows=4)
            got = {(r.file_id, r.line_no): r.m for r in
                   running_max(blocked, F.col("v"), "m", inclusive, block_rows=4, levels=levels).collect()}
            assert got == _brute_running_max(rows, inclusive)


def test_without_redeliveries_keeps_one_copy(spark):
    from logstats.plans.shards import without_redeliveries

    # made-up shards: 1 delivered once, 2 delivered twice, 3 with one line repeated 50 times
    rows = [(1, n, "h", f"a{n}") for n in range(1, 6)]
    rows += [(2, n, "h", f"b{n}") for n in range(1, 4)] * 2
    rows += [(3, 1, "h", "hot")] * 50 + [(3, 2, "h", "c2")]
    df = spark.createDataFrame(rows, "file_id long, line_no long, host string, value string")
    got = sorted(map(tuple, without_redeliveries(df).collect()))
    assert got == sorted(set(rows))


def test_reused_lines_are_read_once_each_time(spark):
    from logstats.plans.shards import without_redeliveries

    # made-up shards: 1 delivered once, 2 delivered twice
    rows = [(1, n, f"a{n}") for n in range(1, 6)] + [(2, n, f"b{n}") for n in range(1, 4)] * 2
    lines = spark.createDataFrame(rows, "file_id long, line_no long, value string").filter("value <> 'sign of a read'")
    kept = without_redeliveries(lines, reused=True)
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("sign of a read") == 1


def test_ranks_past_the_range_of_an_int(spark):
    hist = spark.createDataFrame([("a", 5, 1), ("a", 4, 3_000_000_000), ("a", 3, 7), ("b", 1, 2)], "g string, s int, n_rows long")
    assert sorted(map(tuple, rank_scores(hist, ["g"], "s", 2).collect())) == [("a", 4, 2), ("a", 5, 1), ("b", 1, 1)]


def test_lines_stand_with_the_head_they_follow(spark):
    # Blocks of two lines: a head's followers may lie blocks behind it, and the first lines follow none.
    heads = {1: [3, 4, 9], 2: [1]}
    lines = spark.createDataFrame([(f, n, n in heads[f]) for f in heads for n in range(1, 11)], "file_id long, line_no long, is_head boolean")
    placed = beside_heads(lines, F.col("is_head"), block_rows=2).collect()
    nearest = {(r.file_id, r.line_no): max((h for h in heads[r.file_id] if h <= r.line_no), default=None) for r in placed}
    assert {(r.file_id, r.line_no): r._place for r in placed} == {k: None if h is None else h // 2 for k, h in nearest.items()}
    assert len(placed) == 20
