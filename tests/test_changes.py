"""Lasting shifts of error rates: series with known shifts, and small made-up log tables."""

from __future__ import annotations

import datetime as dt
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logstats.plans.changes import LEAST_GAIN, day_to_day_variation, error_rate_change_points, steady_periods
from tests.test_hand_worked import write_tables


def series(rates: list[float], records: int, seed: int = 1, spread: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    pick = np.random.Generator(np.random.PCG64(seed))
    daily = np.clip(np.array(rates) * (1 + spread * pick.standard_normal(len(rates))), 0, 1)
    return pick.binomial(records, daily).astype(float), np.full(len(rates), float(records))


@pytest.mark.parametrize("records, spread", [(2_000, 0.0), (10**9, 0.1)])
def test_finds_lasting_shifts_and_nothing_else(records, spread):
    errors, total = series([0.02] * 40 + [0.06] * 30 + [0.01] * 50, records, spread=spread)
    assert steady_periods(errors, total) == [0, 40, 70]
    for seed in range(20):
        assert steady_periods(*series([0.05] * 100, records, seed, spread)) == [0]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)).filter(any), min_size=1, max_size=12))
def test_first_cut_matches_a_plain_search(days):
    errors, records = np.array([float(e) for e, _ in days]), np.array([float(e + o) for e, o in days])

    def likelihood(part: list[tuple[int, int]]) -> float:
        e, o = sum(d[0] for d in part), sum(d[1] for d in part)
        return sum(n * log(n / (e + o)) for n in (e, o) if n)

    gains = [likelihood(days[:i]) + likelihood(days[i:]) - likelihood(days) for i in range(1, len(days))]
    needed = day_to_day_variation(errors, records) * (LEAST_GAIN + log(len(days)))
    starts = steady_periods(errors, records)
    if max(gains, default=0) < needed - 1e-6:
        assert starts == [0]
    elif max(gains) > needed + 1e-6:
        assert any(abs(gains[i - 1] - max(gains)) < 1e-6 for i in starts[1:])


def test_hand_worked_tables(spark, scratch):
    first = dt.date(2026, 3, 1)
    lines, files = [], []
    for i in range(8):  # shop: 1 error among 20 records for four days, then 15 among 20
        bad = 1 if i < 4 else 15
        lines += [(i, n, f"18:00:{n:02} [t] {'ERROR' if n < bad else 'INFO'} a - b") for n in range(20)]
        files.append((i, "h", "shop", "p", first + dt.timedelta(days=i), dt.datetime(2026, 4, 1)))
    lines += lines[:20] * 3  # a shard sent again
    lines += [(20, 1, "18:00 [t] ERROR a - b"), (21, 1, "18:00 [t] ERROR a - b"), (22, 1, "18:00 [t] INFO a - b"), (20, 2, "\tat x")]
    files += [(20, "h", None, "p", first, dt.datetime(2026, 4, 1)), (21, "h", "shop", "p", None, dt.datetime(2026, 4, 1))]
    got = error_rate_change_points(spark, write_tables(spark, scratch, lines, files)).collect()
    day = [first + dt.timedelta(days=i) for i in range(8)]
    assert sorted(map(tuple, got), key=str) == sorted([
        ("shop", day[0], day[3], 4, 80, 4, 0.05, None), ("shop", day[4], day[7], 4, 80, 60, 0.75, 0.05),
        (None, day[0], day[0], 1, 1, 1, 1.0, None)], key=str)
    assert error_rate_change_points(spark, write_tables(spark, scratch + "-none", [], [])).count() == 0
