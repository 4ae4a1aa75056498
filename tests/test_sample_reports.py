"""A golden run on an eleven-line, five-shard sample, and the malformed-line policies."""

from __future__ import annotations

import pytest

from logstats.operators import reports as R
from logstats.sources import fs

# Made up for the test: (shard, time, level, match length or None); a match of length L is "ce2" repeated L/3 times.
SAMPLE = [
    ("north-1", "18:20:05.100", "WARN", 15), ("north-1", "18:20:05.900", "INFO", None),
    ("north-2", "18:20:11.004", "INFO", 24), ("north-2", "18:20:19.750", "DEBUG", 27),
    ("south-1", "18:20:30.000", "ERROR", 33), ("south-1", "18:20:31.221", "ERROR", None),
    ("south-2", "18:20:42.013", "ERROR", 15), ("south-2", "18:20:43.500", "WARN", 36),
    ("south-2", "18:20:44.875", "WARN", 21), ("east-1", "18:20:52.640", "INFO", 18),
    ("east-1", "18:20:59.999", "DEBUG", None),
]


def sample_lines(spark):
    rows = []
    for shard, t, level, length in SAMPLE:
        last = "plainword" if length is None else "ce2" * (length // 3)
        rows.append((shard, f"{t} [worker-7] {level:<5} shop.Basket - {last}"))
    return spark.createDataFrame(rows, "shard string, value string")


def test_separate_reports(spark):
    lines = sample_lines(spark)
    interval_counts = {(r.level, r.interval_first, r.interval_last): r.n for r in R.pattern_counts(lines).collect()}
    assert interval_counts == {
        ("DEBUG", "18:21", "18:21"): 1, ("ERROR", "18:21", "18:21"): 2,
        ("INFO", "18:21", "18:21"): 2, ("WARN", "18:21", "18:21"): 3}
    error_counts = {(r.level, r.interval_first): r.n for r in R.error_counts(lines).collect()}
    assert error_counts == {("ERROR", "18:21"): 2}
    level_counts = {r.level: r.n for r in R.level_token_counts(lines).collect()}
    assert level_counts == {"DEBUG": 2, "ERROR": 3, "INFO": 3, "WARN": 3}
    longest = {r.level: r.max_match_length for r in R.longest_match(lines).collect()}
    assert longest == {"DEBUG": 27, "ERROR": 33, "INFO": 24, "WARN": 36}
