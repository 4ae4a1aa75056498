"""Small made-up log tables with results worked out by hand, one folder per test."""

from __future__ import annotations

import datetime as dt

import pytest

from logstats.plans import interval_analytics, level_analytics, mining, shards
from logstats.settings import ReportSettings

LINES = "file_id long, line_no long, host string, value string"
FILES = "file_id long, host string, service string, path string, log_date date, arrived_at timestamp"
HIT = "ce2" * 5
DAY = dt.date(2026, 2, 1)


def write_tables(spark, folder: str, lines: list[tuple], files: list[tuple]) -> str:
    spark.createDataFrame([(f, n, "h", v) for f, n, v in lines], LINES).write.parquet(f"{folder}/log_lines.parquet")
    spark.createDataFrame(files, FILES).write.parquet(f"{folder}/log_files.parquet")
    return folder


def shard(file_id: int, day: dt.date | None = DAY, hours_late: int = 30, path: str = "a/b.log") -> tuple:
    arrived = dt.datetime.combine(day or DAY, dt.time()) + dt.timedelta(hours=hours_late)
    return file_id, "h", "shop", path, day, arrived


@pytest.fixture()
def tables(spark, scratch):
    lines = [(1, 1, f"18:05:00 [t] ERROR a - {HIT}"), (1, 2, f"18:05:30 [t] INFO a - {HIT}"), (1, 3, "\tat frame"),
             (1, 4, f"99:00 [t] INFO a - {HIT}"), (1, 5, f"07:00 [t] INFO a - {HIT}"),
             (2, 1, f"18:00 [t] ERROR a - {HIT}"), (2, 1, f"18:00 [t] ERROR a - {HIT}"), (2, 2, f"18:07 [t] WARN a {HIT} end"),
             (9, 1, f"18:09 [t] ERROR a - {HIT}")]
    files = [shard(1), shard(2, hours_late=48), shard(3, None), shard(4, path="x\\_y.log"), shard(5, path="x/.y.log")]
    return write_tables(spark, scratch, lines, files)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_late_files_restate_a_day(spark, tables):
    got = rows(shards.late_file_restatement(spark, tables))
    assert got == [(DAY, "ERROR", 1, 3, True), (DAY, "INFO", 3, 3, False)]


def test_shard_health(spark, tables):
    got = rows(shards.shard_health_summary(spark, tables))
    assert got == [(1, 5, 5, 1, 1, 4), (2, 3, 2, 0, 0, 2), (9, 1, 1, 0, 0, 1)]


def test_manifest_flags(spark, tables):
    got = {r.file_id: (r.hidden, r.windows_path, r.no_date, r.no_lines, r.ok)
           for r in shards.validate_file_manifest(spark, tables).collect()}
    assert got == {1: (False, False, False, False, True), 2: (False, False, False, False, True),
                   3: (False, False, True, True, False), 4: (True, True, False, True, False), 5: (True, False, False, True, False)}


def test_matches_outside_the_message(spark, tables):
    assert rows(level_analytics.matches_outside_message(spark, tables)) == [("WARN", 1)]


def test_dense_counts_and_rollup(spark, tables):
    settings = ReportSettings(start="18:00", end="18:10", interval_minutes=5)
    dense = {(r.level, r.interval_first): r.n for r in interval_analytics.dense_pattern_counts(spark, tables, settings).collect()}
    assert {k: n for k, n in dense.items() if n} == {("ERROR", "18:01"): 3, ("ERROR", "18:06"): 1,
                                                      ("INFO", "18:06"): 1, ("INFO", None): 1}
    assert {first for _, first in dense} >= {"18:01", "18:06"}
    rollup = interval_analytics.pattern_counts_rollup(spark, tables, settings).collect()
    totals = [r.n for r in rollup if r.level is None]
    assert max(totals) == 6
    assert sorted(r.n for r in rollup if r.level == "ERROR") == [1, 3]


def test_a_count_at_the_limit_is_no_spike(spark, scratch):
    days = [DAY + dt.timedelta(days=i) for i in range(10)]
    # One ERROR on one of ten days: n = 1, m = 0.1, s = 0.3, so n equals m + 3s.
    tables = write_tables(spark, scratch, [(0, 1, "10:00 [t] ERROR a - b")], [shard(i, d) for i, d in enumerate(days)])
    assert shards.error_spike_hours(spark, tables).collect() == []
    [spike] = shards.error_spike_hours(spark, tables, threshold_sd=2.9).collect()
    assert (spike.log_date, spike.hour, spike.n) == (DAY, 10, 1)
    assert (spike.m, spike.s) == pytest.approx((0.1, 0.3))


def test_forecast_uses_listed_days_and_counts_copies_once(spark, scratch):
    days = [DAY + dt.timedelta(days=i) for i in (0, 1, 5, 20)]
    lines = [(i, n, f"18:00:30 [t] ERROR a - {HIT}") for i, count in enumerate([8, 2, 4, 6]) for n in range(count)]
    tables = write_tables(spark, scratch, lines + lines[-6:], [shard(i, d) for i, d in enumerate(days)])
    [first] = [r for r in mining.error_count_forecast(spark, tables, window_days=3).collect() if r.interval_first == "18:01"]
    assert (first.forecast_date, first.n_days, first.forecast_n) == (days[-1] + dt.timedelta(days=1), 4, 4.0)
    assert first.backtest_mae == pytest.approx((abs(2 - 8) + abs(4 - 5) + abs(6 - 14 / 3)) / 3)
