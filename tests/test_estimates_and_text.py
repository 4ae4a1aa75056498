"""Estimates within their promised error, samples within their bounds, settings runs, text round trips
and the shape of the physical plans."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logstats.operators import records as O
from logstats.operators import reports as R
from logstats.plans import level_analytics, mining, settings_reports
from logstats.settings import LEVELS, ReportSettings
from logstats.sources import fs
from logstats.sources.tables import log_lines


def _known_records(spark, data_dir):
    recs = O.with_fields(log_lines(spark, data_dir, ["file_id", "line_no", "value"]))
    return recs.filter(F.col("is_record") & F.col("level").isin(list(LEVELS)))


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {r.level: (r.d, r.n) for r in _known_records(spark, odd_dir).groupBy("level")
             .agg(F.countDistinct("message").alias("d"), F.count("*").alias("n")).collect()}
    for r in level_analytics.approx_distinct_messages_by_level(spark, odd_dir).collect():
        d, n = exact[r.level]
        assert abs(r.n_distinct - d) <= 0.05 * d
        assert r.n_records == n


def test_approx_quantiles_within_one_percent_rank(spark, odd_dir):
    recs = R.matching_known_records(log_lines(spark, odd_dir, ["value"]))
    by_level = {}
    for r in recs.select("level", "match_length").collect():
        by_level.setdefault(r.level, []).append(r.match_length)
    for r in level_analytics.approx_match_length_quantiles(spark, odd_dir).collect():
        values = sorted(by_level[r.level])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo, hi = values.index(got) + 1, n - values[::-1].index(got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_stratified_sample_bounds_and_repeatability(spark, odd_dir):
    f = 0.1
    sample = level_analytics.stratified_sample_by_level(spark, odd_dir, fraction=f, seed=3)
    again = level_analytics.stratified_sample_by_level(spark, odd_dir, fraction=f, seed=3)
    assert Counter(map(tuple, sample.collect())) == Counter(map(tuple, again.collect()))
    totals = {r.level: r["count"] for r in O.with_fields(log_lines(spark, odd_dir, ["value"]))
              .filter("is_record").groupBy("level").count().collect()}
    got = {r.level: r["count"] for r in sample.groupBy("level").count().collect()}
    for level, m in totals.items():
        k = got.get(level, 0)
        assert abs(k - m * f) <= 4 * math.sqrt(m * f * (1 - f)) + 1


def test_settings_blocks_match_separate_runs(spark, odd_dir):
    got = Counter(map(tuple, settings_reports.reports_for_each_setting(spark, odd_dir).collect()))
    expected = Counter()
    for b in settings_reports.validate_report_settings(spark, odd_dir).filter("valid").collect():
        st = ReportSettings(b.start_time, b.end_time, b.interval_minutes, b.pattern)
        expected.update((b.setting_id,) + tuple(r) for r in R.pattern_counts(log_lines(spark, odd_dir, ["value"]),
                                                                            st).collect())
    assert got == expected


def test_settings_reasons(spark, odd_dir):
    rows = {r.setting_id: r for r in settings_reports.validate_report_settings(spark, odd_dir).collect()}
    assert all(r.valid == (r.reason is None) for r in rows.values())
    assert all((r.n_intervals is None) == (not r.valid) for r in rows.values())


def test_templates_group_lines(spark, small_dir):
    t = mining.message_template_mining(spark, small_dir)
    total = t.agg(F.sum("n_lines")).first()[0]
    assert total == spark.read.parquet(f"{small_dir}/log_lines.parquet").count()
    scores = mining.line_anomaly_scoring(spark, small_dir)
    assert scores.filter(F.col("score") < 0).count() == 0
    assert mining.error_count_forecast(spark, small_dir).filter(F.col("forecast_n") < 0).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, small_dir):
    lines = log_lines(spark, small_dir, ["value"])
    for df in (R.pattern_counts(lines), R.level_token_counts(lines), R.longest_match(lines),
               R.report_summary(lines)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan


def test_lines_are_split_once(spark, small_dir):
    plan = _plan(R.pattern_counts(log_lines(spark, small_dir, ["value"])))
    assert plan.count("rtrim(") == 1


def test_summary_scans_once(spark, small_dir):
    summary = R.report_summary(log_lines(spark, small_dir, ["value"]))
    assert _plan(summary).count("FileScan parquet") == 1
    reps = R.reports_from_summary(summary.checkpoint(eager=True))
    for df in reps.values():
        assert "FileScan parquet" not in _plan(df)


def test_job_runner_saves_results(spark, small_dir, scratch, capsys):
    from logstats.jobs import JOBS, main

    main(["list"])
    assert "level_token_counts" in capsys.readouterr().out.split()
    main(["run", "level_transitions_by_file", "--data-dir", small_dir, "--output", scratch])
    saved = spark.read.parquet(scratch)
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, JOBS["level_transitions_by_file"](
        spark, small_dir).collect()))


def test_scans_read_only_needed_columns(spark, small_dir):
    from logstats.plans import shards

    plan = _plan(R.pattern_counts(log_lines(spark, small_dir, ["value"])))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(shards.lines_without_manifest(spark, small_dir))
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint>" in plan
    assert "ReadSchema: struct<file_id:bigint>" in plan


def test_redelivery_split_leaves_the_join_to_spark(spark, small_dir):
    from logstats.plans.shards import without_redeliveries

    df = without_redeliveries(spark.read.parquet(f"{small_dir}/log_lines.parquet"))
    assert "strategy=broadcast" not in df._jdf.queryExecution().toString()


def test_sample_does_not_depend_on_how_rows_are_spread(spark, odd_dir, scratch):
    expected = Counter(map(tuple, level_analytics.stratified_sample_by_level(spark, odd_dir, fraction=0.2).collect()))
    assert expected
    spark.read.parquet(f"{odd_dir}/log_lines.parquet").repartition(7).write.parquet(f"{scratch}/log_lines.parquet")
    assert Counter(map(tuple, level_analytics.stratified_sample_by_level(spark, scratch, fraction=0.2).collect())) == expected


def test_copies_of_a_line_are_drawn_one_by_one(spark, scratch):
    rows = [(1, 1, "h", "10:00 [t] INFO x - y")] * 1000  # made-up line, delivered a thousand times
    spark.createDataFrame(rows, "file_id long, line_no long, host string, value string").write.parquet(f"{scratch}/log_lines.parquet")
    assert 200 < level_analytics.stratified_sample_by_level(spark, scratch, fraction=0.3).count() < 400


def test_any_number_of_settings_blocks(spark):
    blocks = [(i, "18:00", "19:00", "1", "a" * (1 + i % 3), "1") for i in range(1001)]
    settings = settings_reports.validate_settings(spark.createDataFrame(
        blocks, "setting_id int, start_time string, end_time string, interval_minutes string, pattern string, num_output_files string"))
    lines = spark.createDataFrame([("18:20:05 [t] INFO x - aa",)], "value string")
    got = {r.setting_id: r.n for r in settings_reports.pattern_counts_for_settings(spark, lines, settings).collect()}
    assert got == {i: 1 for i in range(1001) if i % 3 < 2}
