"""Mining jobs checked against plain re-computations: template masks, anomaly scores and forecasts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from logstats.operators import reports as R
from logstats.plans import mining
from logstats.settings import ReportSettings
from logstats.sources.tables import log_files, log_lines

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"


def _template(line: str) -> str:
    head = regex.fullmatch(rf"{_NWS}+ \[[^\]]*\] +{_NWS}+ +({_NWS}+) - (.*)", line)
    text = head.group(2) if head else line
    text = regex.sub(rf"(?<!{_NWS}){_NWS}*[^\p{{L}} \t\n\x0B\f\r.,:;!?'()\-]{_NWS}*(?!{_NWS})", "<*>", text)
    text = regex.sub(rf"<\*>(?:{_WS}+<\*>)+", "<*>", text)
    text = regex.sub(rf"{_WS}+", " ", text).strip(" ")
    return f"{head.group(1)} - {text}" if head else text


# Made-up lines in the usual layout, with ids, durations, payloads and non-ASCII words.
LINES = [
    "18:01:34.853 [main] INFO  app.core.Router - commit took 65851ms",
    "18:01:35.853 [main] INFO  app.core.Router - commit took 12ms",
    "18:01:36.000 [worker-1] WARN  app.db.Pool - données reçues {\"a\":1,\"b\":[2,3]}",
    "18:01:37.000 [pool 3] ERROR app.db.Pool - retry after ERROR x#bf1bf1bf1bf1bf1!",
    "18:01:38.000 [] DEBUG app.ws.Session - session opened 完成 user=42 shard-7",
    "\tat Main.run(Main.java:570)",
    "",
    "Caused by: java.io.IOException: broken pipe",
]


def test_templates_mask_variable_parts(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    got = [r.template for r in mining.with_templates(df).select("value", "template").collect()]
    assert got == [_template(v) for v in LINES]
    assert got[0] == got[1] == "app.core.Router - commit took <*>"


def test_template_counts_cover_every_line(spark, small_dir):
    rows = mining.message_template_mining(spark, small_dir).collect()
    assert sum(r.n_lines for r in rows) == spark.read.parquet(f"{small_dir}/log_lines.parquet").count()
    assert len({(r.level, r.template) for r in rows}) == len(rows)


def test_anomaly_scores_match_template_shares(spark, small_dir):
    lines = log_lines(spark, small_dir, ["file_id", "line_no", "host", "value"])
    pdf = mining.with_templates(lines).select("host", "template").toPandas()
    per_template = Counter(zip(pdf.host, pdf.template))
    per_host = Counter(pdf.host)
    expected = Counter(round(-math.log(per_template[(h, t)] / per_host[h]), 9) for h, t in zip(pdf.host, pdf.template))
    got = Counter(round(r.score, 9) for r in mining.line_anomaly_scoring(spark, small_dir).collect())
    assert got == expected


def test_forecast_matches_plain_computation(spark, odd_dir):
    settings = ReportSettings()
    lines = log_lines(spark, odd_dir, ["file_id", "line_no", "value"]).dropDuplicates(["file_id", "line_no"])
    per_shard = R.pattern_counts_indexed(lines, settings, by=("file_id",), level="ERROR").toPandas()
    files = log_files(spark, odd_dir, ["file_id", "log_date"]).filter(F.col("log_date").isNotNull()).toPandas()
    per_shard = per_shard[per_shard.interval_index.notna()].merge(files, on="file_id")
    days = sorted(files.log_date.unique())
    d0 = days[0]
    got = {r.interval_first: r for r in mining.error_count_forecast(spark, odd_dir).collect()}
    assert len(got) == settings.grid.n_intervals
    for k in range(1, settings.grid.n_intervals + 1):
        counts = per_shard[per_shard.interval_index == k].groupby("log_date").n.sum()
        series = pd.Series([int(counts.get(d, 0)) for d in days], index=days)
        x = np.array([(d - d0).days for d in days], dtype=float)
        recent = series.iloc[-7:]
        label = f"{(18 * 60 + k) // 60:02d}:{(18 * 60 + k) % 60:02d}"
        row = got[label]
        assert row.n_days == len(days)
        assert math.isclose(row.forecast_n, recent.mean(), rel_tol=1e-9, abs_tol=1e-12)
        errors = [abs(series.iloc[i] - series.iloc[max(0, i - 7):i].mean()) for i in range(1, len(days))]
        if errors:
            assert math.isclose(row.backtest_mae, float(np.mean(errors)), rel_tol=1e-9, abs_tol=1e-12)
        else:
            assert row.backtest_mae is None
        if len(days) > 1 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, series.values.astype(float), 1)
            assert math.isclose(row.trend_n, max(0.0, intercept + slope * (x.max() + 1)), rel_tol=1e-6, abs_tol=1e-6)
