"""Property tests on generated log lines: the reports agree with a plain-Python reading of the rules,
do not depend on how lines are split over partitions, and agree with each other."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logstats.operators import reports as R
from logstats.settings import DEFAULT_PATTERN, LEVELS, ReportSettings

PATTERN = re.compile(DEFAULT_PATTERN)
TIME = re.compile(r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{0,9})?)?")

# Made-up log line parts for the test, including malformed times, shifted levels and dirty tails.
times = st.sampled_from(["18:00", "18:00:00.000", "18:30:00.5", "18:59:59.999999999", "19:00", "19:00:00.001",
                         "17:59", "06:00:00", "25:61", "7:05:01.000", "18:01:00,5", "--:--", "24:00:00.000",
                         "18:07", "18:07:00.000000001"])
threads = st.sampled_from(["[main]", "[pool 3]", "[]", "[worker-1]"])
levels = st.sampled_from(["INFO ", "ERROR", "WARN ", "DEBUG", "TRACE", "info ", "ERR  ", "Warn "])
words = st.lists(st.sampled_from(["ERROR", "error", "INFO", "WARN", "x", "", "tab\tbed", "ü", "bf1" * 5]),
                 max_size=4)
last = st.one_of(
    st.builds(lambda u, k, pre, post: pre + u * k + post, st.sampled_from(["bf1", "Q7k", "cg3", "BF1"]),
              st.integers(0, 18), st.sampled_from(["", "x#", "{\"a\":"]), st.sampled_from(["", "!", "!" + "cg3" * 6])),
    st.sampled_from(["plain", "", "ERROR"]))
tails = st.sampled_from(["", "  ", "\r", "  \r", "\r  "])


@st.composite
def log_line(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", "   ", "\tat Main.run(Main.java:1)", "Caused by: x", "a b"]))
    text = " ".join([draw(times), draw(threads), draw(levels), "app.Core", "-"] + draw(words) + [draw(last)])
    return text + draw(tails)


def fields(value):
    v = value[:-1] if value.endswith("\r") else value
    tokens = v.rstrip(" ").split(" ")
    level = tokens[2] if len(tokens) >= 3 else None
    t = None
    if TIME.fullmatch(tokens[0]):
        hh, mm = int(tokens[0][:2]), int(tokens[0][3:5])
        ss = int(tokens[0][6:8]) if len(tokens[0]) >= 8 else 0
        frac = int(tokens[0][9:].ljust(9, "0")) if len(tokens[0]) > 9 else 0
        t = ((hh * 60 + mm) * 60 + ss) * 10**9 + frac
    m = PATTERN.search(tokens[-1])
    return tokens, level, t, (len(m.group(0)) if m else None)


def brute_reports(values, start=18 * 60, width=1, n=60):
    interval_counts, level_counts, longest = Counter(), Counter(), {}
    for value in values:
        tokens, level, t, length = fields(value)
        level_counts.update(tok for tok in tokens if tok in LEVELS)
        if len(tokens) < 3 or length is None:
            continue
        if level in LEVELS:
            longest[level] = max(longest.get(level, 0), length)
        if t is None:
            continue
        lo, minute = start * 60 * 10**9, 60 * 10**9
        if lo <= t <= (start + n * width) * minute:
            k = max(1, -(-(t - lo) // (width * minute)))
            first, last = start + (k - 1) * width + 1, start + k * width
            key = (level, f"{first // 60:02d}:{first % 60:02d}", f"{last // 60:02d}:{last % 60:02d}")
        else:
            key = (level, None, None)
        interval_counts[key] += 1
    return interval_counts, level_counts, longest


_settings = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings
@given(values=st.lists(log_line(), min_size=0, max_size=60), parts=st.integers(1, 5))
def test_reports_follow_the_rules(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(parts)
    interval_counts, level_counts, longest = brute_reports(values)
    got_intervals = {(r.level, r.interval_first, r.interval_last): r.n for r in R.pattern_counts(df).collect()}
    assert got_intervals == dict(interval_counts)
    got_errors = {(r.level, r.interval_first, r.interval_last): r.n for r in R.error_counts(df).collect()}
    assert got_errors == {k: v for k, v in interval_counts.items() if k[0] == "ERROR"}
    assert {r.level: r.n for r in R.level_token_counts(df).collect()} == dict(level_counts)
    assert {r.level: r.max_match_length for r in R.longest_match(df).collect()} == longest
    reports = R.reports_from_summary(R.report_summary(df))
    assert {(r.level, r.interval_first, r.interval_last): r.n for r in reports["intervals"].collect()} == dict(interval_counts)
    assert {r.level: r.n for r in reports["levels"].collect()} == dict(level_counts)
    assert {r.level: r.max_match_length for r in reports["longest"].collect()} == longest


@_settings
@given(values=st.lists(log_line(), min_size=1, max_size=40))
def test_other_grids(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    settings_ = ReportSettings(start="06:00", end="18:59", interval_minutes=60)
    interval_counts, _, _ = brute_reports(values, start=6 * 60, width=60, n=12)
    got = {(r.level, r.interval_first, r.interval_last): r.n for r in R.pattern_counts(df, settings_).collect()}
    assert got == dict(interval_counts)
