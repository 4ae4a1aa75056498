"""Unit cases for the column expressions: line fields, times, intervals, patterns and settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import records as O
from logstats.settings import DEFAULT_PATTERN, Grid, ReportSettings, check_pattern, format_hhmm, parse_hhmm


def _one(spark, value, *cols):
    df = spark.createDataFrame([(value,)], "value string")
    return df.select(*cols).first()


# Made-up lines for the test, with carriage returns, padding and short lines.
@pytest.mark.parametrize("value, time_text, level, message, is_record", [
    ("18:01:34.853 [main] INFO  app.Core - hello bf1", "18:01:34.853", "INFO", "bf1", True),
    ("18:01:34.853 [pool 3] WARN  app - x", "18:01:34.853", "3]", "x", True),
    ("18:01:34.853 [] ERROR app - x   ", "18:01:34.853", "ERROR", "x", True),
    ("18:01:34.853 [main] ERROR app - x\r", "18:01:34.853", "ERROR", "x", True),
    ("18:01:34.853 [main] ERROR app - x  \r", "18:01:34.853", "ERROR", "x", True),
    ("\tat Main.run(Main.java:1)", "\tat", None, "Main.run(Main.java:1)", False),
    ("", "", None, "", False),
    ("     ", "", None, "", False),
    ("a b", "a", None, "b", False),
    ("a  b", "a", "b", "b", True),
])
def test_record_fields(spark, value, time_text, level, message, is_record):
    df = O.parse_log_records(spark.createDataFrame([(value,)], "value string"))
    row = df.first()
    assert (row.time_text, row.level, row.message, row.is_record) == (time_text, level, message, is_record)
    # the byte-level fields agree with the token split
    tokens = row.tokens
    assert row.time_text == tokens[0] and row.message == tokens[-1]
    assert row.is_record == (len(tokens) >= 3)
    assert row.level == (tokens[2] if len(tokens) >= 3 else None)


def test_padded_info_keeps_empty_token(spark):
    row = O.parse_log_records(spark.createDataFrame([("18:00 [m] INFO  a - b",)], "value string")).first()
    assert row.tokens == ["18:00", "[m]", "INFO", "", "a", "-", "b"]


def test_empty_line_tokens(spark):
    row = O.parse_log_records(spark.createDataFrame([("",)], "value string")).first()
    assert row.tokens == [""]


@pytest.mark.parametrize("text, ns", [
    ("18:00", 18 * 3600 * 10**9),
    ("18:00:01", (18 * 3600 + 1) * 10**9),
    ("18:00:01.5", (18 * 3600 + 1) * 10**9 + 500_000_000),
    ("00:00:00.000000001", 1),
    ("23:59:59.999999999", 24 * 3600 * 10**9 - 1),
    ("12:00:00.", 12 * 3600 * 10**9),
    ("24:00:00.000", None),
    ("25:61", None),
    ("7:05:01.000", None),
    ("18:00:01,500", None),
    ("18:00:01.1234567890", None),
    ("18:60", None),
    ("--:--", None),
    ("", None),
])
def test_time_of_day(spark, text, ns):
    assert _one(spark, text, LF.time_of_day_ns(F.col("value")).alias("t")).t == ns


def _label(spark, time_text, start, end, width):
    grid = Grid.parse(start, end, width)
    t = LF.time_of_day_ns(F.col("value"))
    k = LF.interval_index(t, grid)
    row = _one(spark, time_text, LF.interval_first_label(k, grid).alias("a"), LF.interval_last_label(k, grid).alias("b"))
    return None if row.a is None else f"{row.a}, {row.b}"


@pytest.mark.parametrize("time_text, start, end, width, expected", [
    ("12:57:52.000", "12:00", "14:30", 5, "12:56, 13:00"),
    ("12:50:00.000", "12:00", "14:00", 10, "12:41, 12:50"),
    ("11:59:00.000", "12:00", "14:00", 5, None),
    ("18:01:36.754", "18:00", "19:00", 1, "18:02, 18:02"),
    ("12:00", "12:00", "14:00", 5, "12:01, 12:05"),
    ("12:00:00.001", "12:00", "14:00", 5, "12:01, 12:05"),
    ("12:05", "12:00", "14:00", 5, "12:01, 12:05"),
    ("12:05:00.000000001", "12:00", "14:00", 5, "12:06, 12:10"),
    ("14:00", "12:00", "14:00", 5, "13:56, 14:00"),
    ("14:00:00.001", "12:00", "14:00", 5, None),
    ("12:56", "12:00", "13:00", 7, "12:50, 12:56"),
    ("12:58", "12:00", "13:00", 7, None),
])
def test_interval_cases(spark, time_text, start, end, width, expected):
    assert _label(spark, time_text, start, end, width) == expected


@pytest.mark.parametrize("message, length", [
    ("bf1" * 4, None),
    ("BF1" * 5, None),
    ("x#" + "bf1" * 5 + "!!", 15),
    ("Q7k" * 18, 45),
    ("bf1" * 5 + "!" + "cg3" * 15, 15),
    ("xyzabc", None),
    ("abc" + "ae0" * 7 + "zz", 21),
])
def test_first_match(spark, message, length):
    row = _one(spark, message, LF.first_match_length(F.col("value"), DEFAULT_PATTERN).alias("n"),
               LF.matches(F.col("value"), DEFAULT_PATTERN).alias("m"))
    assert row.n == length
    assert row.m == (length is not None)


def test_all_matches(spark):
    row = _one(spark, "bf1" * 5 + "!" + "cg3" * 15 + "-" + "Q7k" * 16,
               LF.all_matches(F.col("value"), DEFAULT_PATTERN).alias("m"))
    assert row.m == ["bf1" * 5, "cg3" * 15, "Q7k" * 15]


def test_grid_rules():
    g = Grid.parse("12:00", "13:00", 7)
    assert g.n_intervals == 8 and g.end_label == "12:56"
    with pytest.raises(ValueError):
        Grid.parse("18:00", "19:00", 0)
    with pytest.raises(ValueError):
        Grid.parse("22:00", "02:00", 30)
    with pytest.raises(ValueError):
        Grid.parse("00:00", "00:00", 1)
    with pytest.raises(ValueError):
        Grid.parse("8:00", "09:00", 5)


def test_settings_validation():
    s = ReportSettings()
    assert (s.start, s.end, s.interval_minutes, s.num_output_files) == ("18:00", "19:00", 1, 1)
    assert ReportSettings(interval_minutes="5").interval_minutes == 5
    for bad in [dict(interval_minutes="ten"), dict(interval_minutes=-5), dict(num_output_files=0),
                dict(start=" 18:00"), dict(start="18:00:30"), dict(on_malformed="ignore")]:
        with pytest.raises(ValueError):
            ReportSettings(**bad)


def test_check_pattern(spark):
    check_pattern(spark, DEFAULT_PATTERN)
    check_pattern(spark, "")
    with pytest.raises(ValueError):
        check_pattern(spark, "([a-c][e-g][0-3]")


def test_hhmm_round_trip():
    for m in (0, 59, 60, 1439):
        assert parse_hhmm(format_hhmm(m)) == m
