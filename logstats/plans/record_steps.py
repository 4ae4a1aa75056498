"""Line- and record-level steps run over the whole ``log_lines`` table.

These expose the operators of :mod:`logstats.operators.records` as jobs: each
returns one row per input row (or per qualifying row), with the shard id and
line number kept so results can be traced back to their source line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators import records as O
from logstats.operators import reports as R
from logstats.operators.report_text import format_report_key as format_key
from logstats.plans.sql_common import PARSED_LINES_SQL
from logstats.settings import DEFAULT_SETTINGS, LEVELS, ReportSettings
from logstats.sources.tables import log_lines

_IDS = ["file_id", "line_no", "value"]


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its tokens, time text, level (null under three tokens) and message."""
    recs = O.parse_log_records(log_lines(spark, data_dir, _IDS))
    return recs.select("file_id", "line_no", "value", "tokens", "time_text", "level", "message")


PARSE_LOG_RECORDS_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, value, tokens, time_text, level, message FROM parsed
"""


def explode_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token equal to a known level name, wherever it stands in the line."""
    return O.explode_level_tokens(log_lines(spark, data_dir, _IDS)).select("file_id", "line_no", "level")


EXPLODE_LEVEL_TOKENS_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, t AS level
FROM (SELECT file_id, line_no, unnest(tokens) AS t FROM parsed)
WHERE t IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
"""


def filter_pattern(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_SETTINGS.pattern) -> DataFrame:
    """Lines whose message (last token) contains a match of the pattern."""
    return O.filter_pattern(log_lines(spark, data_dir, _IDS), pattern).select("file_id", "line_no", "value", "message")


FILTER_PATTERN_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, value, message FROM parsed WHERE matched
"""


def filter_level(spark: SparkSession, data_dir: str, level: str = "ERROR") -> DataFrame:
    """Records whose level token equals ``level`` exactly."""
    return O.filter_level(log_lines(spark, data_dir, _IDS), level).select("file_id", "line_no", "value", "level")


FILTER_LEVEL_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, value, level FROM parsed WHERE level = 'ERROR'
"""


def filter_known_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose level token is one of the four known levels."""
    return O.filter_known_levels(log_lines(spark, data_dir, _IDS), LEVELS) \
        .select("file_id", "line_no", "value", "level")


FILTER_KNOWN_LEVELS_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, value, level FROM parsed WHERE level IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
"""


def extract_first_match(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_SETTINGS.pattern) -> DataFrame:
    """Every line with the leftmost match in its message and the match length (null without one)."""
    return O.extract_first_match(log_lines(spark, data_dir, _IDS), pattern) \
        .select("file_id", "line_no", "message", "match_text", "match_length")


EXTRACT_FIRST_MATCH_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, message,
       CASE WHEN matched THEN regexp_extract(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0) END AS match_text,
       match_length
FROM parsed
"""


def parse_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's time token and its value in nanoseconds since midnight (null when invalid)."""
    return O.parse_time_of_day(log_lines(spark, data_dir, _IDS)).select("file_id", "line_no", "time_text", "time_ns")


PARSE_TIME_OF_DAY_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, time_text, time_ns FROM parsed
"""


def assign_time_interval(spark: SparkSession, data_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Records with a valid time and their interval of the grid (null labels outside it)."""
    recs = O.parse_time_of_day(log_lines(spark, data_dir, _IDS))
    recs = recs.filter(F.col("is_record") & F.col("time_ns").isNotNull())
    return O.assign_time_interval(recs, settings.grid) \
        .select("file_id", "line_no", "interval_index", "interval_first", "interval_last")


ASSIGN_TIME_INTERVAL_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, k AS interval_index,
       CASE WHEN k IS NOT NULL THEN printf('%02d:%02d', (18 * 60 + k) // 60, (18 * 60 + k) % 60) END AS interval_first,
       CASE WHEN k IS NOT NULL THEN printf('%02d:%02d', (18 * 60 + k) // 60, (18 * 60 + k) % 60) END AS interval_last
FROM parsed WHERE len(tokens) >= 3 AND time_ns IS NOT NULL
"""


def out_of_bounds_records(spark: SparkSession, data_dir: str,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matching records whose valid time falls outside the grid, with the grid's effective bounds."""
    recs = R.report_fields(log_lines(spark, data_dir, _IDS), settings.pattern)
    recs = recs.filter(F.col("is_record") & F.col("matched"))
    return O.out_of_bounds_records(recs, settings.grid) \
        .select("file_id", "line_no", "time_text", "grid_start", "grid_end")


OUT_OF_BOUNDS_RECORDS_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, time_text, '18:00' AS grid_start, '19:00' AS grid_end
FROM parsed WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL AND k IS NULL
"""


def all_matches_in_message(spark: SparkSession, data_dir: str,
                           pattern: str = DEFAULT_SETTINGS.pattern) -> DataFrame:
    """Every non-overlapping match in each record's message, numbered from 1."""
    recs = O.with_fields(log_lines(spark, data_dir, _IDS)).filter(F.col("is_record"))
    return O.all_matches_in_message(recs, pattern) \
        .select("file_id", "line_no", "seq", "match_text", "match_length")


ALL_MATCHES_IN_MESSAGE_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, CAST(seq AS INTEGER) AS seq, m AS match_text, CAST(length(m) AS BIGINT) AS match_length
FROM (
  SELECT file_id, line_no, unnest(ms) AS m, unnest(generate_series(1, len(ms))) AS seq
  FROM (SELECT file_id, line_no,
               regexp_extract_all(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0) AS ms
        FROM parsed WHERE len(tokens) >= 3)
)
"""


def format_report_key(spark: SparkSession, data_dir: str,
                      settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Text keys of the interval match report: ``LEVEL, first, last`` or ``LEVEL, Time not within bounds``."""
    report = R.pattern_counts(log_lines(spark, data_dir, ["value"]), settings)
    return format_key(report).select("report_key", "n")


FORMAT_REPORT_KEY_SQL = PARSED_LINES_SQL + """
SELECT CASE WHEN k IS NULL THEN level || ', Time not within bounds'
            ELSE level || ', ' || printf('%02d:%02d', (18 * 60 + k) // 60, (18 * 60 + k) % 60)
                 || ', ' || printf('%02d:%02d', (18 * 60 + k) // 60, (18 * 60 + k) % 60) END AS report_key,
       count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY level, k
"""
