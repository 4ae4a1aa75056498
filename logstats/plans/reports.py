"""The four classic reports as jobs over the ``log_lines`` table, plus close variants.

Each job reads ``log_lines`` from ``data_dir`` (only the columns it needs).
The four classic reports are also written as a ``key,value`` text report,
spread over at most ``settings.num_output_files`` files, each sorted by key;
they return the typed rows read back from that report.  The variants return
typed DataFrames only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators import reports as R
from logstats.operators.report_text import format_report_key, parse_report_lines, partition_sorted, report_lines
from logstats.plans.sql_common import FIRST_LABEL_SQL, LAST_LABEL_SQL, PARSED_LINES_SQL
from logstats.settings import DEFAULT_SETTINGS, LEVELS, ReportSettings
from logstats.session import fresh_path
from logstats.sources.tables import log_lines
from logstats.sources.text import read_lines, write_text


def write_text_report(spark: SparkSession, report: DataFrame, kind: str, settings: ReportSettings,
                      output_path: str | None = None, name: str = "report") -> DataFrame:
    """Write ``report`` as ``key,value`` lines (at most ``settings.num_output_files`` files, each
    sorted by key bytes) and return its typed rows as read back from the written text.

    ``kind`` is ``intervals`` (level and labels, count ``n``), ``levels`` (level, count ``n``)
    or ``longest`` (level, ``max_match_length``).  The write fails if the path exists.
    """
    path = output_path or fresh_path(spark, name)
    if kind == "intervals":
        text = report_lines(format_report_key(report), "report_key", "n")
    elif kind == "levels":
        text = report_lines(report, "level", "n")
    else:
        text = report_lines(report, "level", "max_match_length")
    write_text(partition_sorted(text, settings.num_output_files), path)
    written = read_lines(spark, path).select(F.col("value").alias("line"))
    value_name = "max_match_length" if kind == "longest" else "n"
    return parse_report_lines(written, kind == "intervals", value_name=value_name)


def pattern_counts_by_level_interval(spark: SparkSession, data_dir: str,
                                     settings: ReportSettings = DEFAULT_SETTINGS,
                                     output_path: str | None = None) -> DataFrame:
    """Matching messages per level token (as written) and right-closed time-of-day interval.

    Out-of-bounds records form one group per level with null labels.
    """
    report = R.pattern_counts(log_lines(spark, data_dir, ["value"]), settings)
    return write_text_report(spark, report, "intervals", settings, output_path, "interval_counts")


PATTERN_COUNTS_BY_LEVEL_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY level, k
"""


def error_counts_by_interval(spark: SparkSession, data_dir: str,
                             settings: ReportSettings = DEFAULT_SETTINGS,
                             output_path: str | None = None) -> DataFrame:
    """Matching ``ERROR`` records per interval; the out-of-bounds ones form one row."""
    report = R.error_counts(log_lines(spark, data_dir, ["value"]), settings)
    return write_text_report(spark, report, "intervals", settings, output_path, "error_counts")


ERROR_COUNTS_BY_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND matched AND level = 'ERROR' AND time_ns IS NOT NULL
GROUP BY level, k
"""


def level_token_counts(spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS,
                       output_path: str | None = None) -> DataFrame:
    """How often each known level name occurs as a token anywhere in the lines."""
    report = R.level_token_counts(log_lines(spark, data_dir, ["value"]))
    return write_text_report(spark, report, "levels", settings, output_path, "level_counts")


LEVEL_TOKEN_COUNTS_SQL = PARSED_LINES_SQL + """
SELECT t AS level, count(*) AS n
FROM (SELECT unnest(tokens) AS t FROM parsed)
WHERE t IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
GROUP BY t
"""


def longest_match_by_level(spark: SparkSession, data_dir: str,
                           settings: ReportSettings = DEFAULT_SETTINGS,
                           output_path: str | None = None) -> DataFrame:
    """Greatest length of the first pattern match in the message, per known level."""
    report = R.longest_match(log_lines(spark, data_dir, ["value"]), settings)
    return write_text_report(spark, report, "longest", settings, output_path, "longest_match")


LONGEST_MATCH_BY_LEVEL_SQL = PARSED_LINES_SQL + """
SELECT level, max(match_length) AS max_match_length
FROM parsed WHERE len(tokens) >= 3 AND matched AND level IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
GROUP BY level
"""


def record_counts_by_level_interval(spark: SparkSession, data_dir: str,
                                    settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All records with a valid time, matching or not, per level and interval."""
    return R.record_counts(log_lines(spark, data_dir, ["value"]), settings)


RECORD_COUNTS_BY_LEVEL_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND time_ns IS NOT NULL
GROUP BY level, k
"""


def error_counts_by_host_interval(spark: SparkSession, data_dir: str,
                                  settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matching ``ERROR`` records per shipping host and interval."""
    lines = log_lines(spark, data_dir, ["host", "value"])
    counts = R.pattern_counts(lines, settings, by=("host",), level="ERROR")
    return counts


ERROR_COUNTS_BY_HOST_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT host, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND matched AND level = 'ERROR' AND time_ns IS NOT NULL
GROUP BY host, k
"""


def level_token_counts_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known level name tokens per shipping host; summed over hosts it equals the level token counts."""
    return R.level_token_counts(log_lines(spark, data_dir, ["host", "value"]), LEVELS, by=("host",))


LEVEL_TOKEN_COUNTS_BY_HOST_SQL = PARSED_LINES_SQL + """
SELECT host, t AS level, count(*) AS n
FROM (SELECT host, unnest(tokens) AS t FROM parsed)
WHERE t IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
GROUP BY host, t
"""


def pattern_counts_without_redeliveries(spark: SparkSession, data_dir: str,
                                        settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The interval match report counting each shard line once, even if its shard came twice.

    Copies of a line are identical, so they fall into the same group; each
    group counts its distinct ``(file_id, line_no)``.  Only the ids of
    matching records are shuffled for that, never the raw lines.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    return R.pattern_counts(lines, settings, distinct_on=("file_id", "line_no"))


PATTERN_COUNTS_WITHOUT_REDELIVERIES_SQL = PARSED_LINES_SQL.replace(
    "FROM log_lines", "FROM (SELECT DISTINCT ON (file_id, line_no) * FROM log_lines)") + f"""
SELECT level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY level, k
"""
