"""Jobs that write all log lines anew: as typed records, as one timeline per service and day, or with matches masked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators.sequence import beside_heads
from logstats.plans.shards import MICROS_PER_DAY, without_redeliveries
from logstats.session import fresh_path, stored
from logstats.settings import DEFAULT_PATTERN
from logstats.sources.tables import log_files, log_lines

#: Layout of a record line: time, [thread], level, logger, " - ", text.
RECORD_LAYOUT = r"(?s)^([^ ]+) \[([^\]]*)\] +([^ ]+) +([^ ]+) - (.*)\z"


def _clean_line(value: Column) -> Column:
    return LF.lines.clean_line(value)


def build_log_records_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every record with its stack trace as a table partitioned by day, and return that table.

    Each shard line counts once.  A line in the layout of a record starts one;
    any other line continues the nearest earlier record of its shard.  Lines
    before a shard's first record go to the table ``quarantine`` beside
    ``records`` under ``output_path`` (default: a new folder under the shared
    checkpoint folder); the write fails if the path exists.
    """
    path = output_path or fresh_path(spark, "log_records")
    lines = without_redeliveries(log_lines(spark, data_dir), reused=True)
    is_record = _clean_line(F.col("value")).rlike(RECORD_LAYOUT)
    placed = beside_heads(lines, is_record)
    placed.filter(F.col("_place").isNull()).select("file_id", "line_no", "host", "value").write.parquet(f"{path}/quarantine")
    # The lines of a record share a place, so finding their record and grouping by it take one shuffle together.
    so_far = Window.partitionBy("file_id", "_place").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = placed.filter(F.col("_place").isNotNull()) \
        .select("file_id", "_place", "line_no", "host", _clean_line(F.col("value")).alias("line"), is_record.alias("is_head")) \
        .withColumn("owner", F.max(F.when(F.col("is_head"), F.col("line_no"))).over(so_far))
    records = owned.groupBy("file_id", "_place", F.col("owner").alias("line_no")).agg(
        F.max(F.when(F.col("is_head"), F.struct("host", "line"))).alias("head"),
        F.sort_array(F.collect_list(F.when(~F.col("is_head"), F.struct("line_no", "line")))).alias("rest"))
    part = {name: F.regexp_extract("head.line", RECORD_LAYOUT, i) for i, name in enumerate(("thread", "level", "logger", "text"), 2)}
    files = log_files(spark, data_dir, ["file_id", "log_date", "service"])
    midnight = F.unix_date("log_date").cast("long") * MICROS_PER_DAY
    since = LF.times.idiv(LF.times.time_of_day_ns(F.col("time")), F.lit(1000))
    typed = records.withColumn("time", F.substring_index("head.line", " ", 1)).join(files, "file_id", "left").select(
        "file_id", "line_no", "log_date", F.timestamp_micros(midnight + since).alias("ts"), F.col("head.host").alias("host"),
        "service", *[part[c].alias(c) for c in ("thread", "level", "logger", "text")],
        F.col("rest.line").alias("continuation"))
    typed.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(f"{path}/records")
    return spark.read.schema(typed.schema).parquet(f"{path}/records").select(*typed.columns)


_DISTINCT_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, host, value,
         rtrim(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' ') AS line
  FROM log_lines)"""
_TIME_NS_SQL = r"""CASE WHEN regexp_full_match({0}, '(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{{0,9}})?)?')
  THEN ((CAST(substr({0}, 1, 2) AS BIGINT) * 60 + CAST(substr({0}, 4, 2) AS BIGINT)) * 60
        + CASE WHEN length({0}) >= 8 THEN CAST(substr({0}, 7, 2) AS BIGINT) ELSE 0 END) * 1000000000
       + CAST(rpad(substr({0}, 10, 9), 9, '0') AS BIGINT) END"""

BUILD_LOG_RECORDS_TABLE_SQL = _DISTINCT_LINES_SQL + r""",
marked AS (
  SELECT *, regexp_extract(line, '(?s)^([^ ]+) \[([^\]]*)\] +([^ ]+) +([^ ]+) - (.*)$',
                           ['time', 'thread', 'level', 'logger', 'text']) AS p,
         regexp_matches(line, '(?s)^([^ ]+) \[([^\]]*)\] +([^ ]+) +([^ ]+) - (.*)$') AS head FROM lines),
owned AS (
  SELECT *, max(CASE WHEN head THEN line_no END) OVER (PARTITION BY file_id ORDER BY line_no) AS owner FROM marked),
rest AS (
  SELECT file_id, owner, list(line ORDER BY line_no) AS continuation FROM owned WHERE NOT head AND owner IS NOT NULL GROUP BY ALL)
SELECT o.file_id, o.line_no, f.log_date,
       make_timestamp(epoch_us(CAST(f.log_date AS TIMESTAMP)) + (""" + _TIME_NS_SQL.format("o.p.time") + r""") // 1000) AS ts,
       o.host, f.service, o.p.thread AS thread, o.p.level AS level, o.p.logger AS logger, o.p.text AS text,
       coalesce(r.continuation, []) AS continuation
FROM owned o LEFT JOIN rest r ON r.file_id = o.file_id AND r.owner = o.line_no LEFT JOIN log_files f ON f.file_id = o.file_id
WHERE o.head
"""


def merge_service_timelines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Merge the shards of all hosts into one time-ordered text log per service and day.

    A line with a valid time heads a block that takes in the lines after it up
    to the next head; a shard's first line always heads one, at midnight if it
    has no valid time.  Blocks are ordered by time, then shard and line.

    The text goes to ``output_path`` (default: a new folder under the shared
    checkpoint folder), one subfolder per day and service; its files read in
    order of their names.  Returns every line with its ``position`` in its
    log.  The lines are sorted over all tasks at once and numbered from the
    counts of each task, so no log has to fit into one.
    """
    path = output_path or fresh_path(spark, "service_timelines")
    time = F.regexp_replace(F.substring_index("value", " ", 1), r"\r\z", "")
    lines = without_redeliveries(log_lines(spark, data_dir, ["file_id", "line_no", "value"]), reused=True)
    # A column of its own, so that the text is cut once for a line and not for each part of the time.
    timed = lines.filter(F.col("file_id").isNotNull()).withColumn("time", time).withColumn("ns", LF.times.time_of_day_ns(F.col("time")))
    has_time = F.col("ns").isNotNull()
    placed = beside_heads(timed, has_time)
    # A head knows its own place in the order. So do lines before any head: at midnight, by their own numbers, as
    # all heads of their shard come later. The others look theirs up among the heads of their place, for which the
    # heads' text isn't needed.
    known = placed.filter(has_time | F.col("_place").isNull()).select(
        "file_id", "line_no", "value", F.coalesce("ns", F.lit(0).cast("long")).alias("at"), F.col("line_no").alias("head_line"))
    so_far = Window.partitionBy("file_id", "_place").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followers = placed.filter(F.col("_place").isNotNull()) \
        .select("file_id", "_place", "line_no", "ns", F.when(~has_time, F.col("value")).alias("value")) \
        .withColumn("head", F.max(F.when(has_time, F.struct("line_no", "ns"))).over(so_far)).filter(~has_time) \
        .select("file_id", "line_no", "value", F.col("head.ns").alias("at"), F.col("head.line_no").alias("head_line"))
    files = log_files(spark, data_dir, ["file_id", "log_date", "service"])
    order = ["log_date", "service", "at", "file_id", "head_line", "line_no"]
    ordered = known.unionByName(followers).join(files, "file_id", "left")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = ordered.repartitionByRange(tasks, *order).sortWithinPartitions(*order) \
        .withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.spark_partition_id())
    row = stored(row, "sorted_lines")
    log = ["log_date", "service"]
    parts = row.groupBy(*log, "task").agg(F.min("row").alias("from_row"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*log).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    parts = stored(parts.select(F.col("log_date").alias("of_date"), F.col("service").alias("of_service"), F.col("task").alias("of_task"),
                                (F.col("before") - F.col("from_row") + 1).alias("shift")), "log_parts")
    same = F.col("log_date").eqNullSafe(F.col("of_date")) & F.col("service").eqNullSafe(F.col("of_service"))
    # Each line goes back to the task that sorted it, so the names of the files follow the order of the lines.
    row.repartitionById(tasks, "task").sortWithinPartitions(*log, "row") \
        .select(*log, "value").write.partitionBy(*log).option("lineSep", "\n").text(path)
    return row.join(parts, same & (F.col("task") == F.col("of_task"))).select(
        *log, (F.col("row") + F.col("shift")).alias("position"), "file_id", "line_no", "value")


MERGE_SERVICE_TIMELINES_SQL = _DISTINCT_LINES_SQL + """,
timed AS (SELECT *, regexp_replace(string_split(value, ' ')[1], '\\r$', '') AS t FROM lines),
heads AS (SELECT *, """ + _TIME_NS_SQL.format("t") + """ AS ns FROM timed),
owned AS (
  SELECT *, coalesce(max(CASE WHEN ns IS NOT NULL THEN line_no END) OVER w, min(line_no) OVER (PARTITION BY file_id)) AS head_line
  FROM heads WINDOW w AS (PARTITION BY file_id ORDER BY line_no)),
placed AS (
  SELECT o.*, coalesce(h.ns, 0) AS since, f.log_date, f.service
  FROM owned o JOIN heads h ON h.file_id = o.file_id AND h.line_no = o.head_line LEFT JOIN log_files f ON f.file_id = o.file_id)
SELECT log_date, service, row_number() OVER (PARTITION BY log_date, service ORDER BY since, file_id, head_line, line_no) AS position,
       file_id, line_no, value
FROM placed
"""


def redact_log_lines(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, mask: str = "[REDACTED]",
                     output_path: str | None = None) -> DataFrame:
    """Write a copy of all lines with every match of ``pattern`` replaced by ``mask``, and return that table.

    Matches are sought in the whole line.  ``n_redacted`` counts them.
    """
    path = output_path or fresh_path(spark, "redacted_lines")
    literal = mask.replace("\\", "\\\\").replace("$", "\\$")
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    redacted = lines.select("file_id", "line_no", F.regexp_replace("value", pattern, literal).alias("value"),
                            F.regexp_count("value", F.lit(pattern)).cast("long").alias("n_redacted"))
    redacted.write.parquet(path)
    return spark.read.schema(redacted.schema).parquet(path)


REDACT_LOG_LINES_SQL = """
SELECT file_id, line_no, regexp_replace(value, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', '[REDACTED]', 'g') AS value,
       len(regexp_extract_all(value, '(?:[a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}')) AS n_redacted
FROM log_lines
"""
