"""Shard bookkeeping: re-deliveries, the shard manifest, calendar days and order inside shards.

``log_lines`` carries the shard id (``file_id``) and line number of every
line; ``log_files`` is the manifest with the shard's host, path, calendar day
(``log_date``) and arrival time.  Joins with the manifest happen after the
lines are aggregated per shard wherever the result allows, so the join sees
one row per shard and group instead of one per line; where every line must
keep its own row, Spark picks a broadcast or a shuffle join from the
manifest's measured size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import records as O
from logstats.operators import reports as R
from logstats.operators.sequence import distinct_lines_in_blocks, running_max
from logstats.plans.sql_common import FIRST_LABEL_SQL, LAST_LABEL_SQL, PARSED_LINES_SQL
from logstats.settings import DEFAULT_SETTINGS, ReportSettings
from logstats.session import fresh_path, stored
from logstats.sources.tables import log_files, log_lines

MICROS_PER_DAY = 86_400 * 1_000_000

_DEDUP_SQL = "FROM (SELECT DISTINCT ON (file_id, line_no) * FROM log_lines)"


def _dedup_parsed_sql() -> str:
    return PARSED_LINES_SQL.replace("FROM log_lines", _DEDUP_SQL)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); copies of a re-delivered shard are identical, so any is kept."""
    return lines.dropDuplicates(["file_id", "line_no"])


def split_redelivered(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of shards where every line number stands once, and those of all other shards.

    Shards with repeated line numbers are found from the ids alone (a small
    shuffle, aggregated map-side) and stored as a table of ids; Spark sends
    it to the lines, or shuffles both, by its measured size.
    """
    ids = lines.select("file_id", "line_no")
    repeated = ids.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_copies")) \
        .filter(F.col("_copies") > 1).select("file_id").distinct()
    repeated = stored(repeated, "redelivered_shards")
    return lines.join(repeated, on="file_id", how="left_anti"), lines.join(repeated, on="file_id", how="left_semi")


def without_redeliveries(lines: DataFrame, reused: bool = False) -> DataFrame:
    """One row per (file_id, line_no), shuffling full lines only for shards that have copies.

    With ``reused``, for a result that is read several times, the lines left of
    those shards are stored.  Each read then scans ``lines`` once instead of
    twice and removes no copies again.
    """
    single, copied = split_redelivered(lines)
    once = distinct_lines(copied)
    if reused and not copied.isEmpty():
        once = stored(once, "lines_of_redelivered_shards")
    return single.unionByName(once)


def dedup_redelivered_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the lines without re-delivered copies as a Parquet table and return it.

    The table goes to ``output_path`` (default: a new folder under the shared
    checkpoint folder); the write fails if the path exists.
    """
    path = output_path or fresh_path(spark, "distinct_lines")
    without_redeliveries(log_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


DEDUP_REDELIVERED_LINES_SQL = "SELECT DISTINCT file_id, line_no, host, value FROM log_lines"


def lines_without_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards that sent lines but are missing from the manifest, with their row and line counts.

    Lines of listed shards are dropped first by an anti-join with the
    manifest (one id per shard, which Spark broadcasts when it is small), so
    only the few orphaned shards' ids are shuffled for the counts.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no"])
    orphans = lines.join(log_files(spark, data_dir, ["file_id"]), on="file_id", how="left_anti")
    per_line = orphans.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("file_id").agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"))


LINES_WITHOUT_MANIFEST_SQL = """
SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines FROM log_lines
WHERE file_id NOT IN (SELECT file_id FROM log_files)
GROUP BY file_id
"""


def line_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full UTC timestamps of records: the shard's ``log_date`` at midnight plus the time of day.

    Lines are parsed first and re-delivered copies removed on the narrow
    parsed rows, so the de-duplication never shuffles raw line text.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    recs = O.parse_time_of_day(lines).filter(F.col("time_ns").isNotNull()) \
        .select("file_id", "line_no", "time_ns", "level").dropDuplicates(["file_id", "line_no"])
    days = log_files(spark, data_dir, ["file_id", "log_date"]).filter(F.col("log_date").isNotNull())
    joined = recs.join(days, on="file_id", how="inner")
    micros = F.unix_date("log_date").cast("long") * MICROS_PER_DAY + LF.times.idiv(F.col("time_ns"), F.lit(1000))
    return joined.select("file_id", "line_no", F.timestamp_micros(micros).alias("ts"), "level")


LINE_TIMESTAMPS_SQL = _dedup_parsed_sql() + """
SELECT p.file_id, p.line_no,
       make_timestamp(epoch_us(CAST(f.log_date AS TIMESTAMP)) + p.time_ns // 1000) AS ts, p.level
FROM parsed p JOIN log_files f ON p.file_id = f.file_id
WHERE p.time_ns IS NOT NULL AND f.log_date IS NOT NULL
"""


def pattern_counts_by_day_level_interval(spark: SparkSession, data_dir: str,
                                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The interval match report split by the shard's calendar day (null when unlisted or undated).

    Counts are first aggregated per shard, level and interval; only that
    small table is joined with the manifest and re-aggregated per day.
    """
    lines = log_lines(spark, data_dir, ["file_id", "value"])
    per_shard = R.pattern_counts_indexed(lines, settings, by=("file_id", "level"))
    days = log_files(spark, data_dir, ["file_id", "log_date"])
    per_day = per_shard.join(days, on="file_id", how="left") \
        .groupBy("log_date", "level", "interval_index").agg(F.sum("n").cast("long").alias("n"))
    return R.with_interval_labels(per_day, settings).select(
        "log_date", "level", "interval_first", "interval_last", "n")


PATTERN_COUNTS_BY_DAY_LEVEL_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT f.log_date, p.level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed p LEFT JOIN log_files f ON p.file_id = f.file_id
WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY f.log_date, p.level, k
"""


def longest_match_by_level_and_day(spark: SparkSession, data_dir: str,
                                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Greatest first-match length per known level and the shard's calendar day."""
    lines = log_lines(spark, data_dir, ["file_id", "value"])
    per_shard = R.longest_match(lines, settings, by=("file_id",))
    days = log_files(spark, data_dir, ["file_id", "log_date"])
    return per_shard.join(days, on="file_id", how="left").groupBy("log_date", "level") \
        .agg(F.max("max_match_length").alias("max_match_length"))


LONGEST_MATCH_BY_LEVEL_AND_DAY_SQL = PARSED_LINES_SQL + """
SELECT f.log_date, p.level, max(match_length) AS max_match_length
FROM parsed p LEFT JOIN log_files f ON p.file_id = f.file_id
WHERE len(tokens) >= 3 AND matched AND level IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
GROUP BY f.log_date, p.level
"""


def late_arriving_files(spark: SparkSession, data_dir: str, min_days_late: int = 2) -> DataFrame:
    """Shards that arrived ``min_days_late`` or more days after midnight UTC of their ``log_date``."""
    files = log_files(spark, data_dir, ["file_id", "host", "log_date", "arrived_at"]) \
        .filter(F.col("log_date").isNotNull())
    lag = F.unix_micros("arrived_at") - F.unix_date("log_date").cast("long") * MICROS_PER_DAY
    files = files.withColumn("_lag", lag).filter(F.col("_lag") >= min_days_late * MICROS_PER_DAY)
    return files.select("file_id", "host", "log_date", "arrived_at",
                        F.floor(F.col("_lag") / MICROS_PER_DAY).cast("int").alias("days_late"))


LATE_ARRIVING_FILES_SQL = """
SELECT file_id, host, log_date, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(log_date AS TIMESTAMP))) / 86400000000) AS INTEGER)
         AS days_late
FROM log_files
WHERE log_date IS NOT NULL
  AND epoch_us(arrived_at) - epoch_us(CAST(log_date AS TIMESTAMP)) >= 2 * 86400000000
"""


def shard_health_summary(spark: SparkSession, data_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per shard: rows, distinct lines, short lines, other lines with a bad time, and matching records.

    Copies of a line are identical, so lines are first collapsed to one row
    with a copy count; the per-shard sums then weight by it.
    """
    recs = R.report_fields(log_lines(spark, data_dir, ["file_id", "line_no", "value"]), settings.pattern)
    is_rec = F.col("is_record")
    flags = recs.select(
        "file_id", "line_no",
        (~is_rec).cast("long").alias("short"),
        (is_rec & F.col("time_ns").isNull()).cast("long").alias("bad_time"),
        (is_rec & F.col("matched")).cast("long").alias("hit"),
    )
    per_line = flags.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("short").alias("short"),
        F.sum("bad_time").alias("bad_time"), F.sum("hit").alias("hit"))
    return per_line.groupBy("file_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("short").cast("long").alias("n_short"),
        F.sum("bad_time").cast("long").alias("n_bad_time"),
        F.sum("hit").cast("long").alias("n_matches"),
    )


SHARD_HEALTH_SUMMARY_SQL = PARSED_LINES_SQL + """
SELECT file_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) FILTER (WHERE len(tokens) < 3) AS n_short,
       count(*) FILTER (WHERE len(tokens) >= 3 AND time_ns IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE len(tokens) >= 3 AND matched) AS n_matches
FROM parsed GROUP BY file_id
"""


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose time is earlier than that of some earlier line of the same shard.

    ``behind_ns`` is the greatest earlier time minus the line's own time.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    timed = O.parse_time_of_day(lines)
    timed = timed.filter(F.col("time_ns").isNotNull()).select("file_id", "line_no", "time_ns")
    blocked = stored(distinct_lines_in_blocks(timed), "line_times")
    seen = running_max(blocked, F.col("time_ns"), "max_before", inclusive=False)
    late = seen.filter(F.col("max_before") > F.col("time_ns"))
    return late.select("file_id", "line_no", (F.col("max_before") - F.col("time_ns")).alias("behind_ns"))


OUT_OF_ORDER_LINES_SQL = _dedup_parsed_sql() + """
SELECT file_id, line_no, max_before - time_ns AS behind_ns FROM (
  SELECT file_id, line_no, time_ns,
         max(time_ns) OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS max_before
  FROM parsed WHERE time_ns IS NOT NULL)
WHERE max_before > time_ns
"""


def level_transitions_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a record of one level is followed, within a shard, by a record of a given level.

    Every record is paired with the previous record of its shard (lines that
    are not records are skipped); pairs are counted over all shards, a level
    followed by itself included, so the counts form the full transition table.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    recs = O.with_fields(lines).filter(F.col("is_record")).select("file_id", "line_no", "level")
    blocked = stored(distinct_lines_in_blocks(recs), "line_levels")
    prev = running_max(blocked, F.struct(F.col("line_no"), F.col("level")), "prev", inclusive=False)
    pairs = prev.filter(F.col("prev").isNotNull()).select(F.col("prev.level").alias("from_level"),
                                                          F.col("level").alias("to_level"))
    return pairs.groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("n"))


LEVEL_TRANSITIONS_BY_FILE_SQL = _dedup_parsed_sql() + """
SELECT from_level, to_level, count(*) AS n FROM (
  SELECT lag(level) OVER (PARTITION BY file_id ORDER BY line_no) AS from_level, level AS to_level
  FROM parsed WHERE len(tokens) >= 3)
WHERE from_level IS NOT NULL
GROUP BY from_level, to_level
"""


def stack_trace_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the continuation lines (stack frames, ``Caused by``, ...) that follow them.

    A line starts a record when it has at least three tokens and a valid time;
    any other line belongs to the nearest earlier record of its shard.  Lines
    before a shard's first record are dropped.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    recs = O.parse_time_of_day(lines)
    starts = F.col("is_record") & F.col("time_ns").isNotNull()
    recs = recs.select("file_id", "line_no", F.when(starts, F.col("level")).alias("start_level"),
                       starts.alias("is_start"))
    blocked = stored(distinct_lines_in_blocks(recs), "record_starts")
    owned = running_max(blocked, F.when(F.col("is_start"), F.col("line_no")), "owner", inclusive=True)
    owned = owned.filter(F.col("owner").isNotNull())
    return owned.groupBy("file_id", F.col("owner").alias("record_line_no")).agg(
        F.max(F.when(F.col("line_no") == F.col("owner"), F.col("start_level"))).alias("level"),
        (F.count(F.lit(1)) - 1).alias("n_continuation"),
        F.max("line_no").alias("last_line_no"),
    ).select("file_id", F.col("record_line_no").alias("line_no"), "level", "n_continuation", "last_line_no")


STACK_TRACE_BLOCKS_SQL = _dedup_parsed_sql() + """
SELECT file_id, owner AS line_no, max(CASE WHEN line_no = owner THEN level END) AS level,
       count(*) - 1 AS n_continuation, max(line_no) AS last_line_no
FROM (
  SELECT file_id, line_no, level,
         max(CASE WHEN len(tokens) >= 3 AND time_ns IS NOT NULL THEN line_no END)
           OVER (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM parsed)
WHERE owner IS NOT NULL
GROUP BY file_id, owner
"""


def error_spike_hours(spark: SparkSession, data_dir: str, threshold_sd: float = 3.0) -> DataFrame:
    """Day-and-hour cells whose ``ERROR`` record count exceeds that hour's mean by ``threshold_sd``
    population standard deviations.

    Days are all listed ``log_date`` values and cells without records count 0.
    Lines are counted per shard and hour first, each distinct line number once
    (re-delivered copies are identical, so only ids of ``ERROR`` records are
    shuffled); the (day, hour) frame has 24 rows per listed day and is built
    from the manifest, not from the lines.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    recs = O.parse_time_of_day(lines)
    recs = recs.filter((F.col("level") == "ERROR") & F.col("time_ns").isNotNull())
    hour = LF.times.idiv(F.col("time_ns"), F.lit(3_600_000_000_000)).cast("int")
    per_shard = recs.groupBy("file_id", hour.alias("hour")).agg(F.count_distinct("line_no").alias("n"))
    files = log_files(spark, data_dir, ["file_id", "log_date"]).filter(F.col("log_date").isNotNull())
    per_cell = per_shard.join(files, on="file_id").groupBy("log_date", "hour").agg(F.sum("n").alias("n"))
    cells = files.select("log_date").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    dense = cells.join(per_cell, on=["log_date", "hour"], how="left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    # With N days, sum S and sum of squares Q, n > m + t*s is N*n - S > t * sqrt(N*Q - S^2), which whole
    # numbers decide exactly: a count that equals the limit is no spike.
    by_hour = Window.partitionBy("hour")
    n = F.col("n").cast("decimal(18,0)")
    sums = dense.withColumns({"days": F.count(F.lit(1)).over(by_hour).cast("decimal(10,0)"),
                              "total": F.sum(n).over(by_hour).cast("decimal(19,0)"),
                              "squares": F.sum((n * n).cast("decimal(28,0)")).over(by_hour).cast("decimal(28,0)")})
    above = (F.col("days") * n - F.col("total")).cast("decimal(19,0)")
    spread = F.col("days") * F.col("squares") - F.col("total") * F.col("total")
    limit = Decimal(str(threshold_sd)) ** 2
    share, parts = limit.as_integer_ratio()
    spike = (above > 0) & (above * above * F.lit(parts) > spread * F.lit(share))
    days = F.col("days").cast("double")
    return sums.filter(spike).select("log_date", "hour", "n", (F.col("total").cast("double") / days).alias("m"),
                                     (F.sqrt(spread.cast("double")) / days).alias("s"))


ERROR_SPIKE_HOURS_SQL = _dedup_parsed_sql() + """,
files AS (SELECT file_id, log_date FROM log_files WHERE log_date IS NOT NULL),
cells AS (SELECT log_date, CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hour
          FROM (SELECT DISTINCT log_date FROM files)),
counts AS (
  SELECT f.log_date, CAST(p.time_ns // 3600000000000 AS INTEGER) AS hour, count(*) AS n
  FROM parsed p JOIN files f ON p.file_id = f.file_id
  WHERE p.level = 'ERROR' AND p.time_ns IS NOT NULL GROUP BY ALL),
dense AS (SELECT c.log_date, c.hour, coalesce(n.n, 0) AS n FROM cells c
          LEFT JOIN counts n ON c.log_date = n.log_date AND c.hour = n.hour),
sums AS (SELECT *, CAST(count(*) OVER (PARTITION BY hour) AS HUGEINT) AS d,
                CAST(sum(n) OVER (PARTITION BY hour) AS HUGEINT) AS t,
                CAST(sum(n * n) OVER (PARTITION BY hour) AS HUGEINT) AS q FROM dense)
SELECT log_date, hour, n, t / d AS m, sqrt(d * q - t * t) / d AS s FROM sums
WHERE d * n > t AND (d * n - t) * (d * n - t) > 9 * (d * q - t * t)
"""


def validate_file_manifest(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Flag manifest rows a folder read would skip or mishandle, and write the flagged ones aside.

    ``hidden``: the file name starts with ``_`` or ``.``; ``windows_path``: the
    path holds a backslash; ``no_date``: no ``log_date``; ``no_lines``: no line
    of ``log_lines`` has this shard id.  Flagged rows are written as Parquet to
    ``quarantine_path`` (default: a new folder under the shared checkpoint folder).
    """
    files = log_files(spark, data_dir, ["file_id", "path", "log_date"])
    shipped = log_lines(spark, data_dir, ["file_id"]).distinct().withColumn("_has_lines", F.lit(True))
    name = F.regexp_extract(F.col("path"), r"([^/\\]*)$", 1)
    flagged = files.join(shipped, on="file_id", how="left").select(
        "file_id",
        (name.startswith("_") | name.startswith(".")).alias("hidden"),
        F.col("path").contains("\\").alias("windows_path"),
        F.col("log_date").isNull().alias("no_date"),
        F.col("_has_lines").isNull().alias("no_lines"),
    )
    flagged = flagged.withColumn("ok", ~(F.col("hidden") | F.col("windows_path") | F.col("no_date")
                                         | F.col("no_lines")))
    path = quarantine_path or fresh_path(spark, "manifest_quarantine")
    flagged.filter(~F.col("ok")).write.parquet(path)
    return flagged


VALIDATE_FILE_MANIFEST_SQL = r"""
SELECT file_id,
       regexp_extract(path, '([^/\\]*)$', 1) SIMILAR TO '[_.].*' AS hidden,
       contains(path, '\') AS windows_path,
       log_date IS NULL AS no_date,
       file_id NOT IN (SELECT file_id FROM log_lines) AS no_lines,
       NOT (regexp_extract(path, '([^/\\]*)$', 1) SIMILAR TO '[_.].*' OR contains(path, '\')
            OR log_date IS NULL OR file_id NOT IN (SELECT file_id FROM log_lines)) AS ok
FROM log_files
"""


def late_file_restatement(spark: SparkSession, data_dir: str, on_time_days: int = 2,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per day and known level: matches known when the day closed versus after late shards arrived.

    A shard is on time when it arrived before midnight UTC of ``log_date``
    plus ``on_time_days``; ``restated`` marks days whose count grew later.
    """
    lines = log_lines(spark, data_dir, ["file_id", "value"])
    recs = R.report_fields(lines, settings.pattern, timed=False)
    recs = recs.filter(F.col("is_record") & F.col("matched") & LF.known_level(F.col("level")))
    per_shard = recs.groupBy("file_id", "level").agg(F.count(F.lit(1)).alias("n"))
    files = log_files(spark, data_dir, ["file_id", "log_date", "arrived_at"]).filter(F.col("log_date").isNotNull())
    deadline = (F.unix_date("log_date").cast("long") + on_time_days) * MICROS_PER_DAY
    files = files.withColumn("on_time", F.unix_micros("arrived_at") < deadline)
    out = per_shard.join(files, on="file_id").groupBy("log_date", "level").agg(
        F.sum(F.when(F.col("on_time"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("n_on_time"),
        F.sum("n").cast("long").alias("n_final"))
    return out.withColumn("restated", F.col("n_final") > F.col("n_on_time"))


LATE_FILE_RESTATEMENT_SQL = PARSED_LINES_SQL + """
SELECT f.log_date, p.level,
       CAST(count(*) FILTER (WHERE epoch_us(f.arrived_at) < epoch_us(CAST(f.log_date AS TIMESTAMP)) + 2 * 86400000000)
            AS BIGINT) AS n_on_time,
       count(*) AS n_final,
       count(*) > count(*) FILTER (WHERE epoch_us(f.arrived_at) < epoch_us(CAST(f.log_date AS TIMESTAMP))
                                   + 2 * 86400000000) AS restated
FROM parsed p JOIN log_files f ON p.file_id = f.file_id
WHERE len(tokens) >= 3 AND matched AND level IN ('ERROR', 'INFO', 'WARN', 'DEBUG') AND f.log_date IS NOT NULL
GROUP BY f.log_date, p.level
"""


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, output_path: str | None = None,
                               settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lines the interval and longest-match reports cannot read, with the reason, written aside.

    ``short``: fewer than three tokens; ``bad_time``: the message matches but
    the time is invalid.  Repeated rows stay repeated.
    """
    recs = R.report_fields(log_lines(spark, data_dir, ["file_id", "line_no", "value"]), settings.pattern)
    bad = malformed_reason(recs)
    out = bad.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "value", "reason")
    path = output_path or fresh_path(spark, "quarantine")
    out.write.parquet(path)
    return spark.read.parquet(path)


def malformed_reason(recs: DataFrame) -> DataFrame:
    """Add ``reason``: ``short``, ``bad_time`` or null, for rows from ``report_fields``."""
    reason = F.when(~F.col("is_record"), F.lit("short")) \
        .when(F.col("matched") & F.col("time_ns").isNull(), F.lit("bad_time"))
    return recs.withColumn("reason", reason)


QUARANTINE_MALFORMED_LINES_SQL = PARSED_LINES_SQL + """
SELECT file_id, line_no, value, CASE WHEN len(tokens) < 3 THEN 'short' ELSE 'bad_time' END AS reason
FROM parsed WHERE len(tokens) < 3 OR (matched AND time_ns IS NULL)
"""


def pattern_counts_by_service_interval(spark: SparkSession, data_dir: str,
                                       settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The interval match report per application: matching records per service, level and interval.

    ``service`` comes from the manifest (null when the shard is unlisted or
    its service unknown).  Counts are aggregated per shard first, so only one
    row per shard, level and interval meets the manifest in the join.
    """
    lines = log_lines(spark, data_dir, ["file_id", "value"])
    per_shard = R.pattern_counts_indexed(lines, settings, by=("file_id", "level"))
    services = log_files(spark, data_dir, ["file_id", "service"])
    per_service = per_shard.join(services, on="file_id", how="left") \
        .groupBy("service", "level", "interval_index").agg(F.sum("n").cast("long").alias("n"))
    return R.with_interval_labels(per_service, settings).select(
        "service", "level", "interval_first", "interval_last", "n")


PATTERN_COUNTS_BY_SERVICE_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT f.service, p.level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed p LEFT JOIN log_files f ON p.file_id = f.file_id
WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY f.service, p.level, k
"""


def error_share_by_host_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping host and calendar day: records, ``ERROR`` records and their share.

    Each distinct (file_id, line_no) counts once; lines are counted per shard
    before the manifest supplies the day, and copies are told apart by their
    ids only.  Shards without a listed ``log_date`` are left out.
    """
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "host", "value"])
    recs = O.with_fields(lines).filter(F.col("is_record"))
    per_line = recs.select("file_id", "line_no", "host", (F.col("level") == "ERROR").alias("is_error")) \
        .dropDuplicates(["file_id", "line_no"])
    per_shard = per_line.groupBy("file_id", "host").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("is_error").alias("n_errors"))
    days = log_files(spark, data_dir, ["file_id", "log_date"]).filter(F.col("log_date").isNotNull())
    per_day = per_shard.join(days, on="file_id").groupBy("host", "log_date").agg(
        F.sum("n_records").cast("long").alias("n_records"), F.sum("n_errors").cast("long").alias("n_errors"))
    return per_day.withColumn("error_share", F.col("n_errors") / F.col("n_records"))


ERROR_SHARE_BY_HOST_DAY_SQL = _dedup_parsed_sql() + """
SELECT p.host, f.log_date, count(*) AS n_records, count(*) FILTER (WHERE p.level = 'ERROR') AS n_errors,
       count(*) FILTER (WHERE p.level = 'ERROR') / count(*) AS error_share
FROM parsed p JOIN log_files f ON p.file_id = f.file_id
WHERE len(tokens) >= 3 AND f.log_date IS NOT NULL
GROUP BY p.host, f.log_date
"""
