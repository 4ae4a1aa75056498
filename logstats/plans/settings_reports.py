"""Raw settings blocks: validate them, and run the interval match report for every valid block.

Settings are configuration written by people, so every value is checked as
written (no trimming): times exactly ``HH:mm``, widths and file counts plain
whole numbers >= 1, the pattern a valid Java regular expression, and at least
one whole interval in the grid.  Absent values take the defaults; invalid
ones make the block invalid instead of silently falling back.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators.records import with_time
from logstats.session import stored
from logstats.settings import (
    DEFAULT_END,
    DEFAULT_INTERVAL_MINUTES,
    DEFAULT_NUM_OUTPUT_FILES,
    DEFAULT_PATTERN,
    DEFAULT_START,
    Grid,
)
from logstats.sources.tables import log_lines, run_settings

# Settings blocks that share one scan of the lines (each adds a regex test per line).
BLOCKS_PER_SCAN = 100

_HHMM_REGEX = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
_WHOLE_REGEX = r"^[0-9]+\z"


def _minutes(hhmm: Column) -> Column:
    return F.substring(hhmm, 1, 2).cast("int") * 60 + F.substring(hhmm, 4, 2).cast("int")


def validate_settings(raw: DataFrame) -> DataFrame:
    """Effective typed values of each settings block, ``valid`` and the first failed check as ``reason``."""
    def whole(col: str, default: int) -> Column:
        v = F.col(col)
        parsed = F.when(v.rlike(_WHOLE_REGEX), v.try_cast("int"))
        return F.when(v.isNull(), F.lit(default)).otherwise(F.when(parsed >= 1, parsed))

    def hhmm(col: str, default: str) -> Column:
        v = F.col(col)
        return F.when(v.isNull(), F.lit(default)).otherwise(F.when(v.rlike(_HHMM_REGEX), v))

    pattern = F.coalesce(F.col("pattern"), F.lit(DEFAULT_PATTERN))
    compiles = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern) \
        .isNotNull()
    typed = raw.select(
        F.col("setting_id").cast("int").alias("setting_id"),
        hhmm("start_time", DEFAULT_START).alias("start_time"),
        hhmm("end_time", DEFAULT_END).alias("end_time"),
        whole("interval_minutes", DEFAULT_INTERVAL_MINUTES).alias("interval_minutes"),
        F.when(compiles, pattern).alias("pattern"),
        whole("num_output_files", DEFAULT_NUM_OUTPUT_FILES).alias("num_output_files"),
    )
    span = _minutes(F.col("end_time")) - _minutes(F.col("start_time"))
    n = F.floor(span / F.col("interval_minutes")).cast("int")
    typed = typed.withColumn("_n", n)
    reason = F.when(F.col("start_time").isNull(), F.lit("start_time")) \
        .when(F.col("end_time").isNull(), F.lit("end_time")) \
        .when(F.col("interval_minutes").isNull(), F.lit("interval_minutes")) \
        .when(F.col("pattern").isNull(), F.lit("pattern")) \
        .when(F.col("num_output_files").isNull(), F.lit("num_output_files")) \
        .when(F.col("_n") < 1, F.lit("n_intervals"))
    typed = typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return typed.select("setting_id", "start_time", "end_time", "interval_minutes", "pattern", "num_output_files",
                        F.when(F.col("valid"), F.col("_n")).alias("n_intervals"), "valid", "reason")


def validate_report_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every block of ``run_settings``."""
    return validate_settings(run_settings(spark, data_dir))


VALIDATE_REPORT_SETTINGS_SQL = r"""
WITH typed AS (
  SELECT CAST(setting_id AS INTEGER) AS setting_id,
    CASE WHEN start_time IS NULL THEN '18:00' WHEN regexp_full_match(start_time, '(?:[01][0-9]|2[0-3]):[0-5][0-9]')
         THEN start_time END AS start_time,
    CASE WHEN end_time IS NULL THEN '19:00' WHEN regexp_full_match(end_time, '(?:[01][0-9]|2[0-3]):[0-5][0-9]')
         THEN end_time END AS end_time,
    CASE WHEN interval_minutes IS NULL THEN 1
         WHEN regexp_full_match(interval_minutes, '[0-9]+') AND TRY_CAST(interval_minutes AS INTEGER) >= 1
         THEN TRY_CAST(interval_minutes AS INTEGER) END AS interval_minutes,
    CASE WHEN try(regexp_matches('', coalesce(pattern, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}'))) IS NOT NULL
         THEN coalesce(pattern, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') END AS pattern,
    CASE WHEN num_output_files IS NULL THEN 1
         WHEN regexp_full_match(num_output_files, '[0-9]+') AND TRY_CAST(num_output_files AS INTEGER) >= 1
         THEN TRY_CAST(num_output_files AS INTEGER) END AS num_output_files
  FROM run_settings
), counted AS (
  SELECT *, CAST(floor(((CAST(substr(end_time, 1, 2) AS INTEGER) * 60 + CAST(substr(end_time, 4, 2) AS INTEGER))
                 - (CAST(substr(start_time, 1, 2) AS INTEGER) * 60 + CAST(substr(start_time, 4, 2) AS INTEGER)))
                 / interval_minutes) AS INTEGER) AS n
  FROM typed
), reasoned AS (
  SELECT *, CASE WHEN start_time IS NULL THEN 'start_time' WHEN end_time IS NULL THEN 'end_time'
                 WHEN interval_minutes IS NULL THEN 'interval_minutes' WHEN pattern IS NULL THEN 'pattern'
                 WHEN num_output_files IS NULL THEN 'num_output_files' WHEN n < 1 THEN 'n_intervals' END AS reason
  FROM counted
)
SELECT setting_id, start_time, end_time, interval_minutes, pattern, num_output_files,
       CASE WHEN reason IS NULL THEN n END AS n_intervals, reason IS NULL AS valid, reason
FROM reasoned
"""


def pattern_counts_for_settings(spark: SparkSession, lines: DataFrame, settings: DataFrame) -> DataFrame:
    """The interval match report of ``lines`` for each valid block of validated ``settings``.

    The blocks become literal patterns and grids in the plan, so each regex
    is compiled once per task.  They are taken in groups of
    ``BLOCKS_PER_SCAN``, each with one scan; the small result of every group
    but a single one is stored before the next is planned.
    """
    valid = settings.filter(F.col("valid")).select("setting_id", "start_time", "end_time", "interval_minutes",
                                                   "pattern")
    blocks = valid.toLocalIterator()
    groups = iter(lambda: list(islice(blocks, BLOCKS_PER_SCAN)), [])
    first = next(groups, None)
    if first is None:
        return spark.createDataFrame(
            [], "setting_id int, level string, interval_first string, interval_last string, n bigint")
    result, later = _counts_for_blocks(lines, first), next(groups, None)
    while later:
        result = result.union(stored(_counts_for_blocks(lines, later), "settings_counts"))
        later = next(groups, None)
    return result


def _counts_for_blocks(lines: DataFrame, blocks: list[Row]) -> DataFrame:
    """The reports of some blocks in one scan.

    Every line is parsed once; for each block it yields at most one
    (setting_id, level, interval) key, and the keys are counted in a single
    partial-plus-final aggregation.
    """
    recs = with_time(lines)
    recs = recs.filter(F.col("is_record") & F.col("time_ns").isNotNull())
    grids = {b["setting_id"]: Grid.parse(b["start_time"], b["end_time"], b["interval_minutes"]) for b in blocks}
    # Each distinct pattern is tested once per line, however many blocks share it.
    patterns = {p: f"_match{i}" for i, p in enumerate(sorted({b["pattern"] for b in blocks}))}
    recs = recs.withColumns({col: LF.matches(F.col("message"), p) for p, col in patterns.items()})
    keys = [
        F.when(F.col(patterns[b["pattern"]]),
               F.struct(F.lit(b["setting_id"]).alias("setting_id"),
                        LF.interval_index(F.col("time_ns"), grids[b["setting_id"]]).alias("k")))
        for b in blocks
    ]
    hits = recs.select("level", F.explode(F.filter(F.array(*keys), lambda x: x.isNotNull())).alias("key"))
    counts = hits.groupBy(F.col("key.setting_id").alias("setting_id"), "level", F.col("key.k").alias("k")) \
        .agg(F.count(F.lit(1)).alias("n"))
    first = F.lit(None).cast("string")
    last = F.lit(None).cast("string")
    for sid, grid in grids.items():
        mine = F.col("setting_id") == F.lit(sid)
        first = F.when(mine, LF.interval_first_label(F.col("k"), grid)).otherwise(first)
        last = F.when(mine, LF.interval_last_label(F.col("k"), grid)).otherwise(last)
    return counts.select("setting_id", "level", first.alias("interval_first"), last.alias("interval_last"), "n")


def reports_for_each_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the interval match report over all of ``log_lines`` for every valid ``run_settings`` block."""
    return pattern_counts_for_settings(spark, log_lines(spark, data_dir, ["value"]),
                                       validate_settings(run_settings(spark, data_dir)))
