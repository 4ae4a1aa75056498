"""Mining log text: message templates, per-host anomaly scores and error count forecasts.

Templates come from masking the variable parts of a line's text with
built-in regex replacements (JSON payloads, anything holding a digit, and
machine-made tokens with symbols), so the mining runs inside whole-stage code
generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats.operators import records as O
from logstats.operators import reports as R
from logstats.session import stored
from logstats.settings import DEFAULT_SETTINGS, ReportSettings
from logstats.sources.tables import log_files, log_lines

# Layout of a record's head: time, [thread], level (maybe padded), logger, " - ", then the text.
_RECORD_HEAD = r"^\S+ \[[^\]]*\] +\S+ +(\S+) - (.*)$"

# Masks applied in order: whole tokens holding a digit or a symbol other than common
# punctuation (ids, durations, JSON payloads, machine-made strings), then runs of masks,
# then runs of white space.
_MASKS = (
    (r"(?<!\S)\S*[^\p{L}\s.,:;!?'()\-]\S*(?!\S)", "<*>"),
    (r"<\*>(?:\s+<\*>)+", "<*>"),
    (r"\s+", " "),
)


def message_template(clean_line: Column) -> Column:
    """``logger - masked text`` for record lines; the masked line for anything else."""
    logger = F.regexp_extract(clean_line, _RECORD_HEAD, 1)
    text = F.when(logger != "", F.regexp_extract(clean_line, _RECORD_HEAD, 2)).otherwise(clean_line)
    for pattern, repl in _MASKS:
        text = F.regexp_replace(text, pattern, repl)
    text = F.trim(text)
    return F.when(logger != "", F.concat(logger, F.lit(" - "), text)).otherwise(text)


def with_templates(lines: DataFrame) -> DataFrame:
    """Record fields plus ``template``, the line with its variable parts masked."""
    recs = O.with_fields(lines)
    return recs.withColumn("template", message_template(F.col("_line")))


def message_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (level, template), with one example line each; level is null for lines that
    are not records (stack frames, blank lines)."""
    recs = with_templates(log_lines(spark, data_dir, ["value"]))
    level = F.when(F.col("is_record"), F.col("level"))
    return recs.groupBy(level.alias("level"), "template").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("value").alias("example"))


def line_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line by how rare its template is among its host's lines.

    ``score = -ln(lines of the host with this template / lines of the host)``;
    a line whose template its host rarely writes scores high.  Counts are
    aggregated per (host, template) and joined back, so a hot host or template
    is counted by partial aggregation and its join split by adaptive skew
    handling rather than buffered in one task.
    """
    recs = with_templates(log_lines(spark, data_dir, ["file_id", "line_no", "host", "value"]))
    recs = recs.select("file_id", "line_no", "host", "template")
    per_template = recs.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n_template"))
    per_template = stored(per_template, "template_counts")
    per_host = per_template.groupBy("host").agg(F.sum("n_template").alias("n_host"))
    scored = recs.join(per_template.join(per_host, on="host"), on=["host", "template"])
    return scored.select("file_id", "line_no", "host", "template",
                         (-F.log(F.col("n_template") / F.col("n_host"))).alias("score"))


def error_count_forecast(spark: SparkSession, data_dir: str, window_days: int = 7,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Forecast the next day's matching ``ERROR`` count per grid interval from the past days.

    Days are the listed ``log_date`` values (days without records count 0).
    ``forecast_n`` is the mean over the last ``window_days`` listed days;
    ``trend_n`` extends a least-squares line over all days by one day
    (never below 0).  ``backtest_mae`` is the held-out accuracy of the
    ``forecast_n`` rule: the mean absolute error of predicting each past day
    from the ``window_days`` listed days before it (null with a single day).
    Lines are counted per shard and interval before the manifest is joined,
    so the join sees few rows; a line delivered twice counts once.
    """
    grid = settings.grid
    lines = log_lines(spark, data_dir, ["file_id", "line_no", "value"])
    per_shard = R.pattern_counts_indexed(lines, settings, by=("file_id",), level="ERROR",
                                         distinct_on=("file_id", "line_no")) \
        .filter(F.col("interval_index").isNotNull())
    files = log_files(spark, data_dir, ["file_id", "log_date"]).filter(F.col("log_date").isNotNull())
    per_day = per_shard.join(files, on="file_id").groupBy("log_date", "interval_index") \
        .agg(F.sum("n").alias("n"))
    days = files.select("log_date").distinct()
    cells = days.withColumn("interval_index", F.explode(F.sequence(F.lit(1), F.lit(grid.n_intervals))))
    dense = cells.join(per_day, on=["log_date", "interval_index"], how="left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    # Every interval has one row per listed day, so the latest day is a window over those rows.
    by_interval = Window.partitionBy("interval_index")
    before = by_interval.orderBy("log_date").rowsBetween(-window_days, -1)
    dense = dense.withColumn("d1", F.max("log_date").over(by_interval)) \
        .withColumn("day", F.unix_date("log_date").cast("double")) \
        .withColumn("predicted", F.avg("n").over(before))
    dense = dense.withColumn("days_back", F.row_number().over(by_interval.orderBy(F.desc("log_date"))))
    recent = F.col("days_back") <= window_days
    fc = dense.groupBy("interval_index", "d1").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.when(recent, F.col("n"))).alias("forecast_n"),
        F.regr_slope("n", "day").alias("slope"), F.regr_intercept("n", "day").alias("intercept"),
        F.max("day").alias("last_day"),
        F.avg(F.abs(F.col("n") - F.col("predicted"))).alias("backtest_mae"))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * (F.col("last_day") + 1), F.col("forecast_n"))
    out = R.with_interval_labels(fc, settings)
    return out.select(F.date_add("d1", 1).alias("forecast_date"), "interval_first", "interval_last",
                      "n_days", "forecast_n", F.greatest(F.lit(0.0), trend).alias("trend_n"), "backtest_mae")
