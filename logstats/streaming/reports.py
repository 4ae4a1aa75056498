"""The reports kept up to date while log lines stream in.

Each job takes the folder the ``log_lines`` Parquet files arrive in and a
work folder holding the stream's checkpoint and its output.  Calling it again
with the same work folder resumes the stream where it stopped: Spark's
checkpoint records which files were read and the aggregation state, so a
restart neither loses nor doubles counts.  The streaming jobs use the very
same expressions as the batch reports, so after the whole table has arrived
they give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import records as O
from logstats.operators import reports as R
from logstats.plans.run_reports import REPORT_ORDER, report_text_lines, write_report_folders
from logstats.plans.shards import MICROS_PER_DAY, malformed_reason
from logstats.session import fresh_path
from logstats.settings import DEFAULT_SETTINGS, REPORT_FOLDERS, ReportSettings
from logstats.sources.tables import log_files
from logstats.sources.text import read_lines
from logstats.streaming.sinks import (
    latest_snapshot_path,
    publish_snapshot,
    read_latest_snapshot,
    read_log_lines_stream,
    run_available,
    snapshot_sink,
)

INTERVAL_SCHEMA = "level string, interval_first string, interval_last string, n bigint"


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return (work_dir or fresh_path(spark, name)).rstrip("/")


def _aggregate_stream(spark: SparkSession, result: DataFrame, work: str, schema: str) -> DataFrame:
    run_available(result.writeStream, f"{work}/checkpoint", sink=snapshot_sink(f"{work}/snapshots"))
    return read_latest_snapshot(spark, f"{work}/snapshots", schema)


def stream_pattern_counts_by_level_interval(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                            settings: ReportSettings = DEFAULT_SETTINGS,
                                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Matching messages per level and interval, maintained as lines stream in."""
    work = _work(spark, work_dir, "stream_interval_counts")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("value")
    return _aggregate_stream(spark, R.pattern_counts(lines, settings), work, INTERVAL_SCHEMA)


def stream_error_counts_by_interval(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                    settings: ReportSettings = DEFAULT_SETTINGS,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Matching ``ERROR`` records per interval, maintained as lines stream in."""
    work = _work(spark, work_dir, "stream_error_counts")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("value")
    return _aggregate_stream(spark, R.error_counts(lines, settings), work, INTERVAL_SCHEMA)


def stream_level_token_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Known level token counts, maintained as lines stream in."""
    work = _work(spark, work_dir, "stream_level_counts")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("value")
    return _aggregate_stream(spark, R.level_token_counts(lines), work, "level string, n bigint")


def stream_longest_match_by_level(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                  settings: ReportSettings = DEFAULT_SETTINGS,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Longest first match per known level, maintained as lines stream in."""
    work = _work(spark, work_dir, "stream_longest_match")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("value")
    return _aggregate_stream(spark, R.longest_match(lines, settings), work,
                             "level string, max_match_length bigint")


def stream_dedup_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass lines on once per (file_id, line_no), the first time they arrive, into an append-only table.

    The set of seen keys lives in the state store and survives restarts; as
    copies may come arbitrarily late, keys are kept for the life of the
    stream (use the RocksDB state store for large key sets).
    """
    work = _work(spark, work_dir, "stream_dedup")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger)
    firsts = lines.dropDuplicates(["file_id", "line_no"])
    run_available(firsts.writeStream, f"{work}/checkpoint", output_mode="append", path=f"{work}/table")
    return spark.read.schema("file_id bigint, line_no bigint, host string, value string").parquet(f"{work}/table")


def stream_quarantine_malformed_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                      settings: ReportSettings = DEFAULT_SETTINGS,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append unreadable lines (``short`` or ``bad_time``) to their own table as they stream in."""
    work = _work(spark, work_dir, "stream_quarantine")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger)
    bad = malformed_reason(R.report_fields(lines, settings.pattern))
    bad = bad.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "value", "reason")
    run_available(bad.writeStream, f"{work}/checkpoint", output_mode="append", path=f"{work}/table")
    return spark.read.schema("file_id bigint, line_no bigint, value string, reason string").parquet(f"{work}/table")


def _reports_sink(root: str, settings: ReportSettings):
    def sink(summary: DataFrame, batch_id: int) -> None:
        spark = summary.sparkSession
        summary = summary.persist()
        try:
            texts = report_text_lines(R.reports_from_summary(summary, settings))
            folders = {REPORT_FOLDERS[name]: texts[name] for name in REPORT_ORDER}
            publish_snapshot(spark, root, batch_id,
                             lambda path: write_report_folders(spark, folders, path, settings.num_output_files))
        finally:
            summary.unpersist()
    return sink


def stream_run_all_reports(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           settings: ReportSettings = DEFAULT_SETTINGS,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """All four reports from one stream of lines, rewritten as a complete snapshot after every batch.

    One streaming aggregation keeps the shared report summary (grouped by
    level and interval) in the state store; each batch derives the four
    reports from it and publishes them together under ``snapshots/``.
    Returns the newest snapshot's lines as (report, line).
    """
    work = _work(spark, work_dir, "stream_reports")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("value")
    summary = R.report_summary(lines, settings)
    run_available(summary.writeStream, f"{work}/checkpoint", sink=_reports_sink(f"{work}/snapshots", settings))
    latest = latest_snapshot_path(spark, f"{work}/snapshots")
    if latest is None:
        return spark.createDataFrame([], "report string, line string")
    parts = [read_lines(spark, f"{latest}/{folder}").select(F.lit(folder).alias("report"),
                                                            F.col("value").alias("line"))
             for folder in REPORT_FOLDERS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def start_report_stream(spark: SparkSession, data_dir: str, work_dir: str,
                        settings: ReportSettings = DEFAULT_SETTINGS, processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None):
    """Keep the four reports current from a folder that keeps receiving ``log_lines`` files.

    Starts a long-running stream with a processing-time trigger and returns
    its ``StreamingQuery``; each micro-batch publishes a complete snapshot of
    the four report folders under ``work_dir/snapshots``.  Stopping and
    starting again with the same ``work_dir`` resumes where it stopped.
    """
    work = work_dir.rstrip("/")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("value")
    summary = R.report_summary(lines, settings)
    return summary.writeStream.outputMode("complete").option("checkpointLocation", f"{work}/checkpoint") \
        .trigger(processingTime=processing_time) \
        .foreachBatch(_reports_sink(f"{work}/snapshots", settings)).start()


def stream_error_counts_by_event_window(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                        window: str = "1 hour", delay: str = "2 days",
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """``ERROR`` records per host in event-time windows, closed by a watermark.

    Each line's event time is its shard's ``log_date`` (from the manifest, a
    static table joined to the stream) plus its time of day.  A window is
    written once the watermark (latest event time seen minus ``delay``) has
    passed its end; lines arriving after that are dropped.  The default delay
    keeps every window open for shards that arrive up to two days after the
    start of their day, in order of arrival.  Output is an
    append-only Parquet table of (window_start, window_end, host, n).
    """
    work = _work(spark, work_dir, "stream_event_windows")
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger).select("file_id", "host", "value")
    recs = O.parse_time_of_day(lines).filter((F.col("level") == "ERROR") & F.col("time_ns").isNotNull())
    days = log_files(spark, data_dir, ["file_id", "log_date"]).filter(F.col("log_date").isNotNull())
    timed = recs.join(days, on="file_id", how="inner")
    micros = F.unix_date("log_date").cast("long") * MICROS_PER_DAY + LF.times.idiv(F.col("time_ns"), F.lit(1000))
    timed = timed.withColumn("ts", F.timestamp_micros(micros)).withWatermark("ts", delay)
    counts = timed.groupBy(F.window("ts", window).alias("w"), "host").agg(F.count(F.lit(1)).alias("n"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "host", "n")
    run_available(out.writeStream, f"{work}/checkpoint", output_mode="append", path=f"{work}/table")
    return spark.read.schema("window_start timestamp, window_end timestamp, host string, n bigint") \
        .parquet(f"{work}/table")
