"""Every table job by name, and a command line to run one and save its result.

    python -m logstats list
    python -m logstats run pattern_counts_by_level_interval --data-dir /data/logs --output /data/out/a

A job reads ``log_lines``, ``log_files`` and ``run_settings`` (Parquet) from
the data folder; its result is saved as Parquet (or CSV) at the output path,
which must not exist.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logstats.plans import (
    changes,
    incidents,
    incremental,
    interval_analytics,
    level_analytics,
    mining,
    record_steps,
    reports,
    rewrites,
    run_reports,
    search,
    settings_reports,
    shards,
    sketches,
)
from logstats.session import get_session
from logstats.streaming import incidents as stream_incidents
from logstats.streaming import reports as streaming

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "pattern_counts_by_level_interval": reports.pattern_counts_by_level_interval,
    "error_counts_by_interval": reports.error_counts_by_interval,
    "level_token_counts": reports.level_token_counts,
    "longest_match_by_level": reports.longest_match_by_level,
    "record_counts_by_level_interval": reports.record_counts_by_level_interval,
    "error_counts_by_host_interval": reports.error_counts_by_host_interval,
    "level_token_counts_by_host": reports.level_token_counts_by_host,
    "pattern_counts_without_redeliveries": reports.pattern_counts_without_redeliveries,
    "parse_log_records": record_steps.parse_log_records,
    "explode_level_tokens": record_steps.explode_level_tokens,
    "filter_pattern": record_steps.filter_pattern,
    "filter_level": record_steps.filter_level,
    "filter_known_levels": record_steps.filter_known_levels,
    "extract_first_match": record_steps.extract_first_match,
    "parse_time_of_day": record_steps.parse_time_of_day,
    "assign_time_interval": record_steps.assign_time_interval,
    "out_of_bounds_records": record_steps.out_of_bounds_records,
    "all_matches_in_message": record_steps.all_matches_in_message,
    "format_report_key": record_steps.format_report_key,
    "match_length_histogram": level_analytics.match_length_histogram,
    "top_longest_matches": level_analytics.top_longest_matches,
    "matches_outside_message": level_analytics.matches_outside_message,
    "unknown_level_records": level_analytics.unknown_level_records,
    "first_and_last_match_by_level": level_analytics.first_and_last_match_by_level,
    "approx_distinct_messages_by_level": level_analytics.approx_distinct_messages_by_level,
    "approx_match_length_quantiles": level_analytics.approx_match_length_quantiles,
    "message_frequency_top_k": level_analytics.message_frequency_top_k,
    "stratified_sample_by_level": level_analytics.stratified_sample_by_level,
    "out_of_bounds_summary": interval_analytics.out_of_bounds_summary,
    "dense_pattern_counts": interval_analytics.dense_pattern_counts,
    "pattern_counts_rollup": interval_analytics.pattern_counts_rollup,
    "cumulative_errors_by_interval": interval_analytics.cumulative_errors_by_interval,
    "busiest_error_intervals": interval_analytics.busiest_error_intervals,
    "pattern_match_rate_by_interval": interval_analytics.pattern_match_rate_by_interval,
    "dedup_redelivered_lines": shards.dedup_redelivered_lines,
    "lines_without_manifest": shards.lines_without_manifest,
    "line_timestamps": shards.line_timestamps,
    "pattern_counts_by_day_level_interval": shards.pattern_counts_by_day_level_interval,
    "longest_match_by_level_and_day": shards.longest_match_by_level_and_day,
    "late_arriving_files": shards.late_arriving_files,
    "shard_health_summary": shards.shard_health_summary,
    "out_of_order_lines": shards.out_of_order_lines,
    "level_transitions_by_file": shards.level_transitions_by_file,
    "stack_trace_blocks": shards.stack_trace_blocks,
    "error_spike_hours": shards.error_spike_hours,
    "validate_file_manifest": shards.validate_file_manifest,
    "late_file_restatement": shards.late_file_restatement,
    "quarantine_malformed_lines": shards.quarantine_malformed_lines,
    "pattern_counts_by_service_interval": shards.pattern_counts_by_service_interval,
    "error_share_by_host_day": shards.error_share_by_host_day,
    "run_all_reports": run_reports.run_all_reports,
    "read_report_text": run_reports.read_report_text_job,
    "write_report_text": run_reports.write_report_text,
    "partition_sorted_report": run_reports.partition_sorted_report,
    "shard_log_lines": run_reports.shard_log_lines,
    "validate_report_settings": settings_reports.validate_report_settings,
    "reports_for_each_setting": settings_reports.reports_for_each_setting,
    "stream_pattern_counts_by_level_interval": streaming.stream_pattern_counts_by_level_interval,
    "stream_error_counts_by_interval": streaming.stream_error_counts_by_interval,
    "stream_level_token_counts": streaming.stream_level_token_counts,
    "stream_longest_match_by_level": streaming.stream_longest_match_by_level,
    "stream_dedup_lines": streaming.stream_dedup_lines,
    "stream_quarantine_malformed_lines": streaming.stream_quarantine_malformed_lines,
    "stream_run_all_reports": streaming.stream_run_all_reports,
    "stream_error_counts_by_event_window": streaming.stream_error_counts_by_event_window,
    "incremental_file_ingest": incremental.incremental_file_ingest,
    "merge_new_files_into_counts": incremental.merge_new_files_into_counts,
    "message_template_mining": mining.message_template_mining,
    "line_anomaly_scoring": mining.line_anomaly_scoring,
    "error_count_forecast": mining.error_count_forecast,
    "build_log_records_table": rewrites.build_log_records_table,
    "merge_service_timelines": rewrites.merge_service_timelines,
    "redact_log_lines": rewrites.redact_log_lines,
    "crash_groups": incidents.crash_groups,
    "error_incidents": incidents.error_incidents,
    "error_cascades_between_services": incidents.error_cascades_between_services,
    "state_at_error": incidents.state_at_error,
    "error_rate_change_points": changes.error_rate_change_points,
    "search_log_lines": search.search_log_lines,
    "distinct_messages_in_period": sketches.distinct_messages_in_period,
    "stream_error_incidents": stream_incidents.stream_error_incidents,
    "stream_error_cascades": stream_incidents.stream_error_cascades,
}


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: list the jobs, or run one and save its result."""
    parser = argparse.ArgumentParser(prog="python -m logstats", description="Run a log analytics job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and save its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data-dir", required=True, help="folder holding the Parquet log tables")
    run.add_argument("--output", required=True, help="where to save the result; must not exist")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = get_session(f"logstats-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    writer = result.write
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
