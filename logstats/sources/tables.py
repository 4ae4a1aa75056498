"""Readers for the log tables stored as Parquet under one folder.

* ``log_lines``: one row per collected text line (file_id, line_no, host, value).
* ``log_files``: the shard manifest (file_id, host, service, path, log_date, arrived_at).
* ``run_settings``: raw settings blocks as people wrote them.

Readers select columns explicitly so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES_SCHEMA = "file_id bigint, line_no bigint, host string, value string"
LOG_FILES_SCHEMA = ("file_id bigint, host string, service string, path string, "
                    "log_date date, arrived_at timestamp")
RUN_SETTINGS_SCHEMA = ("setting_id int, start_time string, end_time string, interval_minutes string, "
                       "pattern string, num_output_files string")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def log_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "log_lines", columns or ["file_id", "line_no", "host", "value"])


def log_files(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "log_files",
                      columns or ["file_id", "host", "service", "path", "log_date", "arrived_at"])


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_settings",
                      ["setting_id", "start_time", "end_time", "interval_minutes", "pattern", "num_output_files"])
