"""Restartable jobs: streams stopped and resumed, and incremental batches, end where a full run ends."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from logstats.plans import incremental, reports, shards
from logstats.sources import fs
from logstats.streaming import reports as streaming
from tests.conftest import rows_of


def _stage_parts(src_dir: str, dst: str, parts: int) -> list[str]:
    """Split log_lines into several Parquet files, returned in the order they should arrive."""
    table = pq.read_table(f"{src_dir}/log_lines.parquet")
    n = table.num_rows
    names = []
    for i in range(parts):
        name = f"{dst}/log_lines_{i:03d}.parquet"
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), name)
        names.append(name)
    return names


def test_event_windows_close_behind_the_watermark(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    out = streaming.stream_error_counts_by_event_window(spark, small_dir, str(tmp_path / "w"), delay="2 hours")
    lines = shards.line_timestamps(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    # every delivered row counts (the stream does not remove copies), so rebuild from all rows
    timed = raw.join(lines.select("file_id", "line_no", "ts", "level"), ["file_id", "line_no"]) \
        .filter(F.col("level") == "ERROR")
    horizon = timed.agg(F.max("ts")).first()[0]
    expected = timed.groupBy(F.window("ts", "1 hour").alias("w"), "host").count() \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "host",
                F.col("count").alias("n"))
    got = rows_of(out)
    closed = rows_of(expected.filter(F.col("window_end") <= F.lit(horizon) - F.expr("INTERVAL 2 HOURS")))
    assert closed and all(got[k] == v for k, v in closed.items())
    assert set(got) <= set(rows_of(expected))


def test_incremental_restarts(spark, odd_dir, scratch):
    first = incremental.incremental_file_ingest(spark, odd_dir, scratch, files_per_batch=4, max_batches=2)
    assert first.count() > 0
    resumed = incremental.incremental_file_ingest(spark, odd_dir, scratch, files_per_batch=4)
    assert rows_of(resumed) == rows_of(incremental.incremental_file_ingest(spark, odd_dir))
    merged_dir = scratch + "-counts"
    incremental.merge_new_files_into_counts(spark, odd_dir, merged_dir, files_per_batch=3, max_batches=3)
    again = incremental.merge_new_files_into_counts(spark, odd_dir, merged_dir, files_per_batch=3)
    assert rows_of(again) == rows_of(incremental.merge_new_files_into_counts(spark, odd_dir))
    # a finished run has nothing left to do and keeps its result
    assert rows_of(incremental.merge_new_files_into_counts(spark, odd_dir, merged_dir)) == rows_of(again)


def test_error_and_longest_match_streams_resume(spark, small_dir, tmp_path):
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    work = str(tmp_path / "work")
    for part in (0, 1):
        _stage_parts(small_dir, str(tmp_path), 2)
        name = f"log_lines_{part:03d}.parquet"
        (tmp_path / name).rename(arrivals / name)
        errors = streaming.stream_error_counts_by_interval(spark, str(arrivals), work + "-errors")
        longest = streaming.stream_longest_match_by_level(spark, str(arrivals), work + "-longest")
    assert rows_of(errors) == rows_of(reports.error_counts_by_interval(spark, small_dir))
    assert rows_of(longest) == rows_of(reports.longest_match_by_level(spark, small_dir))


def test_event_windows_wait_for_shards_that_are_on_time(spark, tmp_path):
    """Shards made up for the test arrive one by one, up to two days after their day began."""
    days = [dt.date(2026, 2, 1) + dt.timedelta(days=i) for i in range(6)]
    files, arrivals = [], []
    for i, day in enumerate(days):
        for late in (25, 47):
            files.append((10 * i + late, "h", "s", "p", day, dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=late)))
    spark.createDataFrame(files, "file_id long, host string, service string, path string, log_date date, arrived_at timestamp") \
        .write.parquet(f"{tmp_path}/log_files.parquet")
    for n, (file_id, *_) in enumerate(sorted(files, key=lambda f: f[5])):
        lines = [(file_id, k, "h", f"{hour:02d}:30 [t] ERROR a - b") for k, hour in enumerate((0, 12, 23))]
        table = pa.Table.from_pylist([dict(zip(("file_id", "line_no", "host", "value"), row, strict=True)) for row in lines])
        path = tmp_path / f"log_lines_{n:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        arrivals.append(path)
    got = streaming.stream_error_counts_by_event_window(spark, str(tmp_path), max_files_per_trigger=1).collect()
    closed = days[-1] - dt.timedelta(days=2)
    assert {r.n for r in got} == {2}
    assert {r.window_start.date() for r in got} == {d for d in days if d <= closed}
