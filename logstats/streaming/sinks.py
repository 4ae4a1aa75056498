"""Streaming sources and restart-safe sinks.

Aggregated streams run in ``complete`` mode: Spark keeps the aggregation state
in its checkpointed state store, and each micro-batch hands the whole current
result to :func:`snapshot_sink`, which publishes it as a new snapshot folder.
A snapshot is written to a hidden attempt folder, moved into place and marked
finished last, and a batch id that has a finished snapshot is skipped, so a
replayed batch after a restart neither loses nor doubles anything.
Row-level streams use Spark's file sink, which is exactly-once by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logstats.sources import fs
from logstats.sources.tables import LOG_LINES_SCHEMA

SNAPSHOT_PREFIX = "batch_id="


def read_log_lines_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          name: str = "log_lines") -> DataFrame:
    """Stream table ``name`` under ``data_dir`` as its Parquet files appear: single files or folders of part files."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def _snapshot_name(batch_id: int) -> str:
    return f"{SNAPSHOT_PREFIX}{batch_id:012d}"


def publish_snapshot(spark: SparkSession, root: str, batch_id: int,
                     write: Callable[[str], None]) -> None:
    """Run ``write(folder)`` into a fresh attempt folder and publish it as the snapshot of ``batch_id``."""
    final = f"{root}/{_snapshot_name(batch_id)}"
    if fs.is_complete(spark, final):
        return
    attempt = f"{root}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
    write(attempt)
    fs.publish(spark, attempt, final)


def snapshot_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each complete result as a Parquet snapshot under ``root``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch.sparkSession, root, batch_id, lambda path: fs.write_unmarked(batch, path))
    return sink


def latest_snapshot_path(spark: SparkSession, root: str) -> str | None:
    names = [n for n in fs.list_names(spark, root) if n.startswith(SNAPSHOT_PREFIX)]
    return next((f"{root}/{n}" for n in reversed(names) if fs.is_complete(spark, f"{root}/{n}")), None)


def read_latest_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest published snapshot under ``root``; an empty frame before the first one."""
    path = latest_snapshot_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def run_available(query_writer, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "complete", path: str | None = None, fmt: str = "parquet"):
    """Start a stream that processes everything available now, then stops; block until it does."""
    w = query_writer.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if sink is not None:
        q = w.foreachBatch(sink).start()
    else:
        q = w.format(fmt).start(path)
    q.awaitTermination()
    return q
