"""Distinct messages of any range of days, from daily sketches that merge.

Each day's messages are kept as one small sketch per level.  Sketches of any
days merge into the sketch of all their messages, so a question about a
quarter reads some hundred sketches and no lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators import records as O
from logstats.plans.incremental import commit_batch, committed_ids, read_committed
from logstats.session import fresh_path, stored
from logstats.sources.tables import log_files, log_lines

#: Logarithm of a sketch's registers: 16 KB at most, and a standard error under 1%.
SKETCH_SIZE = 14


def sketch_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, sketch_dir: str) -> None:
    """Add a sketch per day and known level of the listed shards that ``sketch_dir`` lacks, as one batch.

    A shard that arrives late adds a sketch to its own day; copies of lines
    change nothing.  Shards without a day wait until they have one.
    """
    batches = committed_ids(spark, sketch_dir)
    new = files.select("file_id", "log_date").filter(F.col("log_date").isNotNull())
    if batches:
        new = new.join(read_committed(spark, sketch_dir, batches, "/files"), "file_id", "left_anti")
    new = stored(new, "shards_to_sketch")
    if new.isEmpty():
        return
    recs = O.filter_known_levels(lines.select("file_id", "value")).select("file_id", "level", "message")
    sketches = recs.join(new, "file_id").groupBy("log_date", "level").agg(F.hll_sketch_agg("message", SKETCH_SIZE).alias("sketch"))

    def write(path: str) -> None:
        sketches.write.parquet(f"{path}/sketches")
        new.select("file_id").write.parquet(f"{path}/files")

    commit_batch(spark, sketch_dir, batches[-1] + 1 if batches else 0, write)


def distinct_messages_in_period(spark: SparkSession, data_dir: str, first_day: dt.date | None = None,
                                last_day: dt.date | None = None, sketch_dir: str | None = None) -> DataFrame:
    """Estimate how many distinct messages each known level has from ``first_day`` to ``last_day`` (default: all days).

    ``sketch_dir`` keeps the daily sketches for later questions; shards that
    it lacks are sketched first.  Returns (``level``, ``first_day``,
    ``last_day``, ``n_days``: days with such records, ``n_distinct``).
    """
    root = (sketch_dir or fresh_path(spark, "message_sketches")).rstrip("/")
    sketch_new_files(spark, log_lines(spark, data_dir, ["file_id", "value"]), log_files(spark, data_dir, ["file_id", "log_date"]), root)
    batches = committed_ids(spark, root)
    if not batches:
        return spark.createDataFrame([], "level string, first_day date, last_day date, n_days bigint, n_distinct bigint")
    days = read_committed(spark, root, batches, "/sketches")
    days = days.filter(F.col("log_date") >= first_day) if first_day else days
    days = days.filter(F.col("log_date") <= last_day) if last_day else days
    return days.groupBy("level").agg(
        F.min("log_date").alias("first_day"), F.max("log_date").alias("last_day"), F.count_distinct("log_date").alias("n_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"))
