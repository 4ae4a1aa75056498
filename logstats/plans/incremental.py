"""Incremental processing of shards in arrival order, restartable at any point.

Both jobs take shards from the manifest in ``arrived_at`` order (ties by
``file_id``), all that wait or a batch at a time, and keep their progress next to their
output, so a stopped job called again with the same work folder continues
where it stopped without losing or repeating a shard:

* ``incremental_file_ingest`` appends each batch's lines to an append-only
  lines table;
* ``merge_new_files_into_counts`` merges each batch's interval match counts
  into a stored counts table, keyed by level and interval.

Every unit of work is written to a hidden attempt folder, moved into place and
marked finished last, so only marked folders count.  Lines of shards
missing from the manifest are left out; a shard's re-delivered copies count
once.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators import reports as R
from logstats.plans.shards import without_redeliveries
from logstats.plans.sql_common import FIRST_LABEL_SQL, LAST_LABEL_SQL, PARSED_LINES_SQL
from logstats.session import fresh_path
from logstats.settings import DEFAULT_SETTINGS, ReportSettings
from logstats.sources import fs
from logstats.sources.tables import log_files, log_lines

_BATCH = "batch_id="

log = logging.getLogger(__name__)


def committed_ids(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished batches under ``root``, in order."""
    return sorted(int(n[len(_BATCH):]) for n in fs.list_names(spark, root)
                  if n.startswith(_BATCH) and fs.is_complete(spark, f"{root}/{n}"))


def read_committed(spark: SparkSession, root: str, ids: list[int], part: str = "") -> DataFrame:
    """The rows of the batches ``ids``, or of the table ``part`` (with a leading slash) of each."""
    return spark.read.parquet(*[f"{root}/{_BATCH}{i}{part}" for i in ids])


def commit_batch(spark: SparkSession, root: str, batch_id: int, write) -> None:
    """Let ``write`` fill an attempt folder, then put it in place as the finished batch ``batch_id``."""
    attempt = f"{root}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
    write(attempt)
    fs.publish(spark, attempt, f"{root}/{_BATCH}{batch_id}")


def _next_shards(files: DataFrame, done: DataFrame | None, batch_size: int | None) -> DataFrame:
    """The next ``batch_size`` shards in order of arrival, or all that are left."""
    todo = files if done is None else files.join(done, on="file_id", how="left_anti")
    return (todo.orderBy("arrived_at", "file_id").limit(batch_size) if batch_size else todo).select("file_id")


def ingest_new_files(spark: SparkSession, lines: DataFrame, files: DataFrame, work_dir: str,
                     files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Append lines of not yet ingested shards to ``work_dir/lines``; return the whole lines table.

    ``work_dir/plans/batch_id=N`` lists the shards of batch N and is committed
    before the batch's lines; a restart first completes planned batches whose
    lines are missing, then plans new ones.
    """
    plans, target = f"{work_dir}/plans", f"{work_dir}/lines"
    listed = files.select("file_id", "host", "log_date", "arrived_at")
    done_batches = 0
    while max_batches is None or done_batches < max_batches:
        planned = committed_ids(spark, plans)
        written = set(committed_ids(spark, target))
        pending = [b for b in planned if b not in written]
        if pending:
            batch_id = pending[0]
        else:
            done = read_committed(spark, plans, planned).select("file_id") if planned else None
            shards = _next_shards(listed, done, files_per_batch)
            if shards.isEmpty():
                break
            batch_id = (planned[-1] + 1) if planned else 0
            commit_batch(spark, plans, batch_id, lambda path: fs.write_unmarked(shards, path))
            log.info("planned ingest batch %d under %s", batch_id, plans)
        shard_ids = spark.read.parquet(f"{plans}/{_BATCH}{batch_id}")
        batch_lines = lines.select("file_id", "line_no", "host", "value") \
            .join(shard_ids, on="file_id", how="left_semi")
        batch = without_redeliveries(batch_lines).join(listed.drop("host"), on="file_id", how="inner")
        commit_batch(spark, target, batch_id, lambda path: fs.write_unmarked(batch.select(
            "file_id", "line_no", "host", "value", "log_date", "arrived_at"), path))
        done_batches += 1
    schema = "file_id bigint, line_no bigint, host string, value string, log_date date, arrived_at timestamp"
    written = committed_ids(spark, target)
    if not written:
        return spark.createDataFrame([], schema)
    return read_committed(spark, target, written).select("file_id", "line_no", "host", "value", "log_date", "arrived_at")


def incremental_file_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Ingest every listed shard of ``log_lines`` in arrival order into an append-only lines table."""
    work = (work_dir or fresh_path(spark, "ingest")).rstrip("/")
    return ingest_new_files(spark, log_lines(spark, data_dir), log_files(spark, data_dir), work,
                            files_per_batch, max_batches)


def merge_counts(spark: SparkSession, lines: DataFrame, files: DataFrame, work_dir: str,
                 settings: ReportSettings = DEFAULT_SETTINGS, files_per_batch: int | None = None,
                 max_batches: int | None = None) -> DataFrame:
    """Merge interval match counts of newly arrived shards into ``work_dir/versions``; return the counts.

    Version N holds the full counts table after merging batch N and the list
    of shards merged in it, committed together; the newest version is the
    current table.
    """
    root = f"{work_dir}/versions"
    listed = files.select("file_id", "arrived_at")
    done_batches = 0
    while max_batches is None or done_batches < max_batches:
        versions = committed_ids(spark, root)
        done = read_committed(spark, root, versions, "/files") if versions else None
        shards = _next_shards(listed, done, files_per_batch)
        if shards.isEmpty():
            break
        batch_lines = lines.select("file_id", "line_no", "value").join(shards, on="file_id", how="left_semi")
        fresh = R.pattern_counts_indexed(batch_lines, settings, distinct_on=("file_id", "line_no"))
        if versions:
            old = spark.read.parquet(f"{root}/{_BATCH}{versions[-1]}/counts")
            keys = (old["level"] == fresh["level"]) & old["interval_index"].eqNullSafe(fresh["interval_index"])
            merged = old.join(fresh, keys, "full_outer").select(
                F.coalesce(old["level"], fresh["level"]).alias("level"),
                F.coalesce(old["interval_index"], fresh["interval_index"]).alias("interval_index"),
                (F.coalesce(old["n"], F.lit(0)) + F.coalesce(fresh["n"], F.lit(0))).cast("long").alias("n"))
        else:
            merged = fresh.select("level", "interval_index", F.col("n").cast("long"))
        batch_id = (versions[-1] + 1) if versions else 0

        def write(path: str, merged=merged, shards=shards) -> None:
            shards.write.parquet(f"{path}/files")
            merged.write.parquet(f"{path}/counts")
        commit_batch(spark, root, batch_id, write)
        log.info("merged counts version %d under %s", batch_id, root)
        done_batches += 1
    versions = committed_ids(spark, root)
    if not versions:
        return spark.createDataFrame([], "level string, interval_first string, interval_last string, n bigint")
    counts = spark.read.parquet(f"{root}/{_BATCH}{versions[-1]}/counts")
    return R.with_interval_labels(counts, settings).select("level", "interval_first", "interval_last", "n")


def merge_new_files_into_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                files_per_batch: int | None = None, max_batches: int | None = None,
                                settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keep the interval match counts of all listed shards current, merging shards as they arrive."""
    work = (work_dir or fresh_path(spark, "merged_counts")).rstrip("/")
    return merge_counts(spark, log_lines(spark, data_dir, ["file_id", "line_no", "value"]),
                        log_files(spark, data_dir, ["file_id", "arrived_at"]), work, settings,
                        files_per_batch, max_batches)


INCREMENTAL_FILE_INGEST_SQL = """
SELECT DISTINCT l.file_id, l.line_no, l.host, l.value, f.log_date, f.arrived_at AT TIME ZONE 'UTC' AS arrived_at
FROM log_lines l JOIN log_files f ON l.file_id = f.file_id
"""


def _merged_counts_sql() -> str:
    source = ("FROM (SELECT DISTINCT ON (file_id, line_no) * FROM log_lines "
              "WHERE file_id IN (SELECT file_id FROM log_files))")
    return PARSED_LINES_SQL.replace("FROM log_lines", source) + f"""
SELECT level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, count(*) AS n
FROM parsed WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY level, k
"""


MERGE_NEW_FILES_INTO_COUNTS_SQL = _merged_counts_sql()
