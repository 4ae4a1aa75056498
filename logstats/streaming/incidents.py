"""Failures as they happen: incidents of a service, and errors that spread from one service to another.

Both streams give each ``ERROR`` record the time of its shard's day and let a
watermark run ``delay`` behind the newest one.  A result is written once the
watermark has passed it, so it never changes afterwards; errors that arrive
later than that are dropped.  A line delivered twice within the delay counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import records as O
from logstats.plans.incidents import ERRORS_SQL
from logstats.plans.shards import MICROS_PER_DAY
from logstats.session import fresh_path
from logstats.sources.tables import log_files
from logstats.streaming.sinks import read_log_lines_stream, run_available


def timed_errors_stream(spark: SparkSession, data_dir: str, delay: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``ERROR`` records with ``service``, ``host`` and ``ts``, which carries a watermark; undated shards are left out."""
    lines = read_log_lines_stream(spark, data_dir, max_files_per_trigger)
    recs = O.parse_time_of_day(lines).filter((F.col("level") == "ERROR") & F.col("time_ns").isNotNull())
    files = log_files(spark, data_dir, ["file_id", "log_date", "service"]).filter(F.col("log_date").isNotNull())
    micros = F.unix_date("log_date").cast("long") * MICROS_PER_DAY + LF.times.idiv(F.col("time_ns"), F.lit(1000))
    timed = recs.select("file_id", "line_no", "host", "time_ns").join(files, "file_id").withColumn("ts", F.timestamp_micros(micros))
    return timed.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["file_id", "line_no"]).select("service", "host", "ts")


def stream_error_incidents(spark: SparkSession, data_dir: str, work_dir: str | None = None, quiet_seconds: int = 300,
                           delay: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents of each service, runs of errors that quiet periods part, written when they are over.

    An error more than ``quiet_seconds`` after the one before begins a new
    incident.  ``n_hosts`` is an estimate, exact for the few hosts of most
    incidents.
    """
    work = (work_dir or fresh_path(spark, "stream_incidents")).rstrip("/")
    errors = timed_errors_stream(spark, data_dir, delay, max_files_per_trigger)
    incident = F.session_window("ts", f"{quiet_seconds} seconds")
    found = errors.groupBy(incident, "service").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("n_errors"),
        F.approx_count_distinct("host").alias("n_hosts")).select("service", "started_at", "ended_at", "n_errors", "n_hosts")
    run_available(found.writeStream, f"{work}/checkpoint", output_mode="append", path=f"{work}/table")
    return spark.read.schema(found.schema).parquet(f"{work}/table")


def _bursts(spark: SparkSession, data_dir: str, delay: str, burst_seconds: int, max_files_per_trigger: int | None) -> DataFrame:
    errors = timed_errors_stream(spark, data_dir, delay, max_files_per_trigger).filter(F.col("service").isNotNull())
    counted = errors.groupBy(F.window("ts", f"{burst_seconds} seconds"), "service").agg(
        F.min("ts").alias("started_at"), F.count(F.lit(1)).alias("n_errors"))
    return counted.select(F.window_time("window").alias("closed"), "service", "started_at", "n_errors")


def stream_error_cascades(spark: SparkSession, data_dir: str, work_dir: str | None = None, reach_seconds: int = 60,
                          burst_seconds: int = 10, delay: str = "2 days", max_files_per_trigger: int | None = None) -> DataFrame:
    """Errors of one service that errors of another follow within ``reach_seconds``.

    The errors of a service in the same ``burst_seconds`` form a burst, so
    that a storm of errors meets others once and not error by error.  Two
    streams of bursts are joined on the time between them; each keeps only
    bursts that may still find a partner.  Returns (``service``,
    ``started_at``, ``n_errors``, and ``other_service``, ``other_started_at``,
    ``other_n_errors`` of the burst that began later).
    """
    work = (work_dir or fresh_path(spark, "stream_cascades")).rstrip("/")
    first = _bursts(spark, data_dir, delay, burst_seconds, max_files_per_trigger)
    then = _bursts(spark, data_dir, delay, burst_seconds, max_files_per_trigger)
    then = then.select(*[F.col(c).alias(f"other_{c}") for c in then.columns])
    # Streams join on equal values: the stretch of time in which the later burst began, this one or the next.
    stretch = LF.times.idiv(F.unix_micros("started_at"), F.lit(reach_seconds * 1_000_000))
    first = first.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    then = then.withColumn("other_stretch", LF.times.idiv(F.unix_micros("other_started_at"), F.lit(reach_seconds * 1_000_000)))
    reach = F.expr(f"interval {reach_seconds} seconds")
    slack = F.expr(f"interval {reach_seconds + burst_seconds} seconds")
    spread = first.join(then, (F.col("stretch") == F.col("other_stretch")) & (F.col("service") != F.col("other_service"))
                        & (F.col("other_started_at") > F.col("started_at")) & (F.col("other_started_at") <= F.col("started_at") + reach)
                        & (F.col("other_closed") >= F.col("closed")) & (F.col("other_closed") <= F.col("closed") + slack))
    spread = spread.select("service", "started_at", "n_errors", "other_service", "other_started_at", "other_n_errors")
    run_available(spread.writeStream, f"{work}/checkpoint", output_mode="append", path=f"{work}/table")
    return spark.read.schema(spread.schema).parquet(f"{work}/table")


#: Time, in microseconds, up to which results are final once all lines have arrived at once.
_CLOSED_SQL = "(SELECT max(moment) // 1000 * 1000 - 172800000000 FROM errors)"

STREAM_ERROR_INCIDENTS_SQL = ERRORS_SQL + f""",
gaps AS (SELECT *, moment - lag(moment) OVER (PARTITION BY service ORDER BY moment) AS gap FROM errors),
numbered AS (
  SELECT *, sum(CASE WHEN gap > 300000000 THEN 1 ELSE 0 END) OVER (PARTITION BY service ORDER BY moment RANGE UNBOUNDED PRECEDING) AS k FROM gaps)
SELECT service, make_timestamp(min(moment)) AS started_at, make_timestamp(max(moment)) AS ended_at, count(*) AS n_errors,
       count(DISTINCT host) AS n_hosts
FROM numbered GROUP BY service, k HAVING max(moment) + 300000000 <= {_CLOSED_SQL}
"""

STREAM_ERROR_CASCADES_SQL = ERRORS_SQL + f""",
bursts AS (
  SELECT service, min(moment) AS began, count(*) AS n FROM errors WHERE service IS NOT NULL
  GROUP BY service, moment // 10000000 HAVING (min(moment) // 10000000 + 1) * 10000000 <= {_CLOSED_SQL})
SELECT a.service, make_timestamp(a.began) AS started_at, a.n AS n_errors, b.service AS other_service,
       make_timestamp(b.began) AS other_started_at, b.n AS other_n_errors
FROM bursts a JOIN bursts b ON a.service <> b.service AND b.began > a.began AND b.began <= a.began + 60000000
"""
