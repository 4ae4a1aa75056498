"""Failures over time: repeated crashes, incidents of a service, and errors that spread between services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import records as O
from logstats.operators.sequence import distinct_lines_in_blocks, running_max
from logstats.plans.shards import MICROS_PER_DAY, distinct_lines
from logstats.session import stored
from logstats.sources.tables import log_files, log_lines

MICROS_PER_HOUR = MICROS_PER_DAY // 24


def crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stack traces by exceptions and call path: how often each occurs, on how many hosts and on which days.

    A trace is an unbroken run of frame (``at ...``) and cause (``Caused
    by: ...``) lines of a shard.  Its signature leaves out what follows the
    first parenthesis of a frame and the messages of causes.
    """
    lines = log_lines(spark, data_dir)
    text = F.ltrim(LF.lines.clean_line(F.col("value")), F.lit(" \t"))
    frame, cause = text.startswith("at "), text.startswith("Caused by: ")
    exception = F.substring_index(F.substr(text, F.lit(len("Caused by: ") + 1)), ":", 1)
    part = F.when(frame, F.substring_index(text, "(", 1)).when(cause, F.concat(F.lit("Caused by: "), exception))
    traced = lines.select("file_id", "line_no", "host", part.alias("part")).filter(F.col("part").isNotNull())
    blocked = stored(distinct_lines_in_blocks(traced), "trace_lines")
    follows = blocked.select("file_id", (F.col("line_no") + 1).alias("line_no"), F.lit(True).alias("follows"))
    starts = blocked.join(follows, ["file_id", "line_no"], "left")
    runs = running_max(starts, F.when(F.col("follows").isNull(), F.col("line_no")), "start", inclusive=True)
    traces = runs.groupBy("file_id", "start").agg(F.sort_array(F.collect_list(F.struct("line_no", "part"))).alias("parts"),
                                                  F.collect_set("host").alias("hosts"))
    days = log_files(spark, data_dir, ["file_id", "log_date"])
    traces = traces.join(days, "file_id", "left").select(F.array_join("parts.part", "\n").alias("signature"), "hosts", "log_date")
    # A trace counts with its first host only; the others add to the number of hosts.
    by_host = traces.select("signature", "log_date", F.posexplode("hosts").alias("place", "host")).groupBy("signature", "host") \
        .agg(F.count_if(F.col("place") == 0).alias("n"), F.min("log_date").alias("first"), F.max("log_date").alias("last"))
    return by_host.groupBy("signature").agg(
        F.sum("n").alias("n_traces"), F.count(F.lit(1)).alias("n_hosts"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))


CRASH_GROUPS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, host,
         ltrim(rtrim(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' '), ' ' || chr(9)) AS line
  FROM log_lines),
parts AS (
  SELECT *, CASE WHEN starts_with(line, 'at ') THEN string_split(line, '(')[1]
                 WHEN starts_with(line, 'Caused by: ') THEN 'Caused by: ' || string_split(substr(line, 12), ':')[1] END AS part
  FROM lines),
runs AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM parts WHERE part IS NOT NULL),
traces AS (
  SELECT file_id, string_agg(part, chr(10) ORDER BY line_no) AS signature, list(DISTINCT host) AS hosts FROM runs GROUP BY file_id, run)
SELECT signature, count(*) AS n_traces, len(list_distinct(flatten(list(hosts)))) AS n_hosts,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM traces LEFT JOIN log_files USING (file_id) GROUP BY signature
"""


def dated_records(spark: SparkSession, data_dir: str, level: str | None = None) -> DataFrame:
    """Records, of one ``level`` if given, with their service, host and time ``at`` in microseconds, each shard line once.

    Shards that are unlisted or have no day are left out.
    """
    recs = O.parse_time_of_day(log_lines(spark, data_dir)).filter(F.col("is_record") & F.col("time_ns").isNotNull())
    recs = recs.filter(F.col("level") == level) if level else recs
    files = log_files(spark, data_dir, ["file_id", "log_date", "service"]).filter(F.col("log_date").isNotNull())
    at = F.unix_date("log_date").cast("long") * MICROS_PER_DAY + LF.times.idiv(F.col("time_ns"), F.lit(1000))
    return distinct_lines(recs.select("file_id", "line_no", "host", "level", "time_ns")).join(files, "file_id") \
        .select("file_id", "line_no", "service", "host", "level", at.alias("at"))


def dated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ERROR`` records with their service, host and time in microseconds, each shard line once."""
    return dated_records(spark, data_dir, "ERROR").select("service", "host", "at")


def error_incidents(spark: SparkSession, data_dir: str, quiet_seconds: int = 300) -> DataFrame:
    """Group the ``ERROR`` records of each service into incidents that quiet periods part.

    An error more than ``quiet_seconds`` after the one before begins a new
    incident.  Errors are first counted per moment; gaps are then found within
    hours and between them, so a service with very many errors is shared out
    over many tasks.  Shards without a service count as one.
    """
    # A name for each service that is never null, as the gaps are found by it.
    errors = dated_errors(spark, data_dir).withColumn("of", F.coalesce(F.concat(F.lit("="), "service"), F.lit("")))
    moments = errors.groupBy("of", "at", "host").agg(F.count(F.lit(1)).alias("n")).groupBy("of", "at") \
        .agg(F.sum("n").alias("n"), F.collect_list("host").alias("hosts"))
    moments = stored(moments, "error_moments")
    blocks = {"shard": "of", "order": "at", "block_rows": MICROS_PER_HOUR}
    since = running_max(moments, F.col("at"), "before", inclusive=False, **blocks)
    fresh = F.col("before").isNull() | (F.col("at") - F.col("before") > quiet_seconds * 1_000_000)
    begun = stored(since.withColumn("begins", F.when(fresh, F.col("at"))).drop("before"), "error_gaps")
    found = running_max(begun, F.col("begins"), "started", inclusive=True, **blocks)
    by_host = found.select("of", "started", "at", "n", F.posexplode("hosts").alias("place", "host")) \
        .groupBy("of", "started", "host") \
        .agg(F.max("at").alias("ended"), F.sum(F.when(F.col("place") == 0, F.col("n")).otherwise(0)).alias("n"))
    return by_host.groupBy("of", "started").agg(
        F.max("ended").alias("ended"), F.sum("n").alias("n_errors"), F.count(F.lit(1)).alias("n_hosts")).select(
        F.when(F.col("of") != "", F.substr("of", F.lit(2))).alias("service"), F.timestamp_micros("started").alias("started_at"),
        F.timestamp_micros("ended").alias("ended_at"), "n_errors", "n_hosts")


ERRORS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, host,
         string_split(rtrim(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ' '), ' ') AS t
  FROM log_lines),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(t[1], '(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{0,9})?)?')
    THEN ((CAST(substr(t[1], 1, 2) AS BIGINT) * 60 + CAST(substr(t[1], 4, 2) AS BIGINT)) * 60
          + CASE WHEN length(t[1]) >= 8 THEN CAST(substr(t[1], 7, 2) AS BIGINT) ELSE 0 END) * 1000000
         + CAST(rpad(substr(t[1], 10, 9), 9, '0') AS BIGINT) // 1000 END AS us
  FROM lines WHERE t[3] = 'ERROR'),
errors AS (
  SELECT f.service, timed.host, epoch_us(CAST(f.log_date AS TIMESTAMP)) + us AS moment
  FROM timed JOIN log_files f USING (file_id) WHERE us IS NOT NULL AND f.log_date IS NOT NULL)"""

ERROR_INCIDENTS_SQL = ERRORS_SQL + """,
gaps AS (SELECT *, moment - lag(moment) OVER (PARTITION BY service ORDER BY moment) AS gap FROM errors),
numbered AS (
  SELECT *, sum(CASE WHEN gap > 300000000 THEN 1 ELSE 0 END) OVER (PARTITION BY service ORDER BY moment RANGE UNBOUNDED PRECEDING) AS k FROM gaps)
SELECT service, make_timestamp(min(moment)) AS started_at, make_timestamp(max(moment)) AS ended_at, count(*) AS n_errors,
       count(DISTINCT host) AS n_hosts
FROM numbered GROUP BY service, k
"""


def error_cascades_between_services(spark: SparkSession, data_dir: str, reach_seconds: int = 60) -> DataFrame:
    """For each pair of services: how many errors of one have an error of the other shortly after, and shortly before.

    Time is cut into spans of ``reach_seconds``.  Whether another service has
    an error within reach of a moment follows from its first and last error in
    the same span and in those beside it, so errors are never paired with each
    other.
    """
    reach = reach_seconds * 1_000_000
    moments = dated_errors(spark, data_dir).filter(F.col("service").isNotNull()) \
        .groupBy("service", "at").agg(F.count(F.lit(1)).alias("n")).withColumn("span", LF.times.idiv(F.col("at"), F.lit(reach)))
    moments = stored(moments, "service_errors")
    ends = moments.groupBy("service", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # Each span's ends as seen from the span before it, from itself and from the span after it.
    seen = ends.select(F.col("service").alias("other_service"), "first", "last",
                       F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("off"), "span")
    near = seen.groupBy("other_service", (F.col("span") + F.col("off")).alias("span")).agg(
        F.max(F.when(F.col("off") == -1, F.col("first"))).alias("next_first"),
        F.max(F.when(F.col("off") == 0, F.col("first"))).alias("own_first"),
        F.max(F.when(F.col("off") == 0, F.col("last"))).alias("own_last"),
        F.max(F.when(F.col("off") == 1, F.col("last"))).alias("previous_last"))
    at = F.col("at")
    followed = F.coalesce(F.col("own_last") > at, F.lit(False)) | F.coalesce(F.col("next_first") <= at + reach, F.lit(False))
    preceded = F.coalesce(F.col("own_first") < at, F.lit(False)) | F.coalesce(F.col("previous_last") >= at - reach, F.lit(False))
    pairs = moments.join(near, "span").filter(F.col("service") != F.col("other_service")).groupBy("service", "other_service").agg(
        F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("n_followed"),
        F.sum(F.when(preceded, F.col("n")).otherwise(0)).alias("n_preceded")).filter("n_followed + n_preceded > 0")
    totals = moments.groupBy("service").agg(F.sum("n").alias("n_errors"))
    return pairs.join(totals, "service").select("service", "other_service", "n_errors", "n_followed", "n_preceded")


ERROR_CASCADES_BETWEEN_SERVICES_SQL = ERRORS_SQL + """,
named AS (SELECT row_number() OVER () AS id, service, moment FROM errors WHERE service IS NOT NULL),
pairs AS (
  SELECT a.id, a.service, b.service AS other_service, bool_or(b.moment > a.moment) AS followed, bool_or(b.moment < a.moment) AS preceded
  FROM named a JOIN named b ON b.moment BETWEEN a.moment - 60000000 AND a.moment + 60000000 AND a.service <> b.service
  GROUP BY a.id, a.service, b.service)
SELECT service, other_service, any_value(n_errors) AS n_errors, count(*) FILTER (WHERE followed) AS n_followed,
       count(*) FILTER (WHERE preceded) AS n_preceded
FROM pairs JOIN (SELECT service, count(*) AS n_errors FROM named GROUP BY service) USING (service)
WHERE followed OR preceded GROUP BY service, other_service
"""


def state_at_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ``ERROR`` record the last record that every other service wrote before it.

    Shows what the rest of a system was doing when something failed.  Each
    error is put once among the records of every other service, in order of
    time, and takes the latest one before it; records and errors are never
    paired.  Of a service's records at one moment the last by shard and line
    counts.  Services that wrote nothing before an error are left out, as are
    shards without a service.
    """
    records = stored(dated_records(spark, data_dir).filter(F.col("service").isNotNull()), "dated_records")
    services = log_files(spark, data_dir, ["service"]).filter(F.col("service").isNotNull()).distinct()
    names = sorted(r.service for r in services.collect())  # names of applications, not data
    errors = records.filter(F.col("level") == "ERROR").withColumn("of", F.explode(F.lit(names))) \
        .filter(F.col("of") != F.col("service"))
    # Errors come before records of the same moment.
    asked = errors.select("of", (2 * F.col("at")).alias("place"), F.lit(None).alias("record"),
                          F.struct("file_id", "line_no", "service", "at").alias("error"))
    record = F.struct("at", "file_id", "line_no", "level")
    told = records.select(F.col("service").alias("of"), (2 * F.col("at") + 1).alias("place"), record.alias("record"), F.lit(None).alias("error"))
    last = running_max(told.unionByName(asked), F.col("record"), "last", inclusive=False, shard="of", order="place",
                       block_rows=2 * MICROS_PER_HOUR)
    return last.filter(F.col("error").isNotNull() & F.col("last").isNotNull()).select(
        "error.file_id", "error.line_no", "error.service", F.timestamp_micros("error.at").alias("error_at"),
        F.col("of").alias("other_service"), F.col("last.file_id").alias("other_file_id"), F.col("last.line_no").alias("other_line_no"),
        F.timestamp_micros("last.at").alias("other_at"), F.col("last.level").alias("other_level"))


STATE_AT_ERROR_SQL = ERRORS_SQL.replace("file_id, host,", "file_id, line_no, host,").replace("WHERE t[3] = 'ERROR'", "WHERE len(t) >= 3") \
    .replace("f.service, timed.host", "f.service, file_id, line_no, t[3] AS level") + """,
named AS (SELECT * FROM errors WHERE service IS NOT NULL),
latest AS (SELECT service, moment, max({'f': file_id, 'n': line_no, 'l': level}) AS last FROM named GROUP BY service, moment),
asked AS (
  SELECT e.*, s.service AS other FROM named e JOIN (SELECT DISTINCT service FROM named) s ON s.service <> e.service WHERE level = 'ERROR')
SELECT a.file_id, a.line_no, a.service, make_timestamp(a.moment) AS error_at, a.other AS other_service, r.last.f AS other_file_id,
       r.last.n AS other_line_no, make_timestamp(r.moment) AS other_at, r.last.l AS other_level
FROM asked a ASOF JOIN latest r ON a.other = r.service AND a.moment > r.moment
"""
