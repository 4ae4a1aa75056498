"""Per-level analytics over matching records: histograms, extremes, top-k, estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import records as O
from logstats.operators import reports as R
from logstats.operators.ranking import top_k_with_ties
from logstats.plans.shards import split_redelivered
from logstats.plans.sql_common import PARSED_LINES_SQL
from logstats.session import stored
from logstats.settings import DEFAULT_SETTINGS, ReportSettings
from logstats.sources.tables import log_lines


def match_length_histogram(spark: SparkSession, data_dir: str,
                           settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matching records per known level and first-match length."""
    recs = R.matching_known_records(log_lines(spark, data_dir, ["value"]), settings)
    return recs.groupBy("level", "match_length").agg(F.count(F.lit(1)).alias("n"))


MATCH_LENGTH_HISTOGRAM_SQL = PARSED_LINES_SQL + """
SELECT level, match_length, count(*) AS n FROM parsed
WHERE len(tokens) >= 3 AND matched AND level IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
GROUP BY level, match_length
"""


def top_longest_matches(spark: SparkSession, data_dir: str, k: int = 5,
                        settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per known level, the records with the ``k`` longest first matches (ties at the edge kept)."""
    recs = R.matching_known_records(log_lines(spark, data_dir, ["file_id", "line_no", "value"]), settings)
    recs = stored(recs.select("level", "file_id", "line_no", "match_length"), "match_lengths")
    return top_k_with_ties(recs, ["level"], "match_length", k, bounded_groups=True) \
        .select("level", "file_id", "line_no", "match_length", "rank")


TOP_LONGEST_MATCHES_SQL = PARSED_LINES_SQL + """
SELECT level, file_id, line_no, match_length, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT level, file_id, line_no, match_length,
         rank() OVER (PARTITION BY level ORDER BY match_length DESC) AS rnk
  FROM parsed WHERE len(tokens) >= 3 AND matched AND level IN ('ERROR', 'INFO', 'WARN', 'DEBUG'))
WHERE rnk <= 5
"""


def matches_outside_message(spark: SparkSession, data_dir: str,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Records whose text (tokens after the level) holds a match while the message does not, per level."""
    recs = O.with_fields(log_lines(spark, data_dir, ["value"])).filter(F.col("is_record"))
    head = F.length(F.substring_index("_line", " ", 3))
    text = F.substr(F.col("_line"), head + 2)
    hit = text.rlike(settings.pattern) & ~LF.matches(F.col("message"), settings.pattern)
    return recs.filter(hit).groupBy("level").agg(F.count(F.lit(1)).alias("n"))


MATCHES_OUTSIDE_MESSAGE_SQL = PARSED_LINES_SQL + """
SELECT level, count(*) AS n FROM parsed
WHERE len(tokens) >= 3 AND NOT matched
  AND regexp_matches(array_to_string(tokens[4:], ' '), '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}')
GROUP BY level
"""


def unknown_level_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose level token is not a known level, counted by that token."""
    recs = O.with_fields(log_lines(spark, data_dir, ["value"]))
    recs = recs.filter(F.col("is_record") & ~LF.known_level(F.col("level")))
    return recs.groupBy("level").agg(F.count(F.lit(1)).alias("n"))


UNKNOWN_LEVEL_RECORDS_SQL = PARSED_LINES_SQL + """
SELECT level, count(*) AS n FROM parsed
WHERE len(tokens) >= 3 AND level NOT IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
GROUP BY level
"""


def first_and_last_match_by_level(spark: SparkSession, data_dir: str,
                                  settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Earliest and latest time of day (ns) of matching records with a valid time, per level."""
    recs = R.report_fields(log_lines(spark, data_dir, ["value"]), settings.pattern)
    recs = recs.filter(F.col("is_record") & F.col("matched") & F.col("time_ns").isNotNull())
    return recs.groupBy("level").agg(
        F.min("time_ns").alias("first_ns"), F.max("time_ns").alias("last_ns"), F.count(F.lit(1)).alias("n"))


FIRST_AND_LAST_MATCH_BY_LEVEL_SQL = PARSED_LINES_SQL + """
SELECT level, min(time_ns) AS first_ns, max(time_ns) AS last_ns, count(*) AS n FROM parsed
WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL
GROUP BY level
"""


def approx_distinct_messages_by_level(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct messages per known level (HyperLogLog++, relative std. error ``rsd``).

    The sketch is mergeable, so each task keeps one small register array per
    level and no message crosses the network.
    """
    recs = O.with_fields(log_lines(spark, data_dir, ["value"]))
    recs = recs.filter(F.col("is_record") & LF.known_level(F.col("level")))
    return recs.groupBy("level").agg(
        F.approx_count_distinct("message", rsd).cast("double").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_records"))


def approx_match_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                                  settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Median, 90th and 99th percentile of first-match length per known level.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most ``1/accuracy`` of the group size.
    """
    recs = R.matching_known_records(log_lines(spark, data_dir, ["value"]), settings)
    q = F.percentile_approx("match_length", [0.5, 0.9, 0.99], accuracy)
    return recs.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "level", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def message_frequency_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent messages per known level; ties at the edge are all kept."""
    recs = O.with_fields(log_lines(spark, data_dir, ["value"]))
    recs = recs.filter(F.col("is_record") & LF.known_level(F.col("level")))
    counts = recs.groupBy("level", "message").agg(F.count(F.lit(1)).alias("n"))
    return top_k_with_ties(counts, ["level"], "n", k, bounded_groups=True) \
        .select("level", "message", "n", "rank")


MESSAGE_FREQUENCY_TOP_K_SQL = PARSED_LINES_SQL + """
SELECT level, message, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT level, message, n, rank() OVER (PARTITION BY level ORDER BY n DESC) AS rnk FROM (
    SELECT level, message, count(*) AS n FROM parsed
    WHERE len(tokens) >= 3 AND level IN ('ERROR', 'INFO', 'WARN', 'DEBUG')
    GROUP BY level, message))
WHERE rnk <= 10
"""


def stratified_sample_by_level(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                               seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of records: each kept independently with probability ``fraction``.

    Every level is sampled at the same rate, so each level's share is
    preserved in expectation.  A row's draw is a hash of the seed, its shard,
    its line number and, for re-delivered lines, the number of the copy, so
    the same seed and input give the same sample however the rows are spread.
    Copies are identical, so they are counted and then drawn one by one; only
    lines of re-delivered shards are grouped for that.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be within [0, 1], got {fraction}")
    single, copied = split_redelivered(log_lines(spark, data_dir, ["file_id", "line_no", "value"]))
    counted = copied.groupBy("file_id", "line_no", "value").agg(F.count(F.lit(1)).alias("copies"))
    copied = counted.select("file_id", "line_no", "value", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    rows = single.withColumn("copy", F.lit(1).cast("long")).unionByName(copied)
    steps = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_no", "copy"), F.lit(steps))
    recs = O.with_fields(rows.filter(draw < F.lit(int(fraction * steps)))).filter(F.col("is_record"))
    return recs.select("file_id", "line_no", "level", "value")


__all__ = [
    "approx_distinct_messages_by_level",
    "approx_match_length_quantiles",
    "first_and_last_match_by_level",
    "match_length_histogram",
    "matches_outside_message",
    "message_frequency_top_k",
    "stratified_sample_by_level",
    "top_longest_matches",
    "unknown_level_records",
]
