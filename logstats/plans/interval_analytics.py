"""Analytics over the time-of-day grid: dense and rolled-up counts, running totals, rates and outliers.

All of them aggregate the records first (partial plus final aggregation), so
the windows and joins that follow work on at most a few rows per interval of
the grid (at most 1,440 intervals in a day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators import reports as R
from logstats.plans.sql_common import FIRST_LABEL_SQL, LAST_LABEL_SQL, PARSED_LINES_SQL
from logstats.settings import DEFAULT_SETTINGS, LEVELS, ReportSettings
from logstats.sources.tables import log_lines


def out_of_bounds_summary(spark: SparkSession, data_dir: str,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matching records outside the grid per level; ``before`` counts those earlier than its start."""
    recs = R.report_fields(log_lines(spark, data_dir, ["value"]), settings.pattern)
    grid = settings.grid
    outside = F.col("time_ns").isNotNull() & ~LF.in_grid(F.col("time_ns"), grid)
    recs = recs.filter(F.col("is_record") & F.col("matched") & outside)
    start_ns = grid.start_minute * LF.NANOS_PER_MINUTE
    return recs.groupBy("level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("time_ns") < F.lit(start_ns)).alias("before"),
    ).withColumns({"grid_start": F.lit(grid.start_label), "grid_end": F.lit(grid.end_label)})


OUT_OF_BOUNDS_SUMMARY_SQL = PARSED_LINES_SQL + """
SELECT level, count(*) AS n, count(*) FILTER (WHERE time_ns < 18 * 60 * 60000000000) AS before,
       '18:00' AS grid_start, '19:00' AS grid_end
FROM parsed WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL AND k IS NULL
GROUP BY level
"""


def dense_pattern_counts(spark: SparkSession, data_dir: str,
                         settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The interval match report with a row for every known level and interval (zeros included),
    plus one out-of-bounds row per level.

    The frame of (level, interval) cells has ``4 * (N + 1)`` rows, bounded by
    the grid, so it is built with ``range`` and broadcast into the join.
    """
    grid = settings.grid
    lines = log_lines(spark, data_dir, ["value"])
    counts = R.pattern_counts_indexed(lines, settings).filter(LF.known_level(F.col("level")))
    oob = grid.n_intervals + 1
    counts = counts.withColumn("cell", F.coalesce(F.col("interval_index"), F.lit(oob)))
    cells = spark.range(1, oob + 1).select(F.col("id").cast("int").alias("cell")) \
        .withColumn("level", F.explode(F.array(*[F.lit(lv) for lv in LEVELS])))
    dense = cells.join(counts.select("level", "cell", "n"), on=["level", "cell"], how="left")
    dense = dense.withColumn("interval_index", F.when(F.col("cell") <= grid.n_intervals, F.col("cell")))
    return R.with_interval_labels(dense, settings).select(
        "level", "interval_first", "interval_last", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


DENSE_PATTERN_COUNTS_SQL = PARSED_LINES_SQL + f""",
cells AS (
  SELECT level, CAST(unnest(list_concat(generate_series(1, 60), [NULL])) AS INTEGER) AS k
  FROM (VALUES ('ERROR'), ('INFO'), ('WARN'), ('DEBUG')) l(level)
), counts AS (
  SELECT level, k, count(*) AS n FROM parsed
  WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL GROUP BY level, k
)
SELECT c.level, CASE WHEN c.k IS NOT NULL THEN {FIRST_LABEL_SQL.replace('k', 'c.k')} END AS interval_first,
       CASE WHEN c.k IS NOT NULL THEN {LAST_LABEL_SQL.replace('k', 'c.k')} END AS interval_last,
       coalesce(n.n, 0) AS n
FROM cells c LEFT JOIN counts n ON c.level = n.level AND c.k IS NOT DISTINCT FROM n.k
"""


def pattern_counts_rollup(spark: SparkSession, data_dir: str,
                          settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Interval match counts per level, with a total per interval over all levels and a grand total.

    One ``ROLLUP`` over (interval, level) yields all three levels of detail in a
    single aggregation; ``grouping()`` tells a subtotal from the out-of-bounds
    group, whose interval is also null.
    """
    recs = R.pattern_counts_indexed(log_lines(spark, data_dir, ["value"]), settings)
    rolled = recs.rollup("interval_index", "level").agg(
        F.sum("n").cast("long").alias("n"),
        F.grouping("level").alias("g_level"), F.grouping("interval_index").alias("g_k"))
    rolled = R.with_interval_labels(rolled, settings)
    return rolled.select("level", "interval_first", "interval_last",
                         (F.col("g_level") == 1).alias("is_total"), "n")


PATTERN_COUNTS_ROLLUP_SQL = PARSED_LINES_SQL + f""",
matched_counts AS (
  SELECT level, k, count(*) AS n FROM parsed
  WHERE len(tokens) >= 3 AND matched AND time_ns IS NOT NULL GROUP BY level, k
)
SELECT level, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END AS interval_first,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END AS interval_last, false AS is_total, n FROM matched_counts
UNION ALL
SELECT NULL, CASE WHEN k IS NOT NULL THEN {FIRST_LABEL_SQL} END,
       CASE WHEN k IS NOT NULL THEN {LAST_LABEL_SQL} END, true, CAST(sum(n) AS BIGINT) FROM matched_counts GROUP BY k
UNION ALL
SELECT NULL, NULL, NULL, true, CAST(sum(n) AS BIGINT) FROM matched_counts
"""


def _in_bounds_error_counts(spark: SparkSession, data_dir: str, settings: ReportSettings) -> DataFrame:
    counts = R.pattern_counts_indexed(log_lines(spark, data_dir, ["value"]), settings, level="ERROR")
    return counts.filter(F.col("interval_index").isNotNull())


def cumulative_errors_by_interval(spark: SparkSession, data_dir: str,
                                  settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Running total of matching ``ERROR`` records over the grid's intervals in time order.

    The window has no partition key, but it runs over at most one row per
    interval of the grid, after the aggregation.
    """
    counts = _in_bounds_error_counts(spark, data_dir, settings)
    running = Window.orderBy("interval_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = R.with_interval_labels(counts.withColumn("running_n", F.sum("n").over(running)), settings)
    return out.select("interval_first", "interval_last", "n", F.col("running_n").cast("long"))


CUMULATIVE_ERRORS_BY_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT {FIRST_LABEL_SQL} AS interval_first, {LAST_LABEL_SQL} AS interval_last, n,
       CAST(sum(n) OVER (ORDER BY k) AS BIGINT) AS running_n
FROM (SELECT k, count(*) AS n FROM parsed
      WHERE len(tokens) >= 3 AND matched AND level = 'ERROR' AND time_ns IS NOT NULL AND k IS NOT NULL
      GROUP BY k)
"""


def busiest_error_intervals(spark: SparkSession, data_dir: str, k: int = 10,
                            settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``k`` intervals with the most matching ``ERROR`` records; ties at the edge are all kept."""
    counts = _in_bounds_error_counts(spark, data_dir, settings)
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("n").desc())).cast("int"))
    ranked = R.with_interval_labels(ranked.filter(F.col("rank") <= k), settings)
    return ranked.select("interval_first", "interval_last", "n", "rank")


BUSIEST_ERROR_INTERVALS_SQL = PARSED_LINES_SQL + f"""
SELECT interval_first, interval_last, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT {FIRST_LABEL_SQL} AS interval_first, {LAST_LABEL_SQL} AS interval_last, n,
         rank() OVER (ORDER BY n DESC) AS rnk
  FROM (SELECT k, count(*) AS n FROM parsed
        WHERE len(tokens) >= 3 AND matched AND level = 'ERROR' AND time_ns IS NOT NULL AND k IS NOT NULL
        GROUP BY k))
WHERE rnk <= 10
"""


def pattern_match_rate_by_interval(spark: SparkSession, data_dir: str,
                                   settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of records with a valid time whose message matches, per in-bounds interval."""
    recs = R.report_fields(log_lines(spark, data_dir, ["value"]), settings.pattern)
    recs = recs.filter(F.col("is_record") & F.col("time_ns").isNotNull())
    k = LF.interval_index(F.col("time_ns"), settings.grid)
    counts = recs.withColumn("interval_index", k).filter(F.col("interval_index").isNotNull()) \
        .groupBy("interval_index").agg(F.count(F.lit(1)).alias("n_records"),
                                       F.count_if("matched").alias("n_matches"))
    out = R.with_interval_labels(counts, settings)
    return out.select("interval_first", "interval_last", "n_records", "n_matches",
                      (F.col("n_matches") / F.col("n_records")).alias("rate"))


PATTERN_MATCH_RATE_BY_INTERVAL_SQL = PARSED_LINES_SQL + f"""
SELECT {FIRST_LABEL_SQL} AS interval_first, {LAST_LABEL_SQL} AS interval_last, n_records, n_matches,
       n_matches / n_records AS rate
FROM (SELECT k, count(*) AS n_records, count(*) FILTER (WHERE matched) AS n_matches FROM parsed
      WHERE len(tokens) >= 3 AND time_ns IS NOT NULL AND k IS NOT NULL GROUP BY k)
"""
