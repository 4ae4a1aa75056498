"""The four report aggregations and the one-scan summary they can share.

* ``pattern_counts``: matching messages per level and time-of-day interval;
  records outside the grid form one extra group per level (null labels).
* ``error_counts``: the same, restricted to level ``ERROR``.
* ``level_token_counts``: how often each known level name occurs as a token.
* ``longest_match``: the greatest first-match length per known level.

All are grouped aggregations that Spark runs as partial (map-side) plus final
hash aggregation, so a hot level or interval never concentrates raw rows in
one task.  Group keys are small integers and level strings; interval labels
are rendered after the aggregation, on the few result rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.operators.records import with_fields, with_records, with_time
from logstats.settings import DEFAULT_SETTINGS, LEVELS, ReportSettings


def report_fields(lines: DataFrame, pattern: str, timed: bool = True) -> DataFrame:
    """Record fields plus ``matched`` (the message matches) and, when ``timed``, ``time_ns``."""
    recs = with_time(lines) if timed else with_fields(lines)
    return recs.withColumn("matched", LF.matches(F.col("message"), pattern))


def _guard(df: DataFrame, bad: Column, settings: ReportSettings, what: str) -> DataFrame:
    """Drop rows where ``bad`` holds, or abort the job on them when the policy is ``fail``."""
    if settings.on_malformed == "fail":
        return df.filter(F.when(bad, F.raise_error(F.lit(f"malformed log line: {what}"))).otherwise(F.lit(True)))
    return df.filter(~bad)


def _readable_matches(lines: DataFrame, settings: ReportSettings, level: str | None) -> DataFrame:
    recs = report_fields(lines, settings.pattern)
    recs = _guard(recs, ~F.col("is_record"), settings, "fewer than three tokens")
    recs = recs.filter(F.col("matched"))
    if level is not None:
        recs = recs.filter(F.col("level") == F.lit(level))
    return _guard(recs, F.col("time_ns").isNull(), settings, "matching record with an invalid time")


def with_interval_labels(df: DataFrame, settings: ReportSettings, k_col: str = "interval_index") -> DataFrame:
    """Add ``interval_first`` and ``interval_last`` (``HH:mm``) for the interval number in ``k_col``;
    both stay null where it is null (outside the grid)."""
    grid = settings.grid
    return df.withColumns({
        "interval_first": LF.interval_first_label(F.col(k_col), grid),
        "interval_last": LF.interval_last_label(F.col(k_col), grid),
    })


def pattern_counts(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS,
                   by: tuple[str, ...] = ("level",), level: str | None = None,
                   distinct_on: tuple[str, ...] | None = None) -> DataFrame:
    """Count matching records per ``by`` columns and interval.

    ``by`` defaults to the level token as written (any string).  Rows with
    fewer than three tokens and matching rows with an invalid time are skipped
    (or fail the job, per ``settings.on_malformed``).
    """
    counts = pattern_counts_indexed(lines, settings, by, level, distinct_on)
    return with_interval_labels(counts, settings).select(*by, "interval_first", "interval_last", "n")


def pattern_counts_indexed(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS,
                           by: tuple[str, ...] = ("level",), level: str | None = None,
                           distinct_on: tuple[str, ...] | None = None) -> DataFrame:
    """``pattern_counts`` keyed by ``interval_index`` (null outside the grid) instead of labels.

    With ``distinct_on`` (for example ``("file_id", "line_no")``), rows equal in
    those columns count once.  Only the ids of matching records are shuffled
    for that, never the raw lines.
    """
    recs = _readable_matches(lines, settings, level)
    k = LF.interval_index(F.col("time_ns"), settings.grid).alias("interval_index")
    n = F.count_distinct(*[F.col(c) for c in distinct_on]) if distinct_on else F.count(F.lit(1))
    return recs.groupBy(*[F.col(c) for c in by], k).agg(n.cast("long").alias("n"))


def error_counts(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Matching ``ERROR`` records per interval (level equal to ``ERROR`` exactly)."""
    return pattern_counts(lines, settings, level="ERROR")


def record_counts(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All records with a valid time, matching or not, per level and interval."""
    recs = with_time(lines)
    recs = recs.filter(F.col("is_record") & F.col("time_ns").isNotNull())
    k = LF.interval_index(F.col("time_ns"), settings.grid).alias("interval_index")
    counts = recs.groupBy("level", k).agg(F.count(F.lit(1)).alias("n"))
    return with_interval_labels(counts, settings).select("level", "interval_first", "interval_last", "n")


def level_token_sums(lines: DataFrame, by: tuple[str, ...] = (), levels=LEVELS) -> DataFrame:
    """Per ``by`` group, one column per known level holding how many tokens equal it.

    Occurrences are counted with array arithmetic on each line, so no row is
    multiplied before the (partial) aggregation.
    """
    recs = with_records(lines)
    sums = [F.sum(LF.level_occurrences(F.col("tokens"), lv)).alias(lv) for lv in levels]
    return recs.groupBy(*by).agg(*sums)


def unpivot_level_sums(sums: DataFrame, by: tuple[str, ...] = (), levels=LEVELS) -> DataFrame:
    """Turn one count column per level into (``level``, ``n``) rows, dropping zero counts."""
    long = sums.unpivot(list(by), list(levels), "level", "n")
    return long.filter(F.col("n") > 0).select(*by, "level", F.col("n").cast("long").alias("n"))


def level_token_counts(lines: DataFrame, levels=LEVELS, by: tuple[str, ...] = ()) -> DataFrame:
    """How often each known level name occurs as a token, anywhere in any line; zero counts dropped."""
    return unpivot_level_sums(level_token_sums(lines, by, levels), by, levels)


def matching_known_records(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS,
                           levels=LEVELS) -> DataFrame:
    """Records with a known level whose message matches, with ``match_length``; times are ignored."""
    recs = report_fields(lines, settings.pattern, timed=False)
    recs = _guard(recs, ~F.col("is_record"), settings, "fewer than three tokens")
    recs = recs.filter(LF.known_level(F.col("level"), levels) & F.col("matched"))
    return recs.withColumn("match_length",
                           F.length(F.regexp_extract(F.col("message"), settings.pattern, 0)).cast("long"))


def longest_match(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS, levels=LEVELS,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Greatest first-match length per known level (only the leftmost match of each message counts)."""
    recs = matching_known_records(lines, settings, levels)
    return recs.groupBy(*by, "level").agg(F.max("match_length").alias("max_match_length"))


def report_summary(lines: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS, levels=LEVELS) -> DataFrame:
    """One small table from which all four reports derive, computed in a single scan.

    Rows are grouped by ``level`` and ``interval_index``, both null for lines
    that are not matching records.  Per group: ``n`` matching records with a
    valid time, ``n_bad_time`` matching records with an invalid time,
    ``max_match_length`` over matching known-level records, ``n_short`` lines
    under three tokens, and one token count column per known level.
    """
    recs = with_records(report_fields(lines, settings.pattern))
    is_rec = F.col("is_record")
    hit = is_rec & F.col("matched")
    length = F.when(hit & LF.known_level(F.col("level"), levels),
                    F.length(F.regexp_extract(F.col("message"), settings.pattern, 0)))
    keyed = recs.select(
        F.when(hit, F.col("level")).alias("level"),
        F.when(hit, LF.interval_index(F.col("time_ns"), settings.grid)).alias("interval_index"),
        (hit & F.col("time_ns").isNotNull()).alias("counted"),
        (hit & F.col("time_ns").isNull()).alias("bad_time"),
        length.alias("match_length"),
        (~is_rec).alias("short"),
        *[LF.level_occurrences(F.col("tokens"), lv).alias(lv) for lv in levels],
    )
    return keyed.groupBy("level", "interval_index").agg(
        F.count_if("counted").alias("n"),
        F.count_if("bad_time").alias("n_bad_time"),
        F.max("match_length").cast("long").alias("max_match_length"),
        F.count_if("short").alias("n_short"),
        *[F.sum(lv).alias(lv) for lv in levels],
    )


def reports_from_summary(summary: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS,
                         levels=LEVELS) -> dict[str, DataFrame]:
    """The four reports, keyed ``intervals``, ``errors``, ``levels`` and ``longest``."""
    counted = summary.filter(F.col("level").isNotNull() & (F.col("n") > 0))
    intervals = with_interval_labels(counted, settings).select("level", "interval_first", "interval_last", "n")
    errors = intervals.filter(F.col("level") == "ERROR")
    totals = summary.agg(*[F.sum(lv).alias(lv) for lv in levels])
    level_counts = unpivot_level_sums(totals, (), levels)
    longest = summary.filter(F.col("max_match_length").isNotNull()) \
        .groupBy("level").agg(F.max("max_match_length").alias("max_match_length"))
    return {"intervals": intervals, "errors": errors, "levels": level_counts, "longest": longest}
