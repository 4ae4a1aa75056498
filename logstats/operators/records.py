"""Record-level operators: ``DataFrame -> DataFrame`` steps over log lines.

Each operator keeps the input's other columns, so they compose with
``DataFrame.transform`` and carry ids such as ``file_id`` and ``line_no``
through to the aggregation that finally drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats import functions as LF
from logstats.settings import DEFAULT_PATTERN, LEVELS, Grid


def line_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_line`` (the cleaned line), ``is_record``, ``time_text``, ``level`` and ``message``.

    ``level`` is null for lines with fewer than three tokens.  The cleaned
    line comes out of a one-element ``explode``: a generator is a boundary
    the optimizer does not inline through, so filters further up read the
    ``_line`` column instead of cleaning the line again for every reference.
    """
    cleaned = lines.withColumn("_line", F.explode(F.array(LF.clean_line(F.col(value_col)))))
    return cleaned.withColumns(LF.record_fields(F.col("_line")))


def with_fields(df: DataFrame) -> DataFrame:
    """Cut lines into record fields unless it was already done."""
    return df if "is_record" in df.columns else line_fields(df)


def with_time(df: DataFrame) -> DataFrame:
    """Add ``time_ns`` (nanoseconds since midnight, null when the time token is invalid), computed once."""
    recs = with_fields(df)
    if "time_ns" in recs.columns:
        return recs
    return recs.withColumn("time_ns", F.explode(F.array(LF.time_of_day_ns(F.col("time_text")))))


def parse_log_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``tokens``, ``time_text``, ``level`` (null under three tokens) and ``message``.

    ``tokens`` is the single-space split of the line after dropping one
    trailing carriage return and then trailing spaces.
    """
    recs = with_fields(lines) if value_col == "value" else line_fields(lines, value_col)
    return recs.withColumn("tokens", F.split(F.col("_line"), " ", -1))


def with_records(df: DataFrame) -> DataFrame:
    """Parse lines into records (with tokens) unless it was already done."""
    return df if "tokens" in df.columns else parse_log_records(df)


def explode_level_tokens(lines: DataFrame, levels=LEVELS) -> DataFrame:
    """One row per token, anywhere in the line, that equals a known level name.

    The ``level`` column of the result is that token; a line naming ``ERROR``
    twice gives two rows, and a line without such a token gives none.
    """
    recs = with_records(lines).drop("level")
    wanted = list(levels)
    hits = F.filter(F.col("tokens"), lambda t: t.isin(wanted))
    return recs.withColumn("level", F.explode(hits))


def filter_pattern(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Keep records whose message (the last token) contains a match of ``pattern``."""
    recs = with_fields(records)
    return recs.filter(LF.matches(F.col("message"), pattern))


def filter_level(records: DataFrame, level: str = "ERROR") -> DataFrame:
    """Keep records whose level token equals ``level`` exactly (case matters)."""
    recs = with_fields(records)
    return recs.filter(F.col("level") == F.lit(level))


def filter_known_levels(records: DataFrame, levels=LEVELS) -> DataFrame:
    """Keep records whose level token is one of ``levels``."""
    recs = with_fields(records)
    return recs.filter(LF.known_level(F.col("level"), levels))


def extract_first_match(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Add ``match_text`` (leftmost match in the message) and ``match_length``; null without a match."""
    recs = with_fields(records)
    return recs.withColumn("match_text", LF.first_match(F.col("message"), pattern)) \
        .withColumn("match_length", F.length("match_text").cast("long"))


def parse_time_of_day(records: DataFrame) -> DataFrame:
    """Add ``time_ns``, nanoseconds since midnight of the time token, null when it is not a time."""
    return with_time(records)


def assign_time_interval(records: DataFrame, grid: Grid) -> DataFrame:
    """Add ``interval_index``, ``interval_first`` and ``interval_last``; all null outside the grid."""
    recs = records if "time_ns" in records.columns else parse_time_of_day(records)
    k = LF.interval_index(F.col("time_ns"), grid)
    return recs.withColumn("interval_index", k).withColumns({
        "interval_first": LF.interval_first_label(F.col("interval_index"), grid),
        "interval_last": LF.interval_last_label(F.col("interval_index"), grid),
    })


def out_of_bounds_records(records: DataFrame, grid: Grid) -> DataFrame:
    """Keep records with a valid time outside the grid; add its effective bounds as text."""
    recs = records if "time_ns" in records.columns else parse_time_of_day(records)
    outside = F.col("time_ns").isNotNull() & ~LF.in_grid(F.col("time_ns"), grid)
    return recs.filter(outside).withColumns({
        "grid_start": F.lit(grid.start_label),
        "grid_end": F.lit(grid.end_label),
    })


def all_matches_in_message(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per non-overlapping match in the message: ``seq`` from 1, ``match_text``, ``match_length``."""
    recs = with_fields(records)
    exploded = recs.select("*", F.posexplode(LF.all_matches(F.col("message"), pattern)).alias("pos", "match_text"))
    return exploded.withColumn("seq", (F.col("pos") + 1).cast("int")) \
        .withColumn("match_length", F.length("match_text").cast("long")).drop("pos")
