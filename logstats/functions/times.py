"""Time-of-day parsing and right-closed interval assignment as column expressions.

Times carry no date and no zone.  A valid time is ``HH:mm``, optionally ``:ss``,
then optionally a dot and up to nine fraction digits, with hours 00-23 and
minutes and seconds 00-59.  Everything is integer arithmetic on nanoseconds
since midnight, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstats.settings import Grid

NANOS_PER_MINUTE = 60 * 1_000_000_000

# Accepted layouts of the time token (checked against the whole token).
TIME_OF_DAY_REGEX = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{0,9})?)?\z"


def _long(c: Column) -> Column:
    return c.cast("long")


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def time_of_day_ns(text: Column) -> Column:
    """Nanoseconds since midnight of a time token, or null when it is not a valid time."""
    hours = _long(F.substring(text, 1, 2))
    minutes = _long(F.substring(text, 4, 2))
    seconds = F.when(F.length(text) >= 8, _long(F.substring(text, 7, 2))).otherwise(F.lit(0).cast("long"))
    fraction = _long(F.rpad(F.substring(text, 10, 9), 9, "0"))
    nanos = ((hours * 60 + minutes) * 60 + seconds) * 1_000_000_000 + fraction
    return F.when(text.rlike(TIME_OF_DAY_REGEX), nanos)


def in_grid(t_ns: Column, grid: Grid) -> Column:
    """True for times from the grid start to its effective end, both included."""
    lo = grid.start_minute * NANOS_PER_MINUTE
    hi = grid.effective_end_minute * NANOS_PER_MINUTE
    return t_ns.between(F.lit(lo), F.lit(hi))


def interval_index(t_ns: Column, grid: Grid) -> Column:
    """Interval number ``k`` from 1, null outside the grid (or for a null time).

    ``k = max(1, ceil((t - S) / w))`` for ``S <= t <= S + N*w``.
    """
    lo = F.lit(grid.start_minute * NANOS_PER_MINUTE)
    width = grid.width * NANOS_PER_MINUTE
    k = F.greatest(F.lit(1).cast("long"), idiv(t_ns - lo + F.lit(width - 1), F.lit(width)))
    return F.when(in_grid(t_ns, grid), k.cast("int"))


def minute_label(minute_of_day: Column) -> Column:
    """``HH:mm`` text of a minute of the day; null stays null."""
    return F.when(
        minute_of_day.isNotNull(),
        F.format_string("%02d:%02d", idiv(minute_of_day, F.lit(60)), minute_of_day % 60),
    )


def interval_first_label(k: Column, grid: Grid) -> Column:
    """Label of an interval's first whole minute: ``S + (k-1)w + 1``."""
    return minute_label(F.lit(grid.start_minute + 1) + (k - 1) * grid.width)


def interval_last_label(k: Column, grid: Grid) -> Column:
    """Label of an interval's right end: ``S + kw``."""
    return minute_label(F.lit(grid.start_minute) + k * grid.width)
