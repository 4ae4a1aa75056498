"""Regular-expression helpers on the message token (Java regex, case-sensitive, unanchored)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(message: Column, pattern: str) -> Column:
    """True when the pattern occurs anywhere in the message."""
    return message.rlike(pattern)


def first_match(message: Column, pattern: str) -> Column:
    """The leftmost match, null without one.  Gated on ``rlike`` because
    ``regexp_extract`` gives an empty string both for "no match" and for an empty match."""
    return F.when(message.rlike(pattern), F.regexp_extract(message, pattern, 0))


def first_match_length(message: Column, pattern: str) -> Column:
    """Length in characters of the leftmost match, null without one."""
    return F.length(first_match(message, pattern)).cast("long")


def all_matches(text: Column, pattern: str) -> Column:
    """Every non-overlapping match, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
