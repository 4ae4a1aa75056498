"""Column expressions that cut a raw log line into its positional fields.

A well-formed line reads ``HH:mm:ss.SSS [thread] LEVEL logger - text last_token``.
One trailing carriage return is dropped, then trailing spaces; the rest is
split on single spaces, so the empty token after a padded ``INFO`` is kept.
Token 1 is the time text, token 3 the level and the last token the message.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logstats.settings import LEVELS


def clean_line(value: Column) -> Column:
    """Drop one trailing carriage return, then trailing spaces (tabs are kept)."""
    no_cr = F.when(value.endswith("\r"), F.substr(value, F.lit(1), F.length(value) - 1)).otherwise(value)
    return F.rtrim(no_cr)


def record_fields(clean: Column) -> dict[str, Column]:
    """``is_record``, ``time_text``, ``level`` and ``message`` of a cleaned line, without splitting it.

    Equal to taking tokens 1, 3 and the last of the single-space split, but
    computed with byte-level substring searches, which is several times
    cheaper than building the token array of a long line.
    """
    first_space = F.instr(clean, " ")
    second_space = F.call_function("locate", F.lit(" "), clean, first_space + 1)
    has_three = (first_space > 0) & (second_space > 0)
    return {
        "is_record": has_three,
        "time_text": F.substring_index(clean, " ", 1),
        "level": F.when(has_three, F.substring_index(F.substring_index(clean, " ", 3), " ", -1)),
        "message": F.substring_index(clean, " ", -1),
    }


def split_tokens(value: Column) -> Column:
    """Tokens of a raw line; an empty line gives ``['']``."""
    return F.split(clean_line(value), " ", -1)


def time_text(tokens: Column) -> Column:
    """Token 1, the time text."""
    return F.get(tokens, 0)


def level_token(tokens: Column) -> Column:
    """Token 3; null when the line has fewer than three tokens."""
    return F.get(tokens, 2)


def message_token(tokens: Column) -> Column:
    """The last token."""
    return F.element_at(tokens, -1)


def is_record(tokens: Column) -> Column:
    """A line the per-record reports can read: at least three tokens."""
    return F.size(tokens) >= 3


def level_occurrences(tokens: Column, level: str) -> Column:
    """How many tokens of the line equal ``level`` exactly."""
    return (F.size(tokens) - F.size(F.array_remove(tokens, level))).cast("long")


def known_level(level: Column, levels=LEVELS) -> Column:
    """True when the level token is one of ``levels``, matched exactly."""
    return level.isin(list(levels))
