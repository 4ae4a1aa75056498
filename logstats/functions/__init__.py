"""Column expressions shared by the operators: line fields, times, intervals and patterns."""

from logstats.functions.lines import (
    clean_line,
    is_record,
    known_level,
    level_occurrences,
    level_token,
    message_token,
    record_fields,
    split_tokens,
    time_text,
)
from logstats.functions.patterns import all_matches, first_match, first_match_length, matches
from logstats.functions.times import (
    NANOS_PER_MINUTE,
    TIME_OF_DAY_REGEX,
    in_grid,
    interval_first_label,
    interval_index,
    interval_last_label,
    minute_label,
    time_of_day_ns,
)

__all__ = [
    "NANOS_PER_MINUTE",
    "TIME_OF_DAY_REGEX",
    "all_matches",
    "clean_line",
    "first_match",
    "first_match_length",
    "in_grid",
    "interval_first_label",
    "interval_index",
    "interval_last_label",
    "is_record",
    "known_level",
    "level_occurrences",
    "level_token",
    "matches",
    "message_token",
    "minute_label",
    "record_fields",
    "split_tokens",
    "time_of_day_ns",
    "time_text",
]
