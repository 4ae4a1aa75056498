"""Report settings: the time-of-day grid, the pattern and the output layout.

Settings are validated when they are built, before any Spark work starts: an
invalid value raises ``ValueError`` instead of silently falling back to a
default.  Absent values (``None``) take the defaults below.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

# The four level names the per-level reports know, matched exactly.
LEVELS = ("ERROR", "INFO", "WARN", "DEBUG")

# Default pattern: 5 to 15 three-character units, so a match is 15 to 45 characters.
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# Default grid: 18:00 to 19:00 in one-minute intervals, one file per report.
DEFAULT_START = "18:00"
DEFAULT_END = "19:00"
DEFAULT_INTERVAL_MINUTES = 1
DEFAULT_NUM_OUTPUT_FILES = 1

# Key text written for records whose time lies outside the grid.
OUT_OF_BOUNDS_LABEL = "Time not within bounds"

# Report folder names under a run's output path.
REPORT_FOLDERS = {
    "intervals": "output_freq_by_msgType_timeInterval",
    "errors": "output_freq_by_error_timeInterval",
    "levels": "output_freq_by_msgType",
    "longest": "output_LongestMsg_by_MsgType",
}

_HHMM = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9])")
_POSITIVE_INT = re.compile(r"[0-9]+")

MALFORMED_POLICIES = ("skip", "fail")


def parse_hhmm(text: str) -> int:
    """Minutes since midnight of an exact ``HH:mm`` string; raises ``ValueError`` otherwise."""
    if not isinstance(text, str):
        raise ValueError(f"time must be a string HH:mm, got {text!r}")
    m = _HHMM.fullmatch(text)
    if m is None:
        raise ValueError(f"time must be exactly HH:mm with hours 00-23, got {text!r}")
    return int(m.group(1)) * 60 + int(m.group(2))


def format_hhmm(minutes: int) -> str:
    return f"{minutes // 60:02d}:{minutes % 60:02d}"


def parse_positive_int(value, name: str) -> int:
    """A whole number >= 1 given as an int or as plain decimal digits."""
    if isinstance(value, bool):
        raise ValueError(f"{name} must be a whole number >= 1, got {value!r}")
    if isinstance(value, int):
        n = value
    elif isinstance(value, str) and _POSITIVE_INT.fullmatch(value):
        n = int(value)
    else:
        raise ValueError(f"{name} must be a whole number >= 1, got {value!r}")
    if n < 1:
        raise ValueError(f"{name} must be >= 1, got {value!r}")
    return n


@dataclass(frozen=True)
class Grid:
    """A time-of-day grid: ``n_intervals`` right-closed intervals of ``width`` minutes from ``start``.

    A partial last interval is dropped, so the effective end is
    ``start + n_intervals * width``.  Times in ``[start, effective_end]`` are in
    bounds; interval ``k`` (from 1) holds ``start + (k-1)w < t <= start + kw``,
    and a time equal to ``start`` belongs to interval 1.
    """

    start_minute: int
    end_minute: int
    width: int

    def __post_init__(self):
        if self.width < 1:
            raise ValueError(f"interval width must be >= 1 minute, got {self.width}")
        if self.n_intervals < 1:
            raise ValueError(
                "the grid holds no whole interval: "
                f"{format_hhmm(self.start_minute)} to {format_hhmm(self.end_minute)} by {self.width}"
            )

    @classmethod
    def parse(cls, start=None, end=None, interval_minutes=None) -> "Grid":
        return cls(
            parse_hhmm(DEFAULT_START if start is None else start),
            parse_hhmm(DEFAULT_END if end is None else end),
            parse_positive_int(DEFAULT_INTERVAL_MINUTES if interval_minutes is None else interval_minutes,
                               "interval_minutes"),
        )

    @property
    def n_intervals(self) -> int:
        return (self.end_minute - self.start_minute) // self.width

    @property
    def effective_end_minute(self) -> int:
        return self.start_minute + self.n_intervals * self.width

    @property
    def start_label(self) -> str:
        return format_hhmm(self.start_minute)

    @property
    def end_label(self) -> str:
        return format_hhmm(self.effective_end_minute)


@dataclass(frozen=True)
class ReportSettings:
    """Everything a report run needs besides its input and output paths.

    ``on_malformed`` decides what happens to rows a report cannot read (fewer than
    three tokens, or a matching record whose time is invalid): ``"skip"`` leaves
    them out, ``"fail"`` aborts the job with an error.
    """

    start: str = DEFAULT_START
    end: str = DEFAULT_END
    interval_minutes: int = DEFAULT_INTERVAL_MINUTES
    pattern: str = DEFAULT_PATTERN
    num_output_files: int = DEFAULT_NUM_OUTPUT_FILES
    on_malformed: str = "skip"
    grid: Grid = field(init=False, repr=False, compare=False)

    def __post_init__(self):
        object.__setattr__(self, "grid", Grid.parse(self.start, self.end, self.interval_minutes))
        object.__setattr__(self, "interval_minutes", parse_positive_int(self.interval_minutes, "interval_minutes"))
        object.__setattr__(self, "num_output_files",
                           parse_positive_int(self.num_output_files, "num_output_files"))
        if not isinstance(self.pattern, str):
            raise ValueError(f"pattern must be a string, got {self.pattern!r}")
        if self.on_malformed not in MALFORMED_POLICIES:
            raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}, got {self.on_malformed!r}")


DEFAULT_SETTINGS = ReportSettings()


def check_pattern(spark, pattern: str) -> None:
    """Raise ``ValueError`` unless ``pattern`` compiles as a Java regular expression.

    Spark evaluates patterns with ``java.util.regex``, so the check runs in the JVM.
    """
    ok = spark.sql(
        "SELECT try_reflect('java.util.regex.Pattern', 'compile', :p) IS NOT NULL AS ok",
        args={"p": pattern},
    ).first()["ok"]
    if not ok:
        raise ValueError(f"pattern is not a valid regular expression: {pattern!r}")
