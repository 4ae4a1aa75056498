"""logstats: batch and streaming analytics over plain-text application logs on Spark.

The package turns raw log lines into typed records and offers composable
``DataFrame -> DataFrame`` operators (parsing, regex filters and extracts,
time-of-day interval assignment, report formatting) plus jobs built from them:
the four classic reports (pattern matches per level and interval, matching
errors per interval, level token counts, longest match per level), shard
bookkeeping, incremental ingest and Structured Streaming variants.

Everything runs as built-in Spark SQL expressions; no row enters Python on the
hot path.
"""

from logstats.operators.reports import error_counts, level_token_counts, longest_match, pattern_counts
from logstats.settings import (
    DEFAULT_PATTERN,
    LEVELS,
    OUT_OF_BOUNDS_LABEL,
    REPORT_FOLDERS,
    Grid,
    ReportSettings,
)

__all__ = [
    "error_counts",
    "level_token_counts",
    "longest_match",
    "pattern_counts",
    "DEFAULT_PATTERN",
    "LEVELS",
    "OUT_OF_BOUNDS_LABEL",
    "REPORT_FOLDERS",
    "Grid",
    "ReportSettings",
]
