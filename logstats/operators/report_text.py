"""Report rendering: text keys, key,value lines and file layout.

A report line is its key parts joined by a comma and a space, then a bare
comma and the value in decimal, with no header and no quoting.  An interval
report row outside the grid has the key ``LEVEL, Time not within bounds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.settings import OUT_OF_BOUNDS_LABEL


def format_report_key(report: DataFrame, level_col: str = "level",
                      first_col: str = "interval_first", last_col: str = "interval_last") -> DataFrame:
    """Add ``report_key`` to an interval report."""
    labels = F.when(F.col(first_col).isNull() & F.col(last_col).isNull(), F.lit(OUT_OF_BOUNDS_LABEL)) \
        .otherwise(F.concat_ws(", ", F.col(first_col), F.col(last_col)))
    return report.withColumn("report_key", F.concat(F.col(level_col), F.lit(", "), labels))


def report_lines(report: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Columns ``key`` and ``line`` (``key,value``) of a report."""
    return report.select(
        F.col(key_col).alias("key"),
        F.concat(F.col(key_col), F.lit(","), F.col(value_col).cast("string")).alias("line"),
    )


def partition_sorted(lines: DataFrame, num_files: int, key_col: str = "key") -> DataFrame:
    """Hash-partition by key into ``num_files`` partitions, each sorted by key bytes.

    Every key lands in exactly one partition; with one partition the whole
    report is in total order.  The sort is per partition, so no task ever has
    to order more than its own share of the report.
    """
    return lines.repartition(num_files, F.col(key_col)).sortWithinPartitions(F.col(key_col))


def split_report_line(line: Column) -> tuple[Column, Column]:
    """Key and value text of a ``key,value`` line, cut at the last comma; the key may hold any characters."""
    value = F.substring_index(line, ",", -1)
    return F.substr(line, F.lit(1), F.length(line) - F.length(value) - 1), value


def parse_report_lines(lines: DataFrame, interval_report: bool, line_col: str = "line",
                       value_name: str = "n") -> DataFrame:
    """Typed rows of written ``key,value`` lines: ``level`` (and the two labels) plus the value.

    The value is the text after the last comma; the key is split on ``", "``.
    Interval keys ending in the out-of-bounds text give null labels.
    """
    key, value = split_report_line(F.col(line_col))
    value = value.cast("long").alias(value_name)
    parts = F.split(key, ", ", -1)
    if not interval_report:
        return lines.select(F.get(parts, 0).alias("level"), value)
    in_grid = F.get(parts, 1) != F.lit(OUT_OF_BOUNDS_LABEL)
    return lines.select(F.get(parts, 0).alias("level"),
                        F.when(in_grid, F.get(parts, 1)).alias("interval_first"),
                        F.when(in_grid, F.get(parts, 2)).alias("interval_last"), value)
