"""When the error rate of a service shifted for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.operators import records as O
from logstats.sources.tables import log_files, log_lines

#: Gain in log-likelihood that a shift needs beyond the logarithm of the number of days it could fall on.
LEAST_GAIN = 5.0


def _log_likelihood(errors: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Of so many errors among so many records, at the rate that suits them best."""
    rate = np.clip(errors / records, 1e-12, 1 - 1e-12)
    return errors * np.log(rate) + (records - errors) * np.log1p(-rate)


def day_to_day_variation(errors: np.ndarray, records: np.ndarray) -> float:
    """How much more the rates of neighbouring days differ than chance alone explains; at least 1.

    The median difference counts, which a few lasting shifts hardly move.
    """
    if len(errors) < 3:
        return 1.0
    both = (errors[1:] + errors[:-1]) / (records[1:] + records[:-1])
    chance = both * (1 - both) * (1 / records[1:] + 1 / records[:-1])
    squares = np.diff(errors / records) ** 2 / np.where(chance > 0, chance, 1)
    return max(1.0, float(np.median(squares)) / 0.455)  # the median square of a standard normal number


def steady_periods(errors: np.ndarray, records: np.ndarray, least_gain: float = LEAST_GAIN) -> list[int]:
    """First places of the periods of steady rate in a series of days, the first period's included.

    A period is cut where two rates explain it best, as long as they do so
    clearly better than one, given how much the rate varies from day to day.
    """
    sum_errors, sum_records = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (errors, records))
    needed = day_to_day_variation(errors, records) * (least_gain + np.log(max(len(errors), 1)))
    starts, open_periods = [0], [(0, len(errors))]
    while open_periods:
        a, b = open_periods.pop()
        if b - a < 2:
            continue
        cut = np.arange(a + 1, b)
        parts = [_log_likelihood(sum_errors[j] - sum_errors[i], sum_records[j] - sum_records[i]) for i, j in ((a, cut), (cut, b), (a, b))]
        gain = parts[0] + parts[1] - parts[2]
        best = int(np.argmax(gain))
        if gain[best] > needed:
            starts.append(int(cut[best]))
            open_periods += [(a, starts[-1]), (starts[-1], b)]
    return sorted(starts)


def _periods_of_service(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("log_date", ignore_index=True)
    starts = steady_periods(days["n_errors"].to_numpy(float), days["n_records"].to_numpy(float))
    period = np.searchsorted(starts, np.arange(len(days)), side="right")
    out = days.groupby(period).agg(first_date=("log_date", "min"), last_date=("log_date", "max"), n_days=("log_date", "size"),
                                   n_records=("n_records", "sum"), n_errors=("n_errors", "sum"))
    out["error_share"] = out["n_errors"] / out["n_records"]
    out["share_before"] = out["error_share"].shift()
    out.insert(0, "service", days["service"].iloc[0])
    return out


def error_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which the error rate of a service was steady; each but the first begins with a lasting shift.

    Returns (``service``, ``first_date``, ``last_date``, ``n_days``: days with
    records, ``n_records``, ``n_errors``, ``error_share``, ``share_before``:
    that of the period before, null in the first).  Each shard line counts
    once.  Lines are summed per shard, then per day, so what one service's
    series needs is a row for each of its days.  Shards without a service count
    as one service without a name; unlisted shards and those without a day are left out.
    """
    recs = O.with_fields(log_lines(spark, data_dir, ["file_id", "line_no", "value"])).filter(F.col("is_record"))
    per_line = recs.select("file_id", "line_no", (F.col("level") == "ERROR").alias("is_error")).dropDuplicates(["file_id", "line_no"])
    per_shard = per_line.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"), F.count_if("is_error").alias("n_errors"))
    files = log_files(spark, data_dir, ["file_id", "log_date", "service"]).filter(F.col("log_date").isNotNull())
    per_day = per_shard.join(files, "file_id").groupBy("service", "log_date").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_errors").alias("n_errors"))
    return per_day.groupBy("service").applyInPandas(
        _periods_of_service, "service string, first_date date, last_date date, n_days bigint, n_records bigint, "
                             "n_errors bigint, error_share double, share_before double")
