"""Exact top-k with ties, without gathering a whole group into one task.

``rank`` is 1 + the number of rows of the same group with a greater score, so
rows tied at the edge are all kept.  Instead of a window over each (possibly
huge) group, the job first builds a histogram of scores per group (partial
aggregation keeps it small), ranks the histogram, and keeps the rows whose
(group, score) survives.  A group can have at most ``k`` surviving scores, so
the surviving set has at most ``groups * k`` rows and is broadcast when the
caller knows the number of groups is bounded.  The window that ranks the
histogram sees one row per distinct score of a group: at most 31 match
lengths, or for message counts at most about ``sqrt(2 * rows)`` distinct
values, never the group's rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_scores(hist: DataFrame, by: list[str], score: str, k: int) -> DataFrame:
    """The scores that rank within the top ``k`` of their group, with ``rank`` (int).

    ``hist`` has the number of rows, ``n_rows``, of each score; the sums may pass the range of an int.
    """
    higher_first = Window.partitionBy(*by).orderBy(F.col(score).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("_rank", F.coalesce(F.sum("n_rows").over(higher_first), F.lit(0)) + 1)
    return ranked.filter(F.col("_rank") <= k).select(*by, score, F.col("_rank").cast("int").alias("rank"))


def top_k_with_ties(df: DataFrame, by: list[str], score: str, k: int,
                    bounded_groups: bool = False) -> DataFrame:
    """Rows of ``df`` whose score ranks within the top ``k`` of their ``by`` group; adds ``rank`` (int).

    Rows with a null score are not ranked.  Set ``bounded_groups`` when the
    number of groups is known to be small (for example the four levels).
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    scored = df.filter(F.col(score).isNotNull())
    ranked = rank_scores(scored.groupBy(*by, score).agg(F.count(F.lit(1)).alias("n_rows")), by, score, k)
    if bounded_groups:
        ranked = F.broadcast(ranked)
    return scored.join(ranked, on=[*by, score], how="inner")
