"""Removal of boilerplate lines: lines that stand on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import whole_rows
from logstats.session import stored

#: A line on more than this share of a site's pages is boilerplate.
MOST_SHARE = 0.05
#: Lines on fewer pages stay, so that sites of a few pages lose nothing.
LEAST_PAGES = 5
#: A page is like a near copy of an article if this share of its words, and this many, stand in common lines.
COPIED_SHARE, COPIED_WORDS = 0.8, 50


def boilerplate_lines(pages: DataFrame, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(``site``, ``lines``): hashes of each site's boilerplate lines, from rows of (``site``, ``hashes``).

    A site has at most its average number of lines per page divided by
    ``most_share`` such lines, however many pages it has.  Lines are counted
    in each task before they meet, so a large site costs no task more.
    """
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    counted = pages.select("site", F.explode("hashes").alias("line")).groupBy("site", "line") \
        .agg(F.count(F.lit(1)).alias("with_line")).filter(F.col("with_line") >= least_pages)
    common = counted.join(totals, "site").filter(F.col("with_line") > most_share * F.col("pages"))
    return common.groupBy("site").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))


def _n_words(lines: Column) -> Column:
    return F.regexp_count(F.array_join(lines, "\n"), F.lit(r"[\p{L}\p{M}\p{N}]+"))


def _among(lines: Column, hashes: Column) -> Column:
    """Those of ``lines`` whose hashes are among ``hashes``, which may be null."""
    return F.filter(lines, lambda line: F.coalesce(F.array_contains(hashes, _line_hash(line)), F.lit(False)))


def remove_boilerplate_lines(docs: DataFrame, text: str = "text", site: str = "source",
                             most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop lines that stand on more than ``most_share`` of their site's pages.

    Returns ``row`` (the row of ``docs`` whole), ``kept`` (its text without
    those lines), ``n_lines`` and ``n_removed``.  Lines are compared without
    white space at their ends; blank lines stay.  A line counts once per page
    however often it stands there.

    A page with nearly all of its words in such lines (``COPIED_SHARE``, and
    ``COPIED_WORDS`` of them) may be one of many near copies of an article,
    whose text must not vanish with all of them.  It loses only lines that are
    boilerplate among the site's other pages, counted by themselves.  A page
    that would lose all it says stays whole.  Rows without a site form one
    site; a null text
    stays null, with no lines.
    """
    lines = F.split(F.col(f"row.`{text}`").cast("string"), "\n")
    rows = whole_rows(docs).select("row", F.coalesce(F.col(f"row.`{site}`").cast("string"), F.lit("")).alias("site"))
    blank = F.xxhash64(F.lit(""))
    hashes = F.array_remove(F.array_distinct(F.transform(F.coalesce(lines, F.array(F.lit(""))), _line_hash)), blank)
    common = stored(boilerplate_lines(rows.select("site", hashes.alias("hashes")), most_share, least_pages), "common_lines") \
        .withColumnRenamed("lines", "common")
    # Null texts and pages without words are no copies.
    n_common = _n_words(_among(lines, F.col("common")))
    copied = F.coalesce((n_common >= COPIED_WORDS) & (n_common >= COPIED_SHARE * _n_words(lines)), F.lit(False))
    others = rows.join(common, "site").filter(~copied).select("site", hashes.alias("hashes"))
    usual = boilerplate_lines(others, most_share, least_pages).withColumnRenamed("lines", "usual")
    sites = stored(common.join(usual, "site", "left"), "boilerplate")
    joined = rows.join(sites, "site", "left") \
        .select("row", lines.alias("lines"), F.when(copied, F.coalesce("usual", F.array().cast("array<bigint>"))).otherwise(F.col("common")).alias("gone"))
    left = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("gone", _line_hash(line)), F.lit(False)))
    cut = joined.select("row", "lines", left.alias("left"))
    says = F.exists("left", lambda line: _line_hash(line) != blank)
    cut = cut.select("row", "lines", F.when(says, F.col("left")).otherwise(F.col("lines")).alias("left"))
    return cut.select("row", F.array_join("left", "\n").alias("kept"),
                      F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                      F.coalesce(F.array_size("lines") - F.array_size("left"), F.lit(0)).cast("long").alias("n_removed"))
