"""Benchmark passages in training documents, found with a positional inverted index.

Test texts are cut into windows of words.  A first pass counts how often each
test word stands in the documents.  The index then holds the postings, (word,
document, position), of the words that are rarest in some window.  A posting
less the word's place in the window says where the window would start; where
the lists of a window's rare words agree, the document itself is compared.
Where they nearly agree, words may have been changed or inserted, and the
document is searched for most of the window's words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import keyed_rows
from logstats.session import stored

#: Runs of ASCII characters other than letters and digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Lists to intersect per window at most; a list more than ``LONGER`` times the shortest is left to the comparison.
LISTS, LONGER = 3, 20
#: For a near match: words by which the starts may differ, and words of a window that may be missing.
SHIFT, MISSING = 3, 2
#: Bytes of a table that is sent to every worker at most; larger ones are joined by shuffling.
MOST_SENT = 64 << 20


def _lower(word: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_WORDS), "")


def _sent(df: DataFrame) -> DataFrame:
    """Mark a table for broadcast if its measured size allows it."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= MOST_SENT else df


def test_windows(tests: DataFrame, text: str, item_id: str, window: int) -> DataFrame:
    """(``item``, ``window``, ``terms``) for each run of ``window`` words of a test text, or all words of a shorter one.

    ``window`` is a hash of the words.
    """
    items = tests.select(F.col(item_id).cast("string").alias("item"), F.transform(_words(F.col(text)), _lower).alias("w"))
    last = F.greatest(F.array_size("w") - window, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, F.lit(window)))
    return items.filter(F.array_size("w") > 0).select("item", F.explode(runs).alias("terms")) \
        .select("item", F.xxhash64("terms").alias("window"), "terms")


def _rare_terms(windows: DataFrame, words: DataFrame) -> DataFrame:
    """(``term``, ``window``, ``place``, ``size``, ``rank``, ``lists``, ``whole``): the rarest words of each window.

    Windows with more than ``MISSING`` words that no document has are left out; those with any are not ``whole``.
    """
    places = windows.dropDuplicates(["window"]).select("window", F.array_size("terms").alias("size"), F.posexplode("terms").alias("place", "term"))
    places = stored(places, "test_terms")
    counts = words.join(_sent(places.select("term").distinct()), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    of_window = Window.partitionBy("window")  # at most as many rows as a window has words
    ranked = places.join(counts, "term") \
        .withColumn("found", F.count(F.lit(1)).over(of_window)) \
        .withColumn("rank", F.row_number().over(of_window.orderBy("n", "place"))) \
        .withColumn("least", F.min("n").over(of_window)) \
        .filter((F.col("found") >= F.col("size") - MISSING) & (F.col("rank") <= LISTS) & (F.col("n") <= LONGER * F.col("least")))
    return stored(ranked.withColumn("lists", F.count(F.lit(1)).over(of_window))
                  .select("term", "window", "place", "size", "rank", "lists", (F.col("found") == F.col("size")).alias("whole")), "rare_terms")


def find_passages(docs: DataFrame, tests: DataFrame, text: str = "text", item_id: str = "item_id",
                  test_text: str = "text", window: int = 10, near_too: bool = True) -> DataFrame:
    """Mark the passages that documents share with test texts.

    Returns ``row`` (the row of ``docs`` whole), ``n_words``, ``spans`` (first
    word and number of words of each occurring window, in order), ``n_hit``
    (words inside any of them), ``items`` (ids of the test texts they come
    from, as strings in order, nulls left out) and ``near_items`` (the same for
    windows of which all but ``MISSING`` words stand close together, exact ones
    included; only full windows count; null unless ``near_too``, which saves
    the search for them).  A test text shorter than a
    window counts as a whole; null texts have no words.
    """
    keyed = keyed_rows(docs)
    key, own = ["k1", "k2"], F.col(f"row.`{text}`")
    windows = stored(test_windows(tests, test_text, item_id, window), "test_windows")
    rare = _rare_terms(windows, keyed.select(F.explode(_words(own)).alias("w")).select(_lower(F.col("w")).alias("term")))
    words = keyed.select(*key, F.posexplode(_words(own)).alias("at", "w")).select(*key, "at", _lower(F.col("w")).alias("term"))
    postings = stored(words.join(_sent(rare.select("term").distinct()), "term"), "postings")
    starts = postings.join(_sent(rare), "term") \
        .select(*key, "window", "size", "lists", "whole", (F.col("at") - F.col("place")).alias("start"), "rank") \
        .repartition(*key, "window")  # dealt once for both kinds of matches
    agreed = starts.filter("start >= 0 and whole").groupBy(*key, "window", "start", "size", "lists") \
        .agg(F.expr("bit_or(shiftleft(1, rank))").alias("ranks")).filter(F.bit_count("ranks") == F.col("lists"))
    # Any two starts that differ by up to SHIFT share one of the overlapping stretches.
    stretch = F.floor(F.col("start") / (SHIFT + 1))
    close = starts.filter(F.col("size") == window).withColumn("stretch", F.explode(F.array(stretch, stretch + 1))) \
        .groupBy(*key, "window", "stretch", "size", "lists").agg(F.expr("bit_or(shiftleft(1, rank))").alias("ranks")) \
        .filter(F.bit_count("ranks") >= F.least("lists", F.lit(2))) \
        .select(*key, "window", ((F.col("stretch") - 1) * (SHIFT + 1)).cast("int").alias("start"), "size", F.lit(True).alias("near"))
    items = windows.groupBy("window").agg(F.collect_set("item").alias("items"), F.first("terms").alias("terms"))
    both = agreed.select(*key, "window", "start", "size", F.lit(False).alias("near"))
    both = both.unionByName(close) if near_too else both
    place = F.struct("start", "size", "window", "items", "near", F.when(F.col("near"), F.col("terms")).alias("terms"))
    places = both.join(_sent(items), "window").groupBy(*key).agg(F.collect_list(place).alias("places"))
    # One-element explode: the words of a document are cut once, not again for each place.
    compared = keyed.join(places, key, "left").select("row", "places", F.explode(F.array(_words(own))).alias("w"))
    same = F.filter("places", lambda p: ~p["near"] & (F.xxhash64(
        F.transform(F.slice("w", p["start"] + 1, p["size"]), _lower)) == p["window"]))

    def most_words(p: Column) -> Column:
        first = F.greatest(p["start"] - SHIFT, F.lit(0))
        around = F.transform(F.slice("w", first + 1, p["start"] + p["size"] + 3 * SHIFT + 1 - first), _lower)
        # A word that a window repeats must be near as often.
        there = F.aggregate(F.array_distinct(p["terms"]), F.lit(0), lambda n, term: n + F.least(
            *[F.array_size(F.filter(words, lambda x: x == term)) for words in (p["terms"], around)]))
        return p["near"] & (F.array_size(F.array_except(p["terms"], around)) <= MISSING) & (there >= p["size"] - MISSING)

    near = F.array_sort(F.array_distinct(F.flatten(F.transform(F.filter("places", most_words), lambda p: p["items"]))))
    found = compared.select("row", F.array_size("w").cast("long").alias("n_words"), F.explode(F.array(same)).alias("found"),
                            (F.coalesce(near, F.array()) if near_too else F.lit(None)).cast("array<string>").alias("near_items"))
    spans = F.array_sort(F.transform("found", lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size"))))
    found = found.select("row", "n_words", F.coalesce(spans, F.array().cast("array<struct<start:int,size:int>>")).alias("spans"),
                         F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"), "near_items")
    return found.select("row", "n_words", "spans", _covered(F.col("spans")).alias("n_hit"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "near_items")


def _covered(spans: Column) -> Column:
    """Number of words in spans that are in order and may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(sofar: Column, span: Column) -> Column:
        end = F.greatest(sofar["end"], (span["start"] + span["size"]).cast("long"))
        return F.struct((sofar["n"] + end - F.greatest(sofar["end"], span["start"].cast("long"))).alias("n"), end.alias("end"))

    return F.coalesce(F.aggregate(spans, start, add, lambda x: x["n"]), F.lit(0).cast("long"))
