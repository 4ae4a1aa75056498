"""Phrase search over all log lines with a stored positional index of their words.

The index has one row per word of a line: the word, where the line is and the
word's place in it.  Rows are written in order of the words, so a search reads
only the stretches of the files that hold its own.  A phrase starts where the
lists of its words agree once each is moved back by the word's place in the
phrase; the shortest list is read first, and only what is left of it meets the
others.

An index grows with the lines: shards that it doesn't hold yet are added as a
further batch, and later searches use it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstats.plans.incremental import commit_batch, committed_ids, read_committed
from logstats.plans.shards import distinct_lines, without_redeliveries
from logstats.session import fresh_path, stored
from logstats.sources.tables import log_lines

DEFAULT_PHRASES = ("caused by", "error app db pool", "queue full")
_NO_WORD = r"[^\p{L}\p{N}]+"


def line_words(text: Column) -> Column:
    """The words of a line in lower case: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), _NO_WORD), "")


def index_new_lines(spark: SparkSession, lines: DataFrame, index_dir: str) -> None:
    """Add the shards of ``lines`` that ``index_dir`` doesn't hold yet to its index, as one batch.

    A batch holds ``files`` (the shards), ``words`` (word, file_id, line_no,
    place from 0) and ``vocabulary`` (how often each word stands in it), and
    counts only once all are written.  Copies of re-delivered lines count once.
    """
    batches = committed_ids(spark, index_dir)
    new = lines.select("file_id").distinct()
    if batches:
        new = new.join(read_committed(spark, index_dir, batches, "/files"), "file_id", "left_anti")
    new = stored(new, "shards_to_index")
    if new.isEmpty():
        return

    def write(path: str) -> None:
        once = without_redeliveries(lines.select("file_id", "line_no", "value").join(new, "file_id", "left_semi"))
        words = once.select("file_id", "line_no", F.posexplode(line_words(F.col("value"))).alias("place", "word"))
        # In ranges of word and line, so that the most frequent words fill many tasks.
        words.select("word", "file_id", "line_no", "place").orderBy("word", "file_id", "line_no", "place").write.parquet(f"{path}/words")
        spark.read.parquet(f"{path}/words").groupBy("word").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/vocabulary")
        new.write.parquet(f"{path}/files")

    commit_batch(spark, index_dir, batches[-1] + 1 if batches else 0, write)


def find_phrases(spark: SparkSession, index_dir: str, phrases: tuple[str, ...]) -> DataFrame:
    """(``phrase``, ``file_id``, ``line_no``, ``n_times``) for each indexed line that holds a phrase, word for word.

    Case and what stands between the words don't matter.  A phrase without words is nowhere.
    """
    schema = "phrase string, file_id bigint, line_no bigint, n_times bigint"
    batches = committed_ids(spark, index_dir)
    asked = {r.phrase: r.words for r in spark.createDataFrame([(p,) for p in phrases], "phrase string")
             .select("phrase", line_words(F.col("phrase")).alias("words")).collect()}
    found = [spark.createDataFrame([], schema)]
    if batches:
        words = read_committed(spark, index_dir, batches, "/words")
        counts = read_committed(spark, index_dir, batches, "/vocabulary") \
            .filter(F.col("word").isin(sorted({w for own in asked.values() for w in own}))).groupBy("word").agg(F.sum("n").alias("n"))
        often = {r.word: r.n for r in counts.collect()}  # one row for each word asked for
        for phrase, own in asked.items():
            if own and all(w in often for w in own):
                starts = [words.filter(F.col("word") == own[i]).select("file_id", "line_no", (F.col("place") - i).alias("start"))
                          for i in sorted(range(len(own)), key=lambda i: (often[own[i]], i))]
                agreed = reduce(lambda left, more: left.join(more, ["file_id", "line_no", "start"]), starts)
                found.append(agreed.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("n_times"))
                             .select(F.lit(phrase).alias("phrase"), "file_id", "line_no", "n_times"))
    return reduce(DataFrame.unionByName, found)


def search_log_lines(spark: SparkSession, data_dir: str, phrases: tuple[str, ...] = DEFAULT_PHRASES,
                     index_dir: str | None = None) -> DataFrame:
    """Lines that hold any of ``phrases``, with how often each stands there.

    ``index_dir`` keeps the index for later searches; what it lacks of
    ``log_lines`` is indexed first.
    """
    index = (index_dir or fresh_path(spark, "line_index")).rstrip("/")
    lines = log_lines(spark, data_dir)
    index_new_lines(spark, lines, index)
    found = stored(find_phrases(spark, index, phrases), "phrases_found")
    texts = distinct_lines(lines.join(found.select("file_id", "line_no").distinct(), ["file_id", "line_no"]))
    return found.join(texts, ["file_id", "line_no"]).select("phrase", "file_id", "line_no", "host", "value", "n_times")


SEARCH_LOG_LINES_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, host, value, regexp_extract_all(lower(value), '[\p{L}\p{N}]+') AS words
  FROM log_lines),
phrases(phrase, asked) AS (
  VALUES ('caused by', ['caused', 'by']), ('error app db pool', ['error', 'app', 'db', 'pool']), ('queue full', ['queue', 'full'])),
found AS (
  SELECT phrase, file_id, line_no, host, value,
         len(list_filter(range(1, len(words) + 1), lambda i: words[i:i + len(asked) - 1] = asked)) AS n_times
  FROM lines, phrases)
SELECT * FROM found WHERE n_times > 0
"""
