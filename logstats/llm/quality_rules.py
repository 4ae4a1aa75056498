"""Rules that tell prose from junk: how far a text's histograms lie from those of known languages.

Each text has two histograms, over classes of characters and over common
words.  The same histograms summed over all documents of a language are its
reference.  A text's divergence is its Jensen-Shannon distance to the nearest
reference, the mean over both histograms.  For a language without a list of
common words, characters alone count, and its reference only serves texts with
that label, which may stand for anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import add_columns, pieces
from logstats.llm.text_statistics import CLASSES, COMMON_WORDS, TextStatistics

#: Texts of fewer words are too short for their histograms to say much, and are judged by the plain rules only.
LEAST_WORDS = 50
#: Prose of a language stays below 0.3 even in short texts; tables, shouting and text between symbols lie above 0.35.
MOST_DIVERGENCE = 0.33
#: Languages with fewer words in all documents give no reference.
LEAST_REFERENCE_WORDS = 500
#: Least share of small letters, and of letters without cases, among the characters of prose, spaces apart.
LEAST_LETTERS = 0.75
#: A text fails if more than this share of its words stands in three-word windows that it repeats.
MOST_REPEATED = 0.5

_COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "divergence double")


def _sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, texts in pieces(batch, "text"):
            counts = TextStatistics(texts)
            both = np.hstack([counts.classes, counts.common])
            languages = np.array(rows.column(0).to_pylist(), object)
            for name in set(languages) - {None}:
                sums[name] = sums.get(name, 0) + both[languages == name].sum(axis=0)
    for name, total in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(total)), pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total, pa.int64())],
            names=["lang", "bin", "n"])


def _is_prose(bins: list[int]) -> bool:
    counts = dict(zip(CLASSES, bins, strict=False))
    return counts["lower"] + counts["wide"] >= LEAST_LETTERS * (sum(counts.values()) - counts["space"])


def language_references(docs: DataFrame, text: str | Column = "text", lang: str | Column = "lang") -> dict[str, list[int]]:
    """Summed histograms of all documents of each language: some hundred numbers for each, whatever the input.

    A language whose documents don't add up to prose has an empty one.
    """
    parts = docs.select((F.col(lang) if isinstance(lang, str) else lang).cast("string").alias("lang"),
                        (F.col(text) if isinstance(text, str) else text).cast("string").alias("text")) \
        .mapInArrow(_sum_by_language, "lang string, bin int, n bigint")
    found: dict[str, list[int]] = {}
    for name, _, n in sorted(parts.groupBy("lang", "bin").agg(F.sum("n")).collect()):
        found.setdefault(name, []).append(n)
    return {name: bins if _is_prose(bins) else [] for name, bins in found.items() if sum(bins[len(CLASSES):]) >= LEAST_REFERENCE_WORDS}


def _distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of counts to one reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _judge(references: dict[str, list[int]]):
    known = {name: np.array(r, float) for name, r in references.items() if r}

    def compute(texts: pa.Array, langs: pa.Array) -> list:
        x = TextStatistics(texts)
        split = x.classes.shape[1]
        languages = np.array(langs.fill_null("").to_pylist(), object)
        unnamed = np.array(langs.is_null())
        refused = np.array([name in references and name not in known for name in languages], bool)
        judged = unnamed | np.array([name in references for name in languages], bool)
        nearest = np.full(len(texts), np.inf)
        for name, r in known.items():
            at = np.flatnonzero(judged if name in COMMON_WORDS else unnamed | refused | (languages == name))
            far = _distance(x.classes[at], r[:split])
            if name in COMMON_WORDS:
                far = (far + _distance(x.common[at], r[split:])) / 2
            nearest[at] = np.minimum(nearest[at], far)
        nearest[np.isinf(nearest)] = refused[np.isinf(nearest)]
        return [pa.array(c, pa.int64()) for c in (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words)] \
            + [pa.array(nearest)]
    return compute


def judge_documents(docs: DataFrame, text: str | Column = "text", references: dict[str, list[int]] | None = None,
                    most_divergence: float = MOST_DIVERGENCE, lang: str | Column = "lang") -> DataFrame:
    """Add the counts, ``divergence``, ``base_failed`` and ``kept`` to each document.

    ``base_failed``: fewer than 50 words, or over half of them repeated.
    ``kept``: the plain rules hold, and the text lies within
    ``most_divergence`` of a reference.  ``references`` default to those of
    ``docs`` itself.  Only the plain rules count for a text whose language has
    none, and its divergence is 0; a text without a language is held against
    all references, and so is one whose language isn't prose.  A null text has no words.  Columns of ``docs`` with these
    names give way.
    """
    references = language_references(docs, text, lang) if references is None else references
    counted = add_columns(docs, text, _COUNTS, _judge(references), lang)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("divergence") <= most_divergence))
