"""A classifier of text quality: random Fourier features, ridge regression and isotonic calibration.

A few statistics of each whole text pass through random cosines, whose inner
products approximate a Gaussian kernel.  Ridge weights follow from normal
equations, which partitions sum up and which stay as small as the number of
cosines squared.  The sums are kept by fold; scores from the other folds'
weights calibrate the result by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import add_columns
from logstats.llm.text_statistics import TextStatistics
from logstats.session import stored

COSINES, WIDTH, RIDGE, FOLDS = 256, 0.7, 1e-3, 4
#: Groups of partitions whose sums are added up first.
MERGED_FIRST = 64
#: Steps of the raw score between which calibration does not tell.
BINS = 2000


def _statistics(texts: pa.Array) -> list:
    x = TextStatistics(texts)
    words, chars, lines = (np.maximum(v, 1) for v in (x.n_words, x.classes.sum(axis=1), x.n_lines))
    columns = [np.log1p(x.n_words) / 10, x.word_chars / words / 10, np.log1p(words / lines) / 5,
               x.n_symbols / words, x.n_dup_lines / lines, x.n_repeat_words / words, x.n_distinct_words / words,
               1 - x.common[:, -1] / words, *(x.classes / chars[:, None]).T]
    values = np.clip(np.column_stack(columns), 0, 2)
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))]


def _cosines(values: np.ndarray) -> np.ndarray:
    """The random Fourier features of each row of statistics, and a constant."""
    pick = np.random.Generator(np.random.PCG64(7))
    slopes, shifts = pick.normal(0, 1 / WIDTH, (values.shape[1], COSINES)), pick.uniform(0, 2 * np.pi, COSINES)
    return np.hstack([np.cos(values @ slopes + shifts) * np.sqrt(2 / COSINES), np.ones((len(values), 1))])


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    lists = batch.column(batch.schema.get_field_index(column))
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per fold: the sums of products of the features with each other and with the label."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part in (batch.slice(i, 4096) for i in range(0, len(batch), 4096)):
            x, fold = _cosines(_rows(part, "statistics")), part.column(0).to_numpy()
            y = part.column(1).to_numpy().astype(float)[:, None]
            for f in np.unique(fold):
                own = x[fold == f]
                sums[f] = sums.get(f, 0) + own.T @ np.hstack([own, y[fold == f]])
    yield from _fold_rows(sums)


def _fold_rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for fold, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([fold], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         names=["fold", "sums"])


def _merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["fold"]] = sums.get(row["fold"], 0) + np.frombuffer(row["sums"])
    yield from _fold_rows(sums)


def _weights(sums: np.ndarray) -> np.ndarray:
    square, right = sums[:, :-1], sums[:, -1]
    return np.linalg.solve(square + RIDGE * max(square[-1, -1], 1) * np.eye(len(square)), right)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by squares weighted with ``counts``."""
    blocks: list[list[float]] = []
    for value, count in zip(values, counts, strict=True):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m, i), (b, n, j) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


@dataclass
class QualityModel:
    """Ridge weights, and the share of good texts at steps of the raw score."""

    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(_cosines(statistics) @ self.weights, self.steps, self.shares)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit to rows of (``fold``, ``label``, ``statistics``); without both labels every score is their share, or 0.5."""
    layout = "fold int, sums binary"
    parts = labelled.mapInArrow(_sum_equations, layout)
    # In two steps, so that no task gets the sums of all partitions.
    some = parts.repartition("fold", F.spark_partition_id() % MERGED_FIRST).mapInArrow(_merge_sums, layout)
    merged = some.repartition(FOLDS, "fold").mapInArrow(_merge_sums, layout).collect()
    sums = {r.fold: np.frombuffer(r.sums).reshape(COSINES + 1, COSINES + 2) for r in sorted(merged)}
    total = sum(sums.values(), np.zeros((COSINES + 1, COSINES + 2)))
    rows, good = total[-1, -2], total[-1, -1]
    if not 0 < good < rows:
        share = good / rows if rows else 0.5
        return QualityModel(np.zeros(COSINES + 1), np.array([0.0]), np.array([share]))
    others = {f: _weights(total - s) for f, s in sums.items()}

    def held_out_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fold = _cosines(_rows(batch, "statistics")), batch.column(0).to_numpy()
            score = np.array([row @ others[f] for row, f in zip(x, fold, strict=True)])
            step = np.clip(np.round(score * BINS / 2), -BINS, 2 * BINS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    counted = labelled.mapInArrow(held_out_scores, "step int, label int").groupBy("step") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).collect()  # one row per step at most
    step, n, share = (np.array(c, float) for c in zip(*sorted(counted), strict=True))
    # One text of either label beyond both ends keeps scores off 0 and 1 where few texts speak for them.
    shares = isotonic(np.concatenate([[share.mean()], share, [share.mean()]]), np.concatenate([[0.5], n, [0.5]]))[1:-1]
    return QualityModel(_weights(total), step * 2 / BINS, shares)


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the chance between 0 and 1 that ``label`` would be 1.

    Learns from the rows of ``labels`` (``doc_id``, ``label``) whose label is
    given; only the text enters a score.  Null texts are scored as empty ones.
    """
    known = add_columns(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")), "_text",
                        "statistics array<double>", _statistics).select("_id", "statistics")
    known = stored(known, "text_statistics")
    learnt = labels.filter(F.col(label).isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    model = fit(known.join(learnt, "_id").select(F.pmod(F.xxhash64("_id"), F.lit(FOLDS)).cast("int").alias("fold"),
                                                 "label", "statistics"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_rows(batch, "statistics")))],
                                             names=[doc_id, "score"])

    return known.mapInArrow(score, f"`{doc_id}` {known.schema['_id'].dataType.simpleString()}, score double")
