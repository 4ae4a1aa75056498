"""A toxicity classifier: a factorization machine over hashed terms.

Terms are words and their beginnings, each hashed to a slot.  The machine has
a weight for each slot and, through a short vector for each, a weight for
every pair of slots, so that two terms can mean more together than alone.
A term counts the more in a text the better it tells toxic texts from others by
itself.  None is left out for that: terms that say little alone may say much
beside another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import add_columns, pieces
from logstats.llm.word_hashes import BYTE_VALUES, RangeHashes, Words

SLOTS = 1 << 20
#: Most labelled texts to learn from, taken by a hash of their ids; fewest of them that a term must stand in.
MOST_LABELLED, LEAST_TEXTS = 12_000, 3
#: Chi-square statistic at which a term counts half as much as it can.
HALF_TOLD = 20
#: Lengths in bytes of the beginnings of words that count as terms.
BEGINNINGS = (5, 7)
FACTORS, ROUNDS, RATE, DECAY = 4, 25, 0.02, 1e-4
#: Texts in a step of learning at least, and steps in a round at most.
BATCH, STEPS = 256, 32

_PARTS_WORDS = ~np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)])


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of the terms of each text, each pair once, in order."""
    words = Words(texts, lower=True, between=_PARTS_WORDS)
    hashes, length = words.byte_hashes(), words.ends - words.starts
    found = [hashes.of(words.starts, words.ends)]
    of = [words.text]
    for n in BEGINNINGS:
        long = length > n
        found.append(hashes.of(words.starts[long], words.starts[long] + n) + np.uint64(n))
        of.append(words.text[long])
    pairs = np.unique(np.concatenate(of) * SLOTS + (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64))
    return pairs // SLOTS, pairs % SLOTS


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each of ``first`` up to the next."""
    sums = np.zeros((len(first) - 1, values.shape[1]), np.float32)
    some = first[1:] > first[:-1]
    if some.any():
        sums[some] = np.add.reduceat(values, first[:-1][some], axis=0)
    return sums


@dataclass
class FactorizationMachine:
    """``bias`` and, for each slot, a row of ``values``: its weight, then its vector; zeros where nothing was learnt."""

    bias: float
    values: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        text, slot = _slots(texts)
        return _chance(_odds(self.bias, self.values[slot], np.searchsorted(text, np.arange(len(texts) + 1)))[0])


def _odds(bias: float, own: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text from the rows ``own`` of its terms, and those rows' sums."""
    sums = _sums(own, first)
    squares = _sums((own[:, 1:] ** 2).sum(axis=1, keepdims=True), first)[:, 0]
    return bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds.astype(np.float64), -30, 30)))


def train(slot: np.ndarray, first: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    """Fit to texts by logistic loss with Adam steps; text i has the slots from ``first[i]`` up to ``first[i + 1]``."""
    machine = FactorizationMachine(0.0, np.zeros((SLOTS, FACTORS + 1), np.float32))
    share = labels.mean() if len(labels) else 0.5
    machine.bias = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not 0 < share < 1:
        return machine
    texts = np.bincount(slot, minlength=SLOTS)
    toxic = np.bincount(slot, np.repeat(labels, np.diff(first)), minlength=SLOTS)
    known = np.flatnonzero(texts >= LEAST_TEXTS)
    expected = texts[known] * share
    told = (toxic[known] - expected) ** 2 / expected / (1 - share)
    counts = (told / (told + HALF_TOLD)).astype(np.float32)[:, None]
    # From here on only the known slots, by their places among them.
    place = np.full(SLOTS, -1, np.int32)
    place[known] = np.arange(len(known))
    column = place[slot]
    first = np.concatenate([[0], np.cumsum(column >= 0)])[first]
    column = column[column >= 0]

    pick = np.random.Generator(np.random.PCG64(11))
    values = np.zeros((len(known), FACTORS + 1), np.float32)
    values[:, 1:] = pick.normal(0, 0.05, (len(known), FACTORS))
    mean, spread, step = np.zeros_like(values), np.zeros_like(values), 0
    batch = max(BATCH, -(-len(labels) // STEPS))
    for _ in range(ROUNDS):
        order = pick.permutation(len(labels))
        for rows in (order[i:i + batch] for i in range(0, len(order), batch)):
            step += 1
            size = first[rows + 1] - first[rows]
            starts = np.concatenate([[0], np.cumsum(size)])
            at = column[np.arange(starts[-1]) + np.repeat(first[rows] - starts[:-1], size)]
            own = (values * counts)[at]
            odds, sums = _odds(machine.bias, own, starts)
            off = ((_chance(odds) - labels[rows]) / len(rows)).astype(np.float32)
            pull = np.repeat(sums, size, axis=0) - own
            pull[:, 0] = 1
            pull *= np.repeat(off, size)[:, None]
            slope = np.column_stack([np.bincount(at, pull[:, k], minlength=len(known)) for k in range(FACTORS + 1)])
            slope = (slope * counts + DECAY * values).astype(np.float32)
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope ** 2 - spread)
            values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
            machine.bias -= RATE * float(off.sum())
    machine.values[known] = values * counts
    return machine


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> FactorizationMachine:
    """Fit to the texts of ``docs`` (``_id``, ``text``) that ``labels`` (``_id``, ``toxic`` 0 or 1) covers.

    Of more than about ``most_labelled`` labels a part is taken by a hash of
    the ids.  The sample's terms, some hundred numbers for each text, are
    learnt from on the driver.
    """
    share = most_labelled / max(labels.count(), most_labelled)
    sample = labels.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in pieces(batch, "text"):
                text, slot = _slots(own)
                first = pa.array(np.searchsorted(text, np.arange(len(own) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(first, pa.array(slot, pa.int32()))],
                                                 names=["toxic", "slots"])

    labelled = docs.join(F.broadcast(sample), "_id").select("toxic", "text").mapInArrow(terms, "toxic int, slots array<int>")
    table = labelled.orderBy(F.xxhash64("slots"), "toxic").toArrow()
    slots = table["slots"].combine_chunks()
    sizes = slots.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return train(slots.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]),
                 table["toxic"].to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the chance between 0 and 1 that ``label`` would be 1.

    Learns from the rows of ``labels`` (``doc_id``, ``label``) whose label is
    given; only the text enters a score.  Null texts are scored as empty ones;
    without both labels all texts score alike.
    """
    own = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("text"))
    known = labels.filter(F.col(label).isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("toxic"))
    machine = fit(own, known)
    return add_columns(own, "text", "score double", lambda texts: [pa.array(machine.score(texts))]) \
        .select(F.col("_id").alias(doc_id), "score")
