"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

All rows are scored against a stated set of anchors.  Each vector is stored
with one-bit codes: it is rotated, the signs of its components are a code, its
alignment with the code is stored, and what the code leaves over is coded
again.  Differing bits of two codes give an estimate of the inner product, and
the lengths of what is left over bound its error by the Cauchy-Schwarz
inequality.  Only pairs whose interval can still matter are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logstats.session import stored

#: Codes per vector; each leaves about 0.6 of the length that the ones before it left.
CODES = 5
#: Anchors searched for in one scan of the rows; they are sent to every worker.
ANCHORS_AT_ONCE = 8192
#: Rows after which a worker sets aside what is no longer good enough, and pairs that it estimates or scores at once.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 1024, 1 << 17
FLOATS, WORDS = np.dtype("<f8"), np.dtype("<u8")


def _rotation(size: int) -> np.ndarray:
    """Fixed orthonormal map of vectors of ``size`` into whole 64-bit words of dimensions."""
    wide = -(-size // 64) * 64
    return np.linalg.qr(np.random.Generator(np.random.PCG64(5)).normal(size=(wide, wide)))[0][:, :size]


@dataclass
class Codes:
    """Codes of some vectors: ``bits`` (vector, code, word), ``along`` (vector, code), and lengths left over and in all."""

    bits: np.ndarray
    along: np.ndarray
    left: np.ndarray
    length: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray) -> Codes:
        rest = vectors @ _rotation(vectors.shape[1]).T
        n, wide = rest.shape
        bits, along = np.zeros((n, CODES, wide // 64), WORDS), np.zeros((n, CODES))
        for k in range(CODES):
            signs = rest > 0
            bits[:, k] = np.packbits(signs, axis=1).view(WORDS)
            along[:, k] = np.abs(rest).mean(axis=1)
            rest -= np.where(signs, along[:, k, None], -along[:, k, None])
        return Codes(bits, along, np.linalg.norm(rest, axis=1), np.linalg.norm(vectors, axis=1))

    def packed(self) -> list[bytes]:
        return [b.tobytes() + np.array([*a, left, length], FLOATS).tobytes()
                for b, a, left, length in zip(self.bits, self.along, self.left, self.length, strict=True)]

    @staticmethod
    def unpacked(rows: pa.Array, n: int) -> Codes:
        data = np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(n, -1)
        split = data.shape[1] - 8 * (CODES + 2)
        numbers = data[:, split:].copy().view(FLOATS)
        return Codes(data[:, :split].copy().view(WORDS).reshape(n, CODES, -1), numbers[:, :CODES], numbers[:, CODES], numbers[:, CODES + 1])

    def taken(self, rows: slice) -> Codes:
        return Codes(self.bits[rows], self.along[rows], self.left[rows], self.length[rows])

    def bounds(self, others: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each vector here with each of ``others``."""
        wide = self.bits.shape[2] * 64
        about = wide * np.outer(self.along.sum(axis=1), others.along.sum(axis=1))
        for i in range(CODES):
            for j in range(CODES):
                unlike = np.bitwise_count(self.bits[:, None, i] ^ others.bits[None, :, j]).sum(axis=2, dtype=np.float64)
                about -= 2 * unlike * np.outer(self.along[:, i], others.along[:, j])
        # x.y less the product of what is coded is (rest of x).y + (coded x).(rest of y); the last digits may be rounded.
        coded = self.length + self.left
        error = np.outer(self.left, others.length) + np.outer(coded, others.left) + 1e-9 * np.outer(self.length, others.length) + 1e-6
        return about - error, about + error


def _vectors(lists: pa.Array, n: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def coded_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256) -> DataFrame:
    """(``id``, ``label``, ``vector``, ``code``) of the rows that can be scored; components are ``floor(scale * x)``.

    Rows with a null id, label or vector, or with any component null or not
    finite, are left out.  Shorter vectors count as continued with zeros.
    """
    own = F.col(f"`{vector}`").cast("array<double>")
    whole = F.forall(own, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & own.isNotNull() & whole)
    size = usable.agg(F.max(F.array_size(own))).first()[0] or 1
    full = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.floor(scale * F.coalesce(F.get(own, i), F.lit(0.0))).cast("int"))
    usable = usable.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), full.alias("vector"))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = Codes.of(_vectors(batch.column(2), batch.num_rows)).packed() if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], names=["id", "label", "vector", "code"])

    return stored(usable.mapInArrow(add_codes, "id long, label long, vector array<int>, code binary"), "coded_vectors")


@dataclass
class Requests:
    """For each request an anchor (its place in the lists here) and the least and greatest score that it asks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: Codes
    anchor: np.ndarray
    least: np.ndarray
    greatest: np.ndarray


def _best(request: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` of each request: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, request))
    request, ids, scores = request[order], ids[order], scores[order]
    place = np.arange(len(request)) - np.searchsorted(request, request)
    return request[place < k], ids[place < k], scores[place < k]


def _search(coded: DataFrame, wanted: Requests, k: int, same_label: bool) -> DataFrame:
    """(``request``, ``id``, ``score``, ``rank``): the first ``k`` rows for each request, with the anchor's label or without it."""
    sent = coded.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        floor = asked.least.astype(np.float64)  # what a score must reach, rising as better rows are found
        for rows in (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
            n = rows.num_rows
            ids, labels = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            vectors, codes = _vectors(rows.column(2), n), Codes.unpacked(rows.column(3), n)
            step, new = PAIRS_AT_ONCE // n, [found]
            for first in range(0, len(asked.ids), step):
                part = slice(first, first + step)
                low, high = asked.codes.taken(part).bounds(codes)
                alike = ((asked.labels[part, None] == labels) == same_label) & (asked.ids[part, None] != ids)
                begin, end = np.searchsorted(asked.anchor, [first, first + step])
                own = asked.anchor[begin:end] - first
                request, row = np.nonzero(alike[own] & (high[own] >= floor[begin:end, None]) & (low[own] <= asked.greatest[begin:end, None]))
                for some in range(0, len(row), PAIRS_AT_ONCE):
                    these, of = row[some:some + PAIRS_AT_ONCE], request[some:some + PAIRS_AT_ONCE] + begin
                    scores = np.einsum("ij,ij->i", asked.vectors[asked.anchor[of]], vectors[these]).astype(np.int64)
                    fits = (scores >= floor[of]) & (scores <= asked.greatest[of])
                    new.append((of[fits], ids[these[fits]], scores[fits]))
            found = _best(*map(np.concatenate, zip(*new, strict=True)), k)
            last = np.flatnonzero(np.bincount(found[0], minlength=len(floor)) == k)
            floor[last] = found[2][np.searchsorted(found[0], last, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["request", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("request").orderBy(F.desc("score"), "id"))
    best = coded.select("id", "label", "vector", "code").mapInArrow(scan, "request long, id long, score long")
    return best.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(coded: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, greatest: int = 90) -> DataFrame:
    """The hardest negatives for each anchor and positive, from ``coded_vectors``.

    ``anchors`` says which rows are anchors.  An anchor's positives are the
    other rows of its label with the highest scores; a score is the inner
    product with the anchor, ties go to the smaller id.  Negatives have
    another label and between ``least`` and ``greatest`` percent of the
    positive's score.  Rows with an anchor's own id are never its partners;
    rows with one id and label several times count each time.

    Returns (``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``).  Anchors are taken a bounded
    number at a time, each time against all rows.
    """
    spark = coded.sparkSession
    chosen = coded.filter(anchors)
    blocks = 1 + chosen.count() // ANCHORS_AT_ONCE
    chosen = stored(chosen.repartition(blocks).withColumn("block", F.spark_partition_id()), "anchors")
    results = []
    for block in range(blocks):
        table = chosen.filter(F.col("block") == block).orderBy("id").toArrow()
        n = table.num_rows
        if not n:
            continue
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = _vectors(table["vector"].combine_chunks(), n)
        own = ids, labels, vectors, Codes.of(vectors)
        any_score = np.iinfo(np.int64)
        close = _search(coded, Requests(*own, np.arange(n), np.full(n, any_score.min), np.full(n, any_score.max)), positives, True)
        pairs = close.orderBy("request", "rank").toArrow()
        anchor, score = pairs["request"].to_numpy(), pairs["score"].to_numpy()
        wanted = Requests(*own, anchor, -(-least * score // 100), greatest * score // 100)
        found = stored(_search(coded, wanted, negatives, False), "hard_negatives")
        asked = pa.table({"request": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": pairs["id"], "positive_score": score})
        results.append(found.join(F.broadcast(spark.createDataFrame(asked)), "request"))
    columns = ["anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    if not results:
        empty = "request long, id long, score long, rank int, anchor_id long, positive_id long, positive_score long"
        results = [spark.createDataFrame([], empty)]
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole.select(*columns)
