"""Removal of word passages that repeat anywhere in a corpus.

A window is a run of ``window`` words of one document.  Each window names one
of its shorter word runs, the one with the smallest hash, as its anchor; equal
windows name equal anchors at equal places.  Consecutive windows with one
anchor form a segment, about one for every dozen words.

A first pass counts the anchors of each partition in a count-min sketch.  The
merged sketch never counts an anchor, and so a window, too low.  A second pass
takes only segments whose windows may repeat by that estimate, and groups them
exactly: equal segments first, then the single windows of segments that are
equal only in part.  The sketch grows with the texts up to ``MOST_WIDTH``; a
corpus that fills it beyond that only sends more segments to the exact step.

Windows are told apart by 128 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logstats.llm.arrow_rows import keyed_rows, pieces
from logstats.llm.word_hashes import RangeHashes, Words, mix
from logstats.session import stored

ANCHOR_WORDS = 12
#: Rows of the sketch, and bytes of text for each counter of a row: some five counters for every anchor.
SKETCH_ROWS, BYTES_A_COUNTER = 2, 16
#: Bounds of a row's counters.  One bit of each is sent to all executors: 256 MB at most, from 16 GB of text on.
LEAST_WIDTH, MOST_WIDTH = 1 << 20, 1 << 30
_BLOCK = 1 << 20
#: Counters touched that a task gathers before it passes them on.
_GATHERED = 1 << 22
_PLACE = np.uint64((1 << 28) - 1)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


class _Segments:
    """The segments of some texts: ``start`` (word), ``size`` (windows), ``anchor`` and ``content`` hashes."""

    def __init__(self, texts: pa.Array, window: int):
        words = Words(texts)
        self.window, self.words = window, words
        self.start = self.size = np.zeros(0, np.int64)
        self.anchor = self.content = np.zeros(0, np.uint64)
        if len(words.starts) < window:
            return
        self._hashes = words.hashes()
        runs = RangeHashes(self._hashes)
        at = np.arange(len(self._hashes) - ANCHOR_WORDS + 1)
        short = runs.of(at, at + ANCHOR_WORDS)
        named = _least_of_each((short & ~_PLACE) | at.astype(np.uint64), window - ANCHOR_WORDS + 1) & _PLACE
        inside = np.flatnonzero(words.text[:len(named)] == words.text[window - 1:])
        if not len(inside):
            return
        named = named[inside].astype(np.int64)
        new = np.flatnonzero(np.diff(named, prepend=-1))
        self.start, self.size = inside[new], np.diff(new, append=len(named))
        self.anchor = short[named[new]]
        self.content = runs.of(self.start, self.start + self.size + window - 1)

    def windows(self, chosen: np.ndarray) -> pa.ListArray:
        """Hashes of the windows of the chosen segments."""
        size = self.size[chosen]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[chosen] - ends + size, size)
        hashes = RangeHashes(mix(self._hashes ^ np.uint64(0x5851F42D4C957F2D))).of(at, at + self.window)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes.view(np.int64)))


def sketch_width(text_bytes: int) -> int:
    """Counters in each row of the sketch for texts of so many bytes; a power of two."""
    return min(max(1 << (text_bytes // BYTES_A_COUNTER).bit_length(), LEAST_WIDTH), MOST_WIDTH)


def _cells(anchors: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The counter of each anchor in each row of the sketch."""
    for row in range(SKETCH_ROWS):
        yield (mix(anchors + np.uint64(row + 1)) % np.uint64(width)).astype(np.int64) + row * width


def _partition_sketch(window: int, width: int):
    """The counters that a partition's anchors touch, by blocks: twice the place in the block, plus one if touched again."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for _, texts in pieces(batch, "text"):
                gathered += _cells(_Segments(texts, window).anchor, width)
                if sum(map(len, gathered)) > _GATHERED:
                    yield _by_block(gathered)
                    gathered = []
        if gathered:
            yield _by_block(gathered)
    return count


def _by_block(gathered: list[np.ndarray]) -> pa.RecordBatch:
    cell, n = np.unique(np.concatenate(gathered), return_counts=True)
    marks = (cell % _BLOCK * 2 + (n > 1)).astype(np.uint32)
    block, first = np.unique(cell // _BLOCK, return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array([m.tobytes() for m in np.split(marks, first[1:])]
                                                                             if len(block) else [], pa.binary())],
                                      names=["block", "marks"])


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of equal blocks, which come one after another; yields a bit for each that reached two."""
    rows = ((block.as_py(), marks.as_py()) for batch in batches for block, marks in zip(*batch.columns, strict=True))
    for block, parts in groupby(rows, key=itemgetter(0)):
        counters = np.zeros(_BLOCK, np.uint8)
        for _, part in parts:
            marks = np.frombuffer(part, np.uint32)
            at = marks >> 1
            counters[at] = np.minimum(counters[at] + 1 + (marks & 1), 2)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(counters > 1).tobytes()], pa.binary())],
                                         names=["block", "twice"])


def _repeated_cells(docs: DataFrame, window: int) -> bytes:
    """The merged sketch of all partitions: a bit for each counter that reached two.

    The blocks to merge grow in number with the texts, so no task gets the sketches of all partitions.
    """
    width = sketch_width(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    parts = docs.select("text").mapInArrow(_partition_sketch(window, width), "block int, marks binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merge_blocks, "block int, twice binary")
    sketch = bytearray(SKETCH_ROWS * width // 8)
    for block, twice in merged.toLocalIterator():
        sketch[block * _BLOCK // 8:(block + 1) * _BLOCK // 8] = twice
    return bytes(sketch)


def _may_repeat(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cells in _cells(anchors, len(sketch) * 8 // SKETCH_ROWS):
        found &= sketch[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 == 1
    return found


def _candidates(sketch: Broadcast, window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                segments = _Segments(texts, window)
                chosen = np.flatnonzero(_may_repeat(twice, segments.anchor))
                if not len(chosen):
                    continue
                doc = segments.words.text[segments.start[chosen]]
                _, new = np.unique(segments.content[chosen], return_index=True)
                told = np.zeros(len(chosen), bool)
                told[new] = True  # windows once for equal segments
                windows = segments.windows(chosen[told])
                take = pa.array(np.where(told, np.cumsum(told) - 1, 0), mask=~told)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(doc)), rows.column(1).take(pa.array(doc)),
                     pa.array((segments.start[chosen] - segments.words.first[doc]).astype(np.int32)),
                     pa.array(segments.anchor[chosen].view(np.int64)), pa.array(segments.content[chosen].view(np.int64)),
                     windows.take(take)],
                    names=["k1", "k2", "start", "anchor", "content", "windows"])
    return find


def _repeated_segments(found: DataFrame) -> DataFrame:
    """(anchor, content, mask) of segments with windows that start elsewhere too; mask has a bit for each."""
    by = ["anchor", "content"]
    segments = stored(found.groupBy(*by).agg(F.count(F.lit(1)).alias("copies"),
                                             F.first("windows", ignorenulls=True).alias("windows")), "segments")
    whole = segments.filter("copies > 1").select(*by, F.expr("shiftleft(1L, size(windows)) - 1").alias("mask"))
    # Single segments with a neighbour of the same anchor may still share some windows with it.
    windows = segments.select("anchor", "copies", F.explode("windows").alias("hash"))
    repeated = stored(windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).filter("n > 1")
                      .select("anchor", "hash"), "repeated_windows")
    single = segments.filter("copies = 1").select(*by, F.posexplode("windows").alias("place", "hash"))
    part = single.join(repeated, ["anchor", "hash"]).groupBy(*by).agg(F.expr("bit_or(shiftleft(1L, place))").alias("mask"))
    return stored(whole.union(part), "repeated_segments")


def _without_repeats(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in pieces(batch, "text"):
                words = Words(texts)
                edges = np.zeros(len(words.starts) + 1, np.int64)
                spans = rows.column(rows.schema.get_field_index("spans"))
                doc = np.repeat(np.arange(len(spans)), np.diff(_list_bounds(spans)))
                span = spans.flatten()
                start = span.field(0).to_numpy() + words.first[doc]
                mask = span.field(1).to_numpy()
                for place in range(int(mask.max()).bit_length() if len(mask) else 0):
                    at = start[mask >> place & 1 == 1] + place
                    edges += np.bincount(at, minlength=len(edges)) - np.bincount(at + window, minlength=len(edges))
                kept = np.cumsum(edges[:-1]) == 0
                left = [words.raw[i:j] for i, j in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)]
                bounds = np.concatenate([[0], np.cumsum(kept)])[words.first].tolist()
                text = [b" ".join(left[i:j]).decode() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                removed = words.counts - np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(text, pa.string())], names=["row", "n_words", "n_removed", "kept"])
    return cut


def _list_bounds(lists: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that starts anywhere else in the corpus too.

    Words are what white space leaves.  Windows are judged on the texts as
    given.  Returns ``row`` (the row of ``docs`` whole), ``n_words``,
    ``n_removed`` and ``kept``, the words left with one space between them.
    Repeated rows are copies of each other like any documents; a null text has
    no words; texts shorter than a window stay whole.
    """
    if not ANCHOR_WORDS < window < ANCHOR_WORDS + 62:
        raise ValueError(f"window must be between {ANCHOR_WORDS + 1} and {ANCHOR_WORDS + 61} words, got {window}")
    # Rows are named by their content: rows that are equal in it lose the same words.
    keyed = keyed_rows(docs)
    words_of = F.coalesce(F.col(f"row.`{text}`").cast("string"), F.lit("")).alias("text")
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(keyed.select(words_of), window))
    found = stored(keyed.select("k1", "k2", words_of).mapInArrow(
        _candidates(sketch, window),
        "k1 bigint, k2 int, start int, anchor bigint, content bigint, windows array<bigint>"), "segments_found")
    spans = found.select("k1", "k2", "start", "anchor", "content").join(_repeated_segments(found), ["anchor", "content"])
    spans = spans.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "mask")).alias("spans"))
    joined = keyed.join(spans, ["k1", "k2"], "left") \
        .select("row", words_of, F.coalesce("spans", F.array().cast("array<struct<start:int,mask:bigint>>")).alias("spans"))
    layout = StructType([keyed.schema["row"], *StructType.fromDDL("n_words bigint, n_removed bigint, kept string")])
    return joined.mapInArrow(_without_repeats(window), layout)
