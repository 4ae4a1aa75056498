"""Counts over whole texts that rules and models of text quality build on, for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from logstats.llm.word_hashes import BYTE_VALUES, RangeHashes, Words, mix

SYMBOLS = b"#*$%&|<>"
#: Classes of characters: lower case, upper case, digits, white space, marks of prose, symbols, other ASCII, other.
CLASSES = ["lower", "upper", "digit", "space", "prose", "symbol", "ascii", "wide"]
#: Frequent short words of the languages that references are kept for.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be by at this from or have an they which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans par plus au sur ne se pas ce il avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus es",
}


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("ascii"), np.uint8)
    for name, members in (("lower", b"abcdefghijklmnopqrstuvwxyz"), ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          ("digit", b"0123456789"), ("space", b" \t\n\v\f\r"), ("prose", b".,;:!?'\"()-"),
                          ("symbol", SYMBOLS), ("wide", bytes(range(192, 256)))):
        table[list(members)] = CLASSES.index(name)
    table[128:192] = len(CLASSES)  # later bytes of a character count for none
    return table


_CLASS = _class_table()
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@lru_cache(maxsize=1)
def common_words() -> tuple[list[str], np.ndarray, np.ndarray]:
    """All common words, each once; their hashes in order, and the word of each hash."""
    words = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    hashes = Words(pa.array(words)).hashes()
    order = np.argsort(hashes)
    return words, hashes[order], order


class TextStatistics:
    """Per text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_distinct_words``, and the histograms ``classes`` and ``common`` (its last column counts other words).
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        n, data, bounds = len(texts), words.data, words.bounds
        text_of_byte = np.repeat(np.arange(n), np.diff(bounds))
        width = len(CLASSES) + 1
        self.classes = np.bincount(text_of_byte * width + _CLASS[data], minlength=n * width).reshape(n, width)[:, :-1]
        self.n_words = words.counts
        self.n_symbols = self._per_text(_IS_SYMBOL[data], bounds)
        self.word_chars = self.classes.sum(axis=1) - self.classes[:, CLASSES.index("space")]
        bytes_of = words.byte_hashes()
        self._count_lines(words, bytes_of)
        hashes = bytes_of.of(words.starts, words.ends)
        self._count_repeats(words, hashes)
        self._count_common(words, n)

    @staticmethod
    def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    def _count_lines(self, words: Words, bytes_of: RangeHashes) -> None:
        n = len(words.counts)
        breaks = np.flatnonzero(words.data == 10)
        starts = np.sort(np.concatenate([words.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, words.bounds[1:]]), kind="stable")
        filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[filled], ends[filled]
        text = np.searchsorted(words.bounds, starts, side="right") - 1
        key = mix(bytes_of.of(starts, ends) + text.astype(np.uint64) + (ends - starts).astype(np.uint64) * np.uint64(1 << 32))
        _, first = np.unique(key, return_index=True)
        self.n_lines = np.bincount(text, minlength=n)
        self.n_dup_lines = self.n_lines - np.bincount(text[first], minlength=n)

    def _count_repeats(self, words: Words, hashes: np.ndarray) -> None:
        n = len(words.counts)
        of_text = mix(words.text.astype(np.uint64) + np.uint64(1))
        _, first = np.unique(hashes ^ of_text, return_index=True)
        self.n_distinct_words = np.bincount(words.text[first], minlength=n)
        covered = np.zeros(len(hashes), bool)
        if len(hashes) >= 3:
            at = np.flatnonzero(words.text[:-2] == words.text[2:])
            _, group, times = np.unique(RangeHashes(hashes).of(at, at + 3) ^ of_text[at],
                                        return_inverse=True, return_counts=True)
            again = at[times[group] > 1]
            for place in range(3):
                covered[again + place] = True
        self.n_repeat_words = self._per_text(covered, words.first)

    def _count_common(self, words: Words, n: int) -> None:
        names, known, order = common_words()
        lower = np.frombuffer(words.raw.lower(), np.uint8)
        hashes = RangeHashes(BYTE_VALUES[lower]).of(words.starts, words.ends)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        column = np.where(known[at] == hashes, order[at], len(names))
        width = len(names) + 1
        self.common = np.bincount(words.text * width + column, minlength=n * width).reshape(n, width)
