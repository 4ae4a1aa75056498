"""Words of many texts at once, and 64-bit hashes of words, word sequences and byte ranges, with numpy.

A word is a run of bytes other than space and the controls 9 to 13, so it
never crosses a UTF-8 character.  A hash is a polynomial in a fixed odd base
modulo 2^64, read off prefix sums and then mixed, so hashing all windows of a
text costs a few passes over it whatever the window's length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from logstats.llm.arrow_rows import text_buffer

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


#: A 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@lru_cache(maxsize=2)
def _powers_of_size(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _UNBASE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, ``n`` or more; sizes are rounded up to be reused."""
    return _powers_of_size(1 << max(20, int(n).bit_length()))


class RangeHashes:
    """Hashes of any range of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Words:
    """The words of some texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    i are those from ``first[i]`` up to ``first[i + 1]``; ``text`` holds the
    text of each word.  ``lower`` puts A to Z in lower case first; ``between``
    marks the byte values that part words, white space by default.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = _WHITE):
        self.raw, self.bounds = text_buffer(texts)
        if lower:
            self.raw = self.raw.lower()
        self.data = np.frombuffer(self.raw, np.uint8)
        word = ~between[self.data]
        begins, closes = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(word))]
        begins[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def byte_hashes(self) -> RangeHashes:
        return RangeHashes(BYTE_VALUES[self.data])

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return self.byte_hashes().of(self.starts, self.ends)
