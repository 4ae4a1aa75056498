"""Byte-pair encoding of texts to token ids, and decoding of ids back to vocabulary strings.

Reads a tokenizer definition (JSON) of the kind with word-end marks: text is
brought to NFC and lower case, cut into words by the definition's pattern, and
each word's UTF-8 bytes are merged pair by pair, best rank first.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from logstats.llm.arrow_rows import add_columns

#: Words remembered per worker, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 64


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary strings: itself where it prints, else 256 and up in turn."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class _Words(dict):
    """Token ids of words, as bytes; unknown words are encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Tokenizer:
    """Encodes and decodes by one definition."""

    def __init__(self, definition: str):
        made = json.loads(definition)
        model, special = made["model"], made["added_tokens"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self._strings = {i: s for s, i in vocab.items()} | {x["id"]: x["content"] for x in special}
        self._special = {x["content"]: np.uint32(x["id"]).tobytes() for x in special}
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: (left id, right id) -> (rank, id of both together)
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        characters = _byte_characters()
        self._inner = [vocab[c] for c in characters]
        self._last = [vocab[c + end] for c in characters]
        self._find = regex.compile(made["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._words = _Words(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        """Merge a word's bytes: a queue of pairs by rank, then place, over a doubly linked list of symbols.

        A merge leaves the entries of the pairs it broke in the queue; they
        are skipped when the pair now at their place gives another symbol.
        """
        raw, merges = word.encode(), self._merges
        symbols = [self._inner[b] for b in raw]
        symbols[-1] = self._last[raw[-1]]
        n = len(symbols)
        if n == 1:
            return np.uint32(symbols[0]).tobytes()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(m[0], i, m[1]) for i in range(n - 1) if (m := merges.get((symbols[i], symbols[i + 1])))]
        heapify(queue)
        while queue:
            _, i, product = heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            now = merges.get((symbols[i], symbols[j]))
            if now is None or now[1] != product:
                continue
            symbols[i], symbols[j] = product, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((product, symbols[k])):
                    heappush(queue, (m[0], i, m[1]))
            h = before[i]
            if h >= 0 and (m := merges.get((symbols[h], product))):
                heappush(queue, (m[0], h, m[1]))
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        parts = self._at_special.split(text) if "<" in text else [text]
        ids = []
        for part in parts:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                # Sigma is lowered like any letter, also at the end of a word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                ids += map(self._words.__getitem__, self._find(plain))
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of the ids, one space between them."""
        return " ".join(map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: One tokenizer per definition and Python worker.
_tokenizer = lru_cache(maxsize=2)(Tokenizer)


def _tokenize(definition: Broadcast, texts: pa.Array) -> list:
    tokenizer = _tokenizer(definition.value)
    ids = [tokenizer.encode(t) for t in texts.to_pylist()]
    return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
            pa.array([tokenizer.decode(x) for x in ids], pa.string())]


def add_tokens(docs: DataFrame, definition: str | None = None, text: str = "text") -> DataFrame:
    """Add each text's tokens: their number ``n_tokens``, their ids ``token_ids`` as little-endian unsigned
    32-bit integers, and ``decoded``, the text that the ids decode to.

    ``definition`` is the tokenizer's file, by default ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names; it is read here and sent to the
    workers.  A null or empty text has no tokens.
    """
    path = definition or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB whatever the table
    return add_columns(docs, text, "n_tokens bigint, token_ids binary, decoded string", partial(_tokenize, sent))
