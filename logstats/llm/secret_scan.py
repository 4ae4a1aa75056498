"""Credentials in texts: by known patterns, and by formats learnt from what the patterns find.

The values that the patterns find are labelled examples of each kind.  One
automaton per kind, and some for ordinary tokens, say how likely any token
is under each; a token much likelier as a credential is one.  Tokens outside
the patterns' spans may be credentials themselves, however many.  So ordinary
are only those that a model of such tokens explains better than the labelled
credentials do, which no model can do for tokens of a credential's format.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import inf, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logstats.llm.arrow_rows import add_columns, pieces
from logstats.llm.automata import UNSEEN, Automaton

#: Pattern, group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),  # a shorter run can't hold a match
}
#: In lower case, what a text with a match of "assign" has in it. Looking for these words takes far less time than the pattern.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Kind of what only its format gives away, after the others in lists of spans.
LEARNT = "format"
KINDS = [*PATTERNS, LEARNT]
#: Characters and least length of what "assign" takes for a value; a dot at either end belongs to the sentence.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{4,}[A-Za-z0-9+/_=-]")

#: Most examples to learn from, of each kind and each combination of character classes, and fewest to learn anything.
MOST_EXAMPLES, LEAST_EXAMPLES = 2000, 20
#: Longer values teach nothing about formats; tokens of any length are scored.
LONGEST_EXAMPLE = 200
#: Most tokens are words that come again and again; so many are remembered at most and not looked at again.
MOST_REMEMBERED = 1 << 18
#: Differences that count between two models of a token, per character in natural logarithms.
MARGIN = 0.1
#: How much likelier a whole token must be as a credential, in natural logarithms: a thousand times.
EVIDENCE = log(1000)
#: How much less likely than every held-out labelled credential a credential may be; other lengths cost some of it.
SLACK = 0.5


def known_spans(text: str, longest: float = inf) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of what the patterns find, leftmost first for each kind.

    ``longest`` is the length of the longest candidate, if known: shorter ones hold no value of a longer kind.
    """
    lower = text.lower()
    possible = {kind: any(name in lower for name in NAMES) if kind == "assign" else longest >= least
                for kind, (_, _, least) in PATTERNS.items()}
    return [(m.start(), m.end(), kind, m[group]) for kind, (pattern, group, least) in PATTERNS.items() if possible[kind]
            for m in pattern.finditer(text) if len(m[group]) >= least]


def _candidates(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Tokens outside the known spans that are long enough for a value."""
    spans, i, reached = sorted(known), 0, 0
    for token in _CANDIDATE.finditer(text):
        while i < len(spans) and spans[i][0] < token.end():
            reached = max(reached, spans[i][1])
            i += 1
        if reached <= token.start():
            yield token


_CLASSES = [(name, re.compile(c)) for name, c in (("a", "[a-z]"), ("A", "[A-Z]"), ("0", "[0-9]"), (".", "[^a-zA-Z0-9]"))]


def _classes(token: str) -> str:
    """Which of lower case, upper case, digits and other characters a token has."""
    return "".join([name for name, c in _CLASSES if c.search(token)])


def _by_classes(tokens: Iterable[str]) -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {}
    for t in tokens:
        groups.setdefault(_classes(t), []).append(t)
    return groups


def _chosen(values: set[str], most: int) -> list[tuple[str, str]]:
    """(classes, value): at most ``most`` values of each combination of classes, those with the smallest hashes."""
    return [(classes, v) for classes, group in _by_classes(values).items()
            for v in sorted(group, key=lambda v: (crc32(v.encode()), v))[:most]]


class _Remembered:
    """Tokens that need no further look; those that came up longest ago are forgotten first."""

    def __init__(self):
        self._recent: set[str] = set()
        self._older: set[str] = set()

    def new_among(self, tokens: Iterable[str]) -> set[str]:
        new = set(tokens) - self._recent
        again = new & self._older
        self.add(again)
        return new - again

    def add(self, tokens: set[str]) -> None:
        if len(self._recent) + len(tokens) > MOST_REMEMBERED // 2:
            self._recent, self._older = set(), self._recent
        if len(tokens) <= MOST_REMEMBERED // 2:
            self._recent.update(t for t in tokens if len(t) <= LONGEST_EXAMPLE)


def _examples(most: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, set[str]] = {kind: set() for kind in KINDS}
        passed_over = _Remembered()  # tokens with larger hashes than enough others
        for batch in batches:
            for _, texts in pieces(batch, "text"):
                for text in texts.to_pylist():
                    tokens = _CANDIDATE.findall(text)
                    known = known_spans(text, max(map(len, tokens), default=0))
                    for _, _, kind, value in known:
                        if len(value) <= LONGEST_EXAMPLE:
                            found[kind].add(value)
                    if known:
                        tokens = [m[0] for m in _candidates(text, known)]
                    found[LEARNT].update(t for t in passed_over.new_among(tokens) if len(t) <= LONGEST_EXAMPLE)
                for kind, values in found.items():
                    if len(values) > 20 * most:
                        found[kind] = {v for _, v in _chosen(values, most)}
                        if kind == LEARNT:
                            passed_over.add(values - found[kind])
        rows = [(kind, *chosen) for kind, values in found.items() for chosen in _chosen(values, most)]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=["kind", "classes", "value"])
    return find


def _ordinary_groups(tokens: list[str]) -> list[list[str]]:
    """Tokens with the same classes of characters together; rare combinations form one group."""
    groups = _by_classes(tokens).values()
    rare = [t for g in groups if len(g) < LEAST_EXAMPLES for t in g]
    return [g for g in [*groups, rare] if len(g) >= LEAST_EXAMPLES]


class Formats:
    """Automata of credentials and of ordinary tokens, and how likely a credential must be at least."""

    def __init__(self, examples: dict[str, list[str]]):
        labelled = [v for k, v in sorted(examples.items()) if k != LEARNT and len(v) >= LEAST_EXAMPLES]
        self._kinds = [(Automaton(v), min(map(Automaton(v[::2]).score, v[1::2])) - SLACK) for v in labelled]
        self._ordinary: list[Automaton] = []
        self._passed_over = _Remembered()  # tokens that are no credentials
        if self.ready:
            groups = map(self._without_credentials, _ordinary_groups(examples.get(LEARNT, [])))
            self._ordinary = [Automaton(g) for g in groups if g]

    def _without_credentials(self, tokens: list[str]) -> list[str]:
        """Drop tokens that a model of the others explains no better than the labelled credentials do, until none is left."""
        while len(tokens) >= LEAST_EXAMPLES:
            halves = tokens[::2], tokens[1::2]
            models = Automaton(halves[1]), Automaton(halves[0])
            left = [t for half, model in zip(halves, models, strict=True) for t in half
                    if self._as_credential(t) < model.score(t) - MARGIN]
            if len(left) == len(tokens):
                return tokens
            tokens = left
        return []

    @property
    def ready(self) -> bool:
        return bool(self._kinds)

    def _as_credential(self, token: str) -> float:
        """How likely a token is as a credential; minus infinity if it is like none."""
        return max((chance for a, least in self._kinds if (chance := a.score(token, least)) >= least), default=-inf)

    def is_credential(self, token: str) -> bool:
        """Whether a token is much likelier as a credential than as an ordinary one, per character and as a whole."""
        chance = self._as_credential(token)
        if chance == -inf:
            return False
        more = chance - max((a.score(token) for a in self._ordinary), default=log(UNSEEN))
        return more > MARGIN and more * (len(token) + 1) > EVIDENCE

    def _credentials(self, tokens: Iterable[str]) -> set[str]:
        new = self._passed_over.new_among(tokens)
        found = {t for t in new if self.is_credential(t)}
        self._passed_over.add(new - found)
        return found

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        tokens = _CANDIDATE.findall(text) if self.ready else []
        known = known_spans(text, max(map(len, tokens), default=0) if self.ready else inf)
        spans = [(a, b, kind) for a, b, kind, _ in known]
        if found := self._credentials(tokens):
            spans += [(m.start(), m.end(), LEARNT) for m in _candidates(text, known) if m[0] in found]
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def learn_formats(docs: DataFrame, text: str = "text", most_examples: int = MOST_EXAMPLES) -> Formats:
    """Learn from the values found in all documents.

    Of each kind and combination of character classes, ``most_examples``
    different values at most are learnt from, chosen by a hash.
    """
    found = docs.select(F.col(text).cast("string").alias("text")) \
        .mapInArrow(_examples(most_examples), "kind string, classes string, value string").distinct()
    place = F.row_number().over(Window.partitionBy("kind", "classes").orderBy(F.crc32(F.col("value").cast("binary")), "value"))
    examples: dict[str, list[str]] = {}
    for row in found.withColumn("place", place).filter(F.col("place") <= most_examples).sort("kind", "value").collect():
        examples.setdefault(row.kind, []).append(row.value)
    return Formats(examples)


def add_secrets(docs: DataFrame, text: str = "text", formats: Formats | None = None) -> DataFrame:
    """Add ``secrets``: kind:start:end of each credential in a text, in order of start, then of kind.

    Positions count characters; the end is exclusive.  ``formats`` default to
    those learnt from ``docs``; where too few examples exist, the patterns
    stand alone.  A null text holds none.
    """
    formats = formats or learn_formats(docs, text)

    def find(texts: pa.Array) -> list:
        return [[[f"{kind}:{a}:{b}" for a, b, kind in formats.spans(t)] for t in texts.to_pylist()]]

    return add_columns(docs, text, "secrets array<string>", find)
