"""Cheapest repair of broken conversations, so that a user and an assistant take turns.

The roles' initials of a sound conversation read ``(s?(ua)+)?``.  A message can
be kept, given the role user or assistant, or deleted, and empty messages can
be inserted.  What remains to be paid depends only on the place in the
conversation and on which role is due, so it is a short vector of costs for
each place.  These are computed backwards, kept only at every square root of
the length, and computed again a block at a time while the edits are read off
forwards.

Long conversations are cut into pieces.  The cheapest way through a piece from
each state to each other is found for all pieces at once; one pass back over
these small tables gives the costs at every cut, one pass forward the states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logstats.llm.arrow_rows import pieces
from logstats.session import stored

#: Costs of edits; a message that breaks off costs ``CUT_SHORT`` more unless it is deleted.
INSERT, REROLE, DELETE, CUT_SHORT = 3, 3, 4, 3
#: Bytes of text in a piece of a long conversation; a piece has no more messages than an Arrow batch has rows.
PIECE_BYTES = 4 << 20
WHITE = " \t\n\v\f\r"

# States: nothing yet, after the system message, after a user's, after an assistant's.
DUE = ("user", "user", "assistant", "user")
NEXT = (2, 2, 3, 2)
SOUND_ENDS = (0, 3)
#: What it costs in each state to end the conversation.
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60

#: A message as the costs see it: the state it leads to from each state (-1: it can't stay as it is), whether it must go, and what it adds.
Message = tuple[tuple[int, int, int, int], bool, int]


def _kept_in(initial: str) -> tuple[int, int, int, int]:
    return tuple(1 if initial == "s" and state == 0 else NEXT[state] if initial == DUE[state][0] else -1 for state in range(4))


_KEPT = {initial: _kept_in(initial) for initial in "sua"}
_NOT_KEPT = _kept_in("")


def _costs_before(message: Message, after: tuple) -> tuple:
    """Costs to the end from each state before a message, from those after it."""
    kept, must_go, more = message
    costs = []
    for state in range(4):
        least = DELETE + after[state]
        if not must_go:
            least = min(least, more + REROLE + after[NEXT[state]])
            if kept[state] >= 0:
                least = min(least, more + after[kept[state]])
        costs.append(least)
    costs[2] = min(costs[2], INSERT + costs[3])
    costs[3] = min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + costs[2]), min(costs[1], INSERT + costs[2]), costs[2], costs[3]


def cheapest_edits(messages: list[Message], state: int, end: tuple, last: bool) -> tuple[str, int]:
    """Initials of the cheapest edits (Delete, Insert, Keep, Rerole), the least text among equals, and the state after them.

    ``end`` holds the costs after the messages; ``last`` says that the conversation ends there.
    """
    block = isqrt(len(messages)) + 1
    checkpoints, costs = {}, end
    for i in range(len(messages) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(messages):
            checkpoints[i + 1] = costs
        costs = _costs_before(messages[i], costs)
    edits = []
    for first in range(0, len(messages), block):
        own = messages[first:first + block]
        vectors = [checkpoints[first + len(own)]]
        for message in reversed(own):
            vectors.append(_costs_before(message, vectors[-1]))
        for message in own:
            here, after = vectors.pop(), vectors[-1]
            while here[state] == INSERT + here[NEXT[state]] and here[state] != DELETE + after[state]:
                edits.append("I")
                state = NEXT[state]
            kept, must_go, more = message
            if here[state] == DELETE + after[state]:
                edits.append("D")
            elif not must_go and kept[state] >= 0 and here[state] == more + after[kept[state]]:
                edits.append("K")
                state = kept[state]
            else:
                edits.append("R")
                state = NEXT[state]
    while last and state not in SOUND_ENDS:
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def _crossing_costs(messages: list[Message]) -> list[int]:
    """Least cost from each state before the messages to each state after them, as rows of a matrix."""
    columns = []
    for to in range(4):
        costs = tuple(0 if state == to else NEVER for state in range(4))
        for message in reversed(messages):
            costs = _costs_before(message, costs)
        columns.append(costs)
    return [columns[to][state] for state in range(4) for to in range(4)]


@dataclass
class Faults:
    """What is wrong with each message of a piece, the first fault only."""

    messages: list[Message]
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0

    @staticmethod
    def of(roles: list[str], texts: list[str], repeated: list[int] | None) -> Faults:
        """``repeated``: places of messages that stood before; those that repeat one of the same piece if it is None."""
        found = Faults([])
        seen: set = set()
        again = None if repeated is None else set(repeated)
        for i, (role, text) in enumerate(zip(roles, texts, strict=True)):
            said = text.rstrip(WHITE)
            blank = not said
            duplicate = not blank and ((role, text) in seen if again is None else i in again)
            cut = not blank and not duplicate and said[-1] not in ".!?"
            if again is None:
                seen.add((role, text))
            found.blank += blank
            found.duplicate += duplicate
            found.truncated += cut
            found.messages.append((_KEPT.get(role[:1], _NOT_KEPT), blank or duplicate, CUT_SHORT * cut))
        return found


def _repaired(edits: str, state: int, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The (role, text) messages that edits leave."""
    out, i = [], 0
    for edit in edits:
        if edit == "I":
            out.append((DUE[state], ""))
        else:
            if edit != "D":
                out.append((roles[i] if edit == "K" else DUE[state], texts[i]))
            i += 1
        if edit == "K":
            state = _KEPT[out[-1][0][0]][state]
        elif edit != "D":
            state = NEXT[state]
    return out


def _cut(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows in order to one row per conversation, or per piece of a long one, numbered in order."""
    at = TaskContext.get().partitionId() << 40
    for batch in batches:
        for rows, texts in pieces(batch, "text", piece_bytes):
            owner = rows.column(0).to_pylist()
            begins = [i for i in range(len(owner)) if not i or owner[i] != owner[i - 1]]
            offsets = pa.array([*begins, len(owner)], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, x) for x in (rows.column(1), rows.column(2), texts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(begins)), pa.array(range(at, at + len(begins)), pa.int64()), *lists],
                names=["conversation", "at", "turns", "roles", "texts"])
            at += len(begins)


def _per_piece(parts: DataFrame, compute: Callable[..., tuple], added: str) -> DataFrame:
    """Keep ``conversation`` and ``at``, the first columns, and add what ``compute`` returns for the others of each row."""
    schema = StructType([*parts.schema[:2], *StructType.fromDDL(added)])
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [compute(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            new = [pa.array([m[i] for m in made], f.type) for i, f in enumerate(list(fields)[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new], names=fields.names)

    return parts.mapInArrow(run, schema)


def _carry(parts: DataFrame, backwards: bool, start: object, step: Callable, column: str, added: str) -> DataFrame:
    """Go through the pieces of each conversation in order, holding one value: (``at``, ``added``), the value before each piece.

    ``step`` gets the value and the entry of ``column`` and returns the next value.
    """
    schema = StructType.fromDDL(f"at long, {added}")
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, value = object(), start
        for batch in batches:
            values = []
            for own, entry in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if own != owner:
                    owner, value = own, start
                values.append(value)
                value = step(value, entry)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values, fields.field(1).type)], names=fields.names)

    order = F.desc("at") if backwards else F.asc("at")
    dealt = parts.select("conversation", "at", column).repartition("conversation").sortWithinPartitions("conversation", order)
    return dealt.mapInArrow(run, schema)


def _back(costs: list[int], crossing: list[int]) -> list[int]:
    return [min(crossing[4 * state + to] + costs[to] for to in range(4)) for state in range(4)]


def _surroundings(parts: DataFrame) -> DataFrame:
    """What a piece of a long conversation must know of the others, one row per such piece.

    (``at``, ``role_before``, ``turn_before``, ``last``, ``repeated``: places of
    messages that stood before, ``end``: costs after the piece, ``state`` before it.)
    """
    of = Window.partitionBy("conversation")
    heads = parts.select("conversation", "at", F.get("turns", F.array_size("turns") - 1).alias("turn"),
                         F.get("roles", F.array_size("roles") - 1).alias("role"))
    heads = heads.withColumns({"role_before": F.lag("role").over(of.orderBy("at")), "turn_before": F.lag("turn").over(of.orderBy("at")),
                               "last": F.lead("at").over(of.orderBy("at")).isNull(), "first": F.lag("at").over(of.orderBy("at")).isNull()})
    heads = stored(heads.filter(~(F.col("first") & F.col("last"))).drop("turn", "role", "first"), "long_conversations")
    long = parts.join(heads.select("at"), "at")
    said = long.select("conversation", "at", F.posexplode(F.arrays_zip("roles", "texts")).alias("i", "m")) \
        .select("conversation", F.struct("at", "i").alias("place"), "m.roles", "m.texts")
    firsts = said.groupBy("conversation", "roles", "texts").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    same = [said[c].eqNullSafe(firsts[c]) for c in ("conversation", "roles", "texts")]
    again = said.join(firsts, same[0] & same[1] & same[2]).filter(F.col("place") != F.col("first"))
    again = again.groupBy("place.at").agg(F.collect_list("place.i").alias("repeated"))

    none = F.array().cast("array<int>")
    marked = long.join(again, "at", "left").select("conversation", "at", "roles", "texts", F.coalesce("repeated", none).alias("repeated"))
    crossings = stored(_per_piece(marked, lambda *piece: (_crossing_costs(Faults.of(*piece).messages),), "crossing array<long>"), "crossings")
    ends = stored(_carry(crossings, True, list(AT_END), _back, "crossing", "end array<long>"), "costs_at_cuts")

    def leave(roles: list, texts: list, repeated: list, end: list, last: bool) -> tuple:
        messages = Faults.of(roles, texts, repeated).messages
        return ([cheapest_edits(messages, state, tuple(end), last)[1] for state in range(4)],)

    known = marked.join(ends, "at").join(heads.select("at", "last"), "at")
    exits = _per_piece(known.select("conversation", "at", "roles", "texts", "repeated", "end", "last"), leave, "exits array<long>")
    states = _carry(exits, False, 0, lambda state, exits: exits[state], "exits", "state int")
    return stored(heads.drop("conversation").join(marked.select("at", "repeated"), "at").join(ends, "at").join(states, "at"), "surroundings")


PIECE = ("alone boolean, last boolean, turns_apart long, first_turn long, last_turn long, blank long, duplicate long, truncated long, illegal long, "
         "cost long, edits string, messages array<struct<role:string,text:string>>")


def repair_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Repair every conversation of ``rows`` by the cheapest edits; one row for each, or for each piece of a long one.

    Messages are taken in the order of ``turn``, then role and text, nulls
    first; a null role or text counts as a space, rows without a ``conv_id``
    form one conversation.  A message's first fault counts: ``blank``,
    ``duplicate`` of an earlier message (both must go), or ``truncated``, not
    ending with a full stop, exclamation or question mark.

    Returns ``conversation``, ``at`` (orders its pieces), ``alone`` (the piece
    is all of it), ``last``, the faults' counts, ``illegal`` (neighbours whose
    roles don't follow one another), ``turns_apart`` (different turns),
    ``first_turn``, ``last_turn``, ``cost``, ``edits`` (initials of Delete,
    Insert, Keep and Rerole, the least text of the cheapest) and ``messages``,
    the repaired ones.
    """
    own = rows.select(F.col(f"`{conv_id}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                      *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    kind = own.schema["conversation"].dataType.simpleString()
    parts = stored(own.orderBy("conversation", "turn", "role", "text").mapInArrow(
        partial(_cut, piece_bytes=piece_bytes), f"conversation {kind}, at long, turns array<long>, roles array<string>, texts array<string>"), "conversations")

    joined = parts.join(_surroundings(parts), "at", "left").select(
        "conversation", "at", "turns", "roles", "texts", "role_before", "turn_before", "last", "repeated", "end", "state")
    return _per_piece(joined, _repair_piece, PIECE)


def _repair_piece(turns: list, roles: list, texts: list, role_before: str | None, turn_before: int | None, last: bool | None,
                  repeated: list | None, end: list | None, state: int | None) -> tuple:
    alone = last is None
    found = Faults.of(roles, texts, repeated)
    state, last = state or 0, alone or last
    edits, _ = cheapest_edits(found.messages, state, tuple(end or AT_END), last)
    initials = [r[:1] for r in ([] if role_before is None else [role_before]) + roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    known = {t for t in turns if t is not None}
    taken = [m for m, e in zip(found.messages, edits.replace("I", ""), strict=True) if e != "D"]
    cost = DELETE * edits.count("D") + INSERT * edits.count("I") + REROLE * edits.count("R") + sum(m[2] for m in taken)
    messages = [{"role": r, "text": t} for r, t in _repaired(edits, state, roles, texts)]
    return (alone, last, len(known - {turn_before}), min(known, default=None), max(known, default=None),
            found.blank, found.duplicate, found.truncated, illegal, cost, edits, messages)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, and the cost, edits and a digest of the repair.

    (``conversation``, ``gaps``: turns missing between the first and the last,
    ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit``:
    all edits, ``repaired_sha256`` of the ``role:text`` messages, one to a line.)
    Texts of conversations in one piece are hashed where they are; of longer
    ones the pieces meet and are hashed one after another.
    """
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    sums = ["turns_apart", "blank", "duplicate", "truncated", "illegal", "cost"]
    slim = repaired.select("conversation", "at", "first_turn", "last_turn", *sums, "edits",
                           F.when(F.col("alone"), F.sha2(lines.cast("binary"), 256)).alias("digest"), F.when(~F.col("alone"), lines).alias("lines"))

    schema = StructType([repaired.schema["conversation"], *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")])
    fields = to_arrow_schema(schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, total = None, None
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if total is None or row[0] != owner:
                    done += [] if total is None else [(owner, *total.report())]
                    owner, total = row[0], _Total()
                total.add(*row[2:])
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, d, strict=True)) for d in done], fields)
        if total is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, (owner, *total.report()), strict=True))], fields)

    return slim.repartition("conversation").sortWithinPartitions("conversation", "at").mapInArrow(add_up, schema)


class _Total:
    """The pieces of one conversation added up, in order."""

    def __init__(self):
        self._first = self._last = self._digest = None
        self._numbers = np.zeros(6, np.int64)
        self._edits: list[str] = []
        self._lines, self._any = hashlib.sha256(), False

    def add(self, first: int | None, last: int | None, *numbers_and_texts: object) -> None:
        *numbers, edits, self._digest, lines = numbers_and_texts
        if first is not None:
            self._first, self._last = first if self._first is None else self._first, last
        self._numbers += numbers
        self._edits.append(edits)
        if lines:
            self._lines.update(("\n" * self._any + lines).encode())
            self._any = True

    def report(self) -> tuple:
        apart, *faults_and_cost = self._numbers.tolist()
        gaps = 0 if self._first is None else self._last - self._first + 1 - apart
        return gaps, *faults_and_cost, "".join(self._edits), self._digest or self._lines.hexdigest()
