"""Repairs against a search over all edits, in one piece and in many; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from logstats.llm.conversation_repair import conversation_reports, repair_conversations

SCHEMA = "conv_id string, turn int, role string, text string, cost string"


def least_edits(roles: list[str], must_go: list[bool], cut_short: list[bool], texts: list[str]) -> tuple[int, str, list[str]]:
    """Cheapest cost, then least edits: a search over sequences of edits by growing cost and text."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, sofar, left = heapq.heappop(heap)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", sofar):
            return cost, edits, list(left)
        if (i, sofar[-1:], len(sofar) > 0) in done:
            continue
        done.add((i, sofar[-1:], len(sofar) > 0))

        def go(price, edit, role, message, move, cost=cost, edits=edits, i=i, sofar=sofar, left=left):
            if role is None or re.fullmatch("s?(ua)*u?", sofar + role[:1]) and role[:1]:
                kept = left if role is None else (*left, f"{role}:{message}")
                heapq.heappush(heap, (cost + price, edits + edit, i + move, sofar + (role or "")[:1], kept))

        for role in ("user", "assistant"):
            go(3, "I", role, "", 0)
        if i < len(roles):
            go(4, "D", None, "", 1)
            if not must_go[i]:
                more = 3 * cut_short[i]
                go(more, "K", roles[i], texts[i], 1)
                for role in ("user", "assistant"):
                    go(3 + more, "R", role, texts[i], 1)
    raise AssertionError


def plain_report(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for own, turn, role, text, _ in rows:
        conversations[own].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for own, said in conversations.items():
        said.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        seen, blank, duplicate, cut = set(), [], [], []
        for _, role, text in said:
            blank.append(not text.strip(" \t\n\v\f\r"))
            duplicate.append(not blank[-1] and (role, text) in seen)
            cut.append(not blank[-1] and not duplicate[-1] and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?")
            seen.add((role, text))
        roles, texts = [m[1] for m in said], [m[2] for m in said]
        cost, edits, left = least_edits(roles, [a or b for a, b in zip(blank, duplicate, strict=True)], cut, texts)
        turns = {m[0] for m in said if m[0] is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        out[own] = (gaps, sum(blank), sum(duplicate), sum(cut), illegal, cost, edits, hashlib.sha256("\n".join(left).encode()).hexdigest())
    return out


def invented_rows() -> list[tuple]:
    pick = random.Random(3)
    rows = [(f"c{c}", pick.choice([None, *range(n + 3)]), pick.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]),
             pick.choice([f"A question {i}?", f"An answer {i}.", "So it br", "Yes!", "", " \n", None, "é. "]), "beside")
            for c in range(150) for n in [pick.randrange(1, 14)] for i in range(n)]
    rows += [(None, 1, "user", "No id.", ""), (None, 2, "assistant", "None.", "")]
    return rows + rows[:40]


@pytest.mark.parametrize("piece_bytes", [1 << 22, 40])
def test_matches_a_search_over_all_edits(spark, piece_bytes):
    rows = invented_rows()
    reports = conversation_reports(repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_bytes=piece_bytes))
    assert {r[0]: tuple(r[1:]) for r in reports.collect()} == plain_report(rows)


def test_one_long_conversation_in_many_pieces(spark):
    rows = [("long", i, "user" if i % 2 == 0 or i % 50 == 1 else "assistant", f"Turn {i // 2 if i % 90 == 0 else i}.", "") for i in range(5000)]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA), piece_bytes=2000)
    assert got.count() > 20
    assert [tuple(r) for r in conversation_reports(got).collect()] == [("long", *plain_report(rows)["long"])]
    roles = [m.role for r in got.orderBy("at").collect() for m in r.messages]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_empty_table(spark):
    assert conversation_reports(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
