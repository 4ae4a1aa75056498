"""Spans of the known patterns against plain ones, and formats learnt; all credentials are made up for the test."""

from __future__ import annotations

import random
import re
from math import exp, inf

from hypothesis import given, settings
from hypothesis import strategies as st

from logstats.llm import secret_scan
from logstats.llm.automata import UNSEEN, Automaton
from logstats.llm.secret_scan import KINDS, Formats, add_secrets

HEX, WORD = "0123456789abcdef", "etaoinshrdlu"
READY = Formats({"hex": [f"{i * 7919:032x}" for i in range(1, 60)]})


def plain_spans(text: str | None) -> list[str]:
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [("assign", m) for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
    spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return [f"{k}:{m.start()}:{m.end()}" for k, m in sorted(spans, key=lambda s: (s[1].start(), KINDS.index(s[0])))]


def test_known_and_learnt_credentials(spark):
    pick = random.Random(8)

    def token(letters: str, n: int) -> str:
        return "".join(pick.choices(letters, k=n))

    rows = [(i, f'é {token(WORD, 20)} password = "{token(HEX, 32)}" and {token(WORD, 18)}') for i in range(80)]
    rows += [(100, f"key_id AKIA{token('ABCDEFGH12345678', 16)} AKIA123 secret:abc token=token:abcdefgh"), (101, None), (102, ""),
             (103, "API_KEY: x.y/z=1 Passwd='123456' apikey==abcdef"), (104, "ab" * 50_000), (105, token(HEX, 22)), rows[0]]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, secrets int")
    got = add_secrets(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [s for s in r.secrets if not s.startswith("format:")] == plain_spans(r.text)
    learnt = {r.doc_id: [s for s in r.secrets if s.startswith("format:")] for r in got}
    # Hexadecimal like the known ones, but shorter; and what the patterns pass over after "token=token:".
    assert {i for i, s in learnt.items() if s} == {100, 105}
    assert learnt[100] == [f"format:{rows[80][1].index('abcdefgh')}:{len(rows[80][1])}"]
    assert learnt[105] == ["format:0:22"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["PassWord", "passwd", "api_KEY", "aPikey", "toKen", "secreT", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH2345",
                                 "0123456789ab", "cdef", ".", "/x", "\u0130", "\u212a", "\n"]), max_size=14))
def test_patterns_in_made_up_texts(parts):
    text = "".join(parts)
    for formats in (Formats({}), READY):
        assert [f"{k}:{a}:{b}" for a, b, k in formats.spans(text) if k != "format"] == plain_spans(text)


def test_tokens_are_remembered_up_to_a_limit(monkeypatch):
    monkeypatch.setattr(secret_scan, "MOST_REMEMBERED", 8)
    seen = secret_scan._Remembered()
    for pair in ("ab", "cd", "ef"):
        assert seen.new_among(["a", *pair]) == {"a", *pair} - ({"a"} if pair != "ab" else set())
        seen.add({"a", *pair})
    assert seen.new_among("abcdefg") >= {"g"} and "a" not in seen.new_among("a")
    seen.add(set("0123456789"))  # too many at once
    assert seen.new_among("0123456789") == set("0123456789")


def test_many_bare_credentials():
    pick = random.Random(9)

    def tokens(letters: str, length: int, n: int) -> list[str]:
        return ["".join(pick.choices(letters, k=length)) for _ in range(n)]

    known, bare = tokens(HEX, 32, 200), tokens(HEX, 22, 900)
    ordinary = tokens(WORD, 18, 300) + tokens("0123456789", 16, 100)
    for some in (1, 30, 900):
        formats = Formats({"assign": known, "format": sorted(ordinary + bare[:some])})
        found = [t for t in bare[:some] if formats.spans(t) == [(0, 22, "format")]]
        assert len(found) >= 0.97 * some  # a few have hardly a letter, like the ordinary numbers
        assert not any(formats.spans(t) for t in ordinary)


def test_bare_credentials_in_prose(spark):
    pick = random.Random(4)

    def key(n: int) -> str:
        return ".".join("".join(pick.choices("QXZJKVWY01234567", k=n)) for _ in range(2))

    words = ["".join(pick.choices(WORD, k=pick.randrange(2, 12))) for _ in range(3000)]
    rows = []
    for i in range(400):
        said = pick.choices(words, k=40)
        said.insert(pick.randrange(40), f"token={key(6)}" if i % 2 else key(pick.choice([4, 5, 6])))
        rows.append((i, " ".join(said) + f". On 2024-01-{i % 28 + 1:02} {pick.randrange(10**7)} came."))
    found = {r.doc_id: (r.text, r.secrets) for r in add_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    right = wrong = 0
    for i, (text, spans) in found.items():
        for a, b in (map(int, s.split(":")[1:]) for s in spans if s.startswith("format:")):
            whole = i % 2 == 0 and re.fullmatch(r"[QXZJKVWY0-7]+\.[QXZJKVWY0-7]+", text[a:b]) is not None
            right, wrong = right + whole, wrong + (not whole)
    assert right >= 180 and wrong <= 4


def test_without_examples_the_patterns_stand_alone(spark):
    docs = spark.createDataFrame([(None, "token: abcdef0123"), (None, None)], "doc_id bigint, text string")
    assert sorted(r.secrets for r in add_secrets(docs).collect()) == [[], ["assign:0:17"]]
    assert add_secrets(docs.limit(0)).count() == 0


def test_scores_end_below_the_least():
    learnt = Automaton(["ab" * n for n in range(1, 40)])
    for text in ("", "abab", "abba", "xyz" * 5):
        score = learnt.score(text)
        assert learnt.score(text, score) == score == learnt.score(text, score - 1)
        assert learnt.score(text, score + 0.5) in (score, -inf)
    assert learnt.score("xyz" * 5, -1) == -inf


def test_automaton_learns_a_loop():
    pick = random.Random(2)
    examples = ["id-" + "".join(pick.choices("01", k=pick.randrange(1, 12))) for _ in range(3000)]
    learnt = Automaton(examples)
    assert len(learnt.states) < 20
    assert learnt.score("id-0110") > learnt.score("0110-id") + 1
    assert exp(learnt.score("id-" + "10" * 20)) > 0.3


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 8), st.integers(30, 600))
def test_automaton_counts_add_up(seed, letters, n):
    pick = random.Random(seed)
    forms = ["".join(pick.choices("abcdefgh"[:letters], k=pick.randrange(1, 9))) for _ in range(6)]
    examples = [pick.choice(forms) + "".join(pick.choices("xyz01", k=pick.randrange(6))) for _ in range(n)]
    for end, follow in Automaton(examples).states:
        # Chances of the end and of each character sum to one; an end never seen keeps a small chance.
        assert abs(sum(exp(chance) for chance, _ in follow.values()) + exp(end) - 1) < 2 * UNSEEN
