"""Passages found against a plain search for every window."""

from __future__ import annotations

import random
import re

from logstats.llm.decontamination import find_passages


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(docs: list[tuple], tests: list[tuple], size: int) -> dict[int, tuple]:
    windows: dict[tuple, set] = {}
    for item, text in tests:
        w = plain_words(text)
        for i in range(max(len(w) - size, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    out = {}
    for i, text in docs:
        w, hit, items = plain_words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (run := tuple(w[k:k + n])) in windows:
                    hit |= set(range(k, k + n))
                    items |= windows[run]
        out[i] = (len(w), len(hit), sorted(str(x) for x in items if x is not None))
    return out


def test_matches_a_plain_search(spark):
    pick = random.Random(2)

    def text(n: int, common: float = 0.4) -> str:
        return " ".join(pick.choice(["the", "Of", "É", "and"]) if pick.random() < common else f"x{pick.randrange(300)}" for _ in range(n))

    tests = [(i, text(pick.randrange(8, 40))) for i in range(20)]
    tests += [(50, "short item"), (51, "Lone"), (52, None), (53, "--- !"), (54, "the the the the the the the the the the the"),
              (None, "an item without id"), (10, tests[3][1])]
    docs = [(i, text(30) + ". " + tests[i % 20][1].upper() + "; " + text(20)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "lone"), (103, "The " * 40), (104, text(30_000)), (105, "short, item. an ITEM without id"),
             (106, tests[0][1][:-3]), (107, "é of É")]
    got = find_passages(spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, n_hit int"),
                        spark.createDataFrame(tests, "item_id bigint, text string")).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == plain_search(docs, tests, 10)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two three")] * 2, "doc_id bigint, text string")
    tests = spark.createDataFrame([(1, "two three")], "item_id bigint, text string")
    assert [(r.n_hit, r["items"]) for r in find_passages(docs, tests).collect()] == [(2, ["1"])] * 2
    assert [r.n_hit for r in find_passages(docs, tests.limit(0)).collect()] == [0, 0]
    assert find_passages(docs.limit(0), tests).count() == 0
    assert [(r.n_hit, r.near_items) for r in find_passages(docs, tests, near_too=False).collect()] == [(2, None)] * 2


def test_changed_and_inserted_words(spark):
    words = [f"w{i}" for i in range(40)]
    changed = [f"new{i}" if i % 8 == 4 else w for i, w in enumerate(words)]
    inserted = [x for i, w in enumerate(words) for x in ([w, "more"] if i % 8 == 4 else [w])]
    docs = [(i, " ".join(["before"] * 30 + w + ["after"] * 30)) for i, w in enumerate([words, changed, inserted, words[::4], ["the", "the"]])]
    got = find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                        spark.createDataFrame([(1, " ".join(words)), (2, "the " * 12)], "item_id bigint, text string")).collect()
    assert {r.row.doc_id: (r.n_hit, r.near_items) for r in got} == {0: (40, ["1"]), 1: (0, ["1"]), 2: (0, ["1"]), 3: (0, []), 4: (0, [])}
