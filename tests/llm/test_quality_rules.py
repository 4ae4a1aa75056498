"""Counts against a plain re-computation, and verdicts on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from logstats.llm.quality_rules import judge_documents, language_references
from logstats.llm.text_statistics import COMMON_WORDS


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def prose(pick: random.Random, n: int, lang: str = "en") -> str:
    common = COMMON_WORDS[lang].split()
    words = [pick.choice(common) if pick.random() < 0.5 else "".join(pick.choices("etaoinshrdlu", k=6)) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def invented_rows() -> list[tuple]:
    pick = random.Random(3)
    rows = [(i, prose(pick, 60 + 5 * i, lang), lang) for i, lang in enumerate(["en", "fr", "de", "es"] * 8)]
    rows += [(100, None, "en"), (101, "", None), (102, "\n \t\n", "xx"), (103, "été " * 80, "fr"), (104, "a\nb\na\n a\nb\n\n", None),
             (105, prose(pick, 200).upper().replace(" ", "!! "), None), (106, prose(pick, 200).replace(" ", "*** ### "), None),
             (107, prose(pick, 49), "en"), (108, prose(pick, 50_000), None), (109, "\x00é ü 日本 🙂", None)]
    return rows + [rows[0]]


def test_counts_and_verdicts(spark):
    rows = invented_rows()
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id bigint, text string, lang string, KEPT string")
    got = judge_documents(docs).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for i, text, _ in rows:
        counts = plain_counts(text)
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, i
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert {i for i, r in found.items() if r.kept} == {*range(32), 108}


def test_without_references_only_the_plain_rules_count(spark):
    docs = spark.createDataFrame([(1, "A!! " + " ".join(f"W{i}###" for i in range(90)), None), (2, None, None)],
                                 "doc_id bigint, text string, lang string")
    assert language_references(docs) == {}
    assert {r.doc_id: r.kept for r in judge_documents(docs).collect()} == {1: True, 2: False}
    assert judge_documents(docs.limit(0)).count() == 0


def test_prose_of_every_language_is_kept(spark):
    pick = random.Random(4)

    def cyrillic(n: int) -> str:
        return " ".join("".join(pick.choices("оеаинтсрвлкмдпу", k=pick.randrange(2, 10))) for _ in range(n)) + "."

    rows = [(i, prose(pick, 100), "en") for i in range(20)] + [(100 + i, cyrillic(100), "ru") for i in range(20)]
    rows += [(200, cyrillic(100), "bg"), (201, cyrillic(100), None)]  # too little for a reference; no language
    junk = [(300, cyrillic(100).replace(" ", " *** ### "), "ru"), (301, prose(pick, 100).replace(" ", "*** ### "), "en"),
            (302, cyrillic(100), "en")]
    # Junk under labels of its own must not become its own reference.
    junk += [(400 + i, "*** ### " + " ".join(f"{k}*##{i}" for k in range(200)), "none") for i in range(5)]
    junk += [(500 + i, prose(pick, 150).upper().replace(" ", "!! "), "loud") for i in range(5)]
    rows += junk
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r.doc_id for r in judge_documents(docs).filter("kept").collect()}
    assert {i for i, _, _ in rows if i < 300} <= kept
    assert not kept & {i for i, _, _ in junk}
