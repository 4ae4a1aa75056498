"""Removed lines against a plain count per site."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from logstats.llm.line_dedup import remove_boilerplate_lines


def common_lines(texts: list[list[str]], most_share: float, least_pages: int) -> set[str]:
    found = Counter(x for lines in texts for x in {x.strip(" \t\r") for x in lines} - {""})
    return {x for x, n in found.items() if n >= least_pages and n > most_share * len(texts)}


def plain_removal(rows: list[tuple], most_share: float, least_pages: int) -> dict[int, str | None]:
    sites = defaultdict(list)
    for i, text, site in rows:
        sites[site].append((i, text, (text or "").split("\n")))
    out = {}
    for pages in sites.values():
        common = common_lines([x for _, _, x in pages], most_share, least_pages)

        def copied(lines: list[str], common=common) -> bool:
            shared, own = (len(re.findall(r"\w+", " ".join(x))) for x in ([y for y in lines if y.strip(" \t\r") in common], lines))
            return shared >= 50 and shared >= 0.8 * own

        usual = common_lines([x for _, _, x in pages if not copied(x)], most_share, least_pages)
        for i, text, lines in pages:
            gone = common & usual if copied(lines) else common
            left = [x for x in lines if x.strip(" \t\r") not in gone]
            out[i] = text if text is None or not any(x.strip(" \t\r") for x in left) else "\n".join(left)
    return out


def test_matches_a_plain_count(spark):
    rows = [(i, f"Home | News \nstory {i}\n\nsubscribe now\r\nend {i % 40}", "big" if i % 3 else f"site{i % 2}") for i in range(200)]
    rows += [(300 + i, "copied page\nwith two lines", "big") for i in range(60)]
    rows += [(400, None, "big"), (401, "", None), (402, "Home | News", "tiny"), (403, "\n\n", "big"),
             (404, "Home | News\nHome | News\nalone", "big"), (405, "x\n" * 20_000, "big"), (406, "null site", None)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id bigint, text string, source string, site string")
    got = {r.row.doc_id: r for r in remove_boilerplate_lines(docs, least_pages=5).collect()}
    expected = plain_removal(rows, 0.05, 5)
    assert {i: r.kept for i, r in got.items()} == expected
    assert got[1].n_removed == 2 and got[404].n_removed == 2 and got[402].n_removed == 0
    assert (got[400].n_lines, got[400].n_removed) == (0, 0)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb", "s")] * 6 + [(2, "a\nc", "s")], "doc_id bigint, text string, source string")
    assert sorted(r.kept for r in remove_boilerplate_lines(docs).collect()) == ["a\nb"] * 6 + ["c"]
    assert remove_boilerplate_lines(docs.limit(0)).count() == 0


def test_text_of_near_copies_stays(spark):
    article = "\n".join(f"sentence {k} of an article that many pages copy" for k in range(6))
    rows = [(i, f"Home | News\n{article}\nread {i} times", "s") for i in range(30)]
    rows += [(100 + i, f"Home | News\na story of its own, number {i}, told at some length", "s") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.row.doc_id: r.kept for r in remove_boilerplate_lines(docs).collect()}
    assert got == {i: text.removeprefix("Home | News\n") for i, text, _ in rows} == plain_removal(rows, 0.05, 5)


def test_short_pages_lose_their_menu(spark):
    menu = "Home | News | Sport | Weather | Contact"
    article = "\n".join(f"sentence {k} of an article that many pages copy" for k in range(8))
    rows = [(i, f"{menu}\nbrief {i}", "s") for i in range(960)]
    rows += [(1000 + i, f"{menu}\n" + " ".join(f"word{i}x{k}" for k in range(60)), "s") for i in range(40)]
    rows += [(2000 + i, f"{menu}\n{article}\nread {i} times", "s") for i in range(100)]
    rows += [(3000 + i, f"{menu}\nbrief {i}", "short pages only") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.row.doc_id: r.kept for r in remove_boilerplate_lines(docs).collect()}
    assert got == {i: text.removeprefix(f"{menu}\n") for i, text, _ in rows} == plain_removal(rows, 0.05, 5)
