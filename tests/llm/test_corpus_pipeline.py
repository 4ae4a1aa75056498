"""The stages in a row on invented documents, and each stage on odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from logstats.llm.text_statistics import COMMON_WORDS

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(pick: random.Random, n: int) -> str:
    common = COMMON_WORDS["en"].split()
    return " ".join(pick.choice(common) if pick.random() < 0.5 else "".join(pick.choices("etaoinshrdlu", k=6)) for _ in range(n))


def write_tables(spark, folder: str, rows: list[tuple], tests: list[tuple]) -> None:
    docs = [(i, t, lang, "site", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(tests, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_take_effect(spark, scratch):
    pick = random.Random(6)
    rows = [(i, f"subscribe to our letter\n{prose(pick, 120)}\nthe end of {i}", "en") for i in range(40)]
    test = prose(pick, 15)
    rows += [(50, prose(pick, 100) + " " + test + " " + prose(pick, 60), "en"),  # holds a test text
             (51, rows[3][1], "en"), (52, rows[3][1] + "\n", "en"),  # copies
             (53, None, "en"), (54, "### " * 200, None), (55, "short", "en")]
    write_tables(spark, scratch, rows, [(1, test)])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == set(range(40))
    assert all("subscribe" not in r.text and r.n_chars == len(r.text) and r.n_tokens > 100 for r in got.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_on_odd_tables(spark, scratch, name, stage):
    pick = random.Random(7)
    rows = [(None, None, None, None, None, "x")] * 2 + [(7, prose(pick, 90), None, None, None, "y"), (8, "", "en", "s", 0, "z")]
    spark.createDataFrame([(None, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS + ", kept string")
    got = stage(spark, docs, scratch)
    assert got.columns[:6] == docs.columns
    assert (7, "y") in {(r.doc_id, r.kept) for r in got.collect()}
    assert stage(spark, docs.limit(0), scratch).count() == 0
