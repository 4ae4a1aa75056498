"""Every operator keeps columns of any type and name; the rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logstats.llm import (
    bpe,
    decontamination,
    html_text,
    line_dedup,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
)

ODD = {"a map": "map('k', doc_id)", "with.dot": "'dot'", "n words": "array(cast(null as int))", "Row": "3",
       "nested": "named_struct('x.y', 1)", "beside": "cast(null as string)"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i == 3 else f"A short text with number {i}.\nAnd the line that all have.", "en", "s", 5) for i in range(8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").withColumns(
        {name: F.expr(value) for name, value in ODD.items()})


WHOLE = {
    "passages": lambda d: substring_dedup.remove_repeated_passages(d),
    "lines": lambda d: line_dedup.remove_boilerplate_lines(d),
    "benchmark": lambda d: decontamination.find_passages(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "shards": lambda d: sharding.assign_shards(d, 2, ["doc_id"]),
}
BESIDE = {
    "tokens": lambda d: bpe.add_tokens(d),
    "main text": lambda d: html_text.add_main_text(d, html="text"),
    "secrets": lambda d: secret_scan.add_secrets(d),
    "rules": lambda d: quality_rules.judge_documents(d),
    "near copies": lambda d: simhash.keep_one_of_each_group(d),
}


def odd_values(df, prefix: str = "") -> list:
    return sorted((str(r.asDict()) for r in df.select(*[F.col(f"{prefix}`{c}`") for c in ("doc_id", *ODD)]).collect()))


@pytest.mark.parametrize("name", WHOLE)
def test_rows_stay_whole(docs, name):
    assert odd_values(WHOLE[name](docs), "row.") == odd_values(docs)


@pytest.mark.parametrize("name", BESIDE)
def test_columns_stay_beside_new_ones(docs, name):
    got = odd_values(BESIDE[name](docs))
    assert got and set(got) <= set(odd_values(docs))


def test_stages_keep_all_columns(spark, docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert set(docs.columns) <= set(stage(spark, docs, small_dir).columns)
