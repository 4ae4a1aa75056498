"""Every job over the small test tables: columns, one row for each row, and results that hold together."""

from __future__ import annotations

import pytest

from logstats.llm import queries

COLUMNS = {
    "near_duplicate_documents": "doc_id fingerprint component_id",
    "tokenized_documents": "doc_id n_tokens ids_sha256 decoded_sha256",
    "documents_without_repeated_passages": "doc_id n_words n_removed kept_sha256",
    "documents_judged_by_rules": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept divergence",
    "quality_scores": "doc_id held_out score predicted",
    "toxicity_scores": "doc_id held_out score predicted",
    "documents_without_boilerplate": "doc_id n_lines n_removed text",
    "documents_with_benchmark_passages": "doc_id n_words n_hit n_items items_sha256 contaminated near_items",
    "main_text_of_pages": "page_id url text n_chars",
    "documents_in_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "secrets_in_documents": "doc_id n_assign n_access n_hex base_sha256 spans",
}


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_one_row_for_each_input_row(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    got = getattr(queries, name)(spark, folder)
    assert got.columns == COLUMNS[name].split()
    key = got.columns[0]
    source = spark.read.parquet(f"{folder}/{'pages' if key == 'page_id' else 'documents'}.parquet")
    assert sorted((r[0] for r in got.select(key).collect()), key=str) == sorted((r[0] for r in source.select(key).collect()), key=str)
