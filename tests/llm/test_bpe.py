"""Token ids and decoded texts against the tokenizers library with the same definition."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer as Library

from logstats.llm.bpe import Tokenizer, add_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello WORLD's  café 12", "", " \n", "a<|endoftext|>B <|startoftext|><|end", "ΟΔΟΣ İstanbul é", "日本語 🙂🙂",
         "ab" * 20_000, "x'll don't 'S", "\x00\x1f\x85 z", "one one one"]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(PATH)


@pytest.fixture(scope="module")
def ours():
    with open(PATH, encoding="utf-8") as file:
        return Tokenizer(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs", "Co"]), max_size=80))
def test_ids_match_for_any_text(library, ours, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
    assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_table_with_nulls_repeats_and_clashing_names(spark, library):
    rows = [(i, t, "old") for i, t in enumerate([*TEXTS, TEXTS[0]])] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, N_TOKENS string")
    got = add_tokens(docs)
    assert got.columns == ["doc_id", "text", "n_tokens", "token_ids", "decoded"]
    found = {r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(found[i].token_ids), "<u4").tolist() == ids
        assert found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert add_tokens(docs.limit(0)).count() == 0
