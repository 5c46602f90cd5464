"""The stages of the corpus pipeline on repeated rows and on documents without an id, made up here."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import DOCS, prose


def test_repeated_rows_are_near_copies(spark):
    df = spark.createDataFrame([(1, prose(1, 40), "a")] * 5 + [(2, prose(2, 40), "a")], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_copy_removal(spark, df, "").collect()) == [1, 2]


def test_repeated_rows_are_mixed_as_often_as_they_occur(spark):
    df = spark.createDataFrame([(1, prose(1, 40), "a")] * 20 + [(2, prose(2, 40), "a")], DOCS)
    assert Counter(r["doc_id"] for r in corpus_pipeline.source_mix(spark, df, "").collect()) == {1: 20, 2: 1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_documents_without_an_id_stay(spark, name, stage):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up personal data.
    texts = [prose(i, 40) + f" jo{i}@mail.example.com" * (i % 2) for i in range(4)]
    df = spark.createDataFrame([(None if i < 3 else i, t, "a") for i, t in enumerate(texts)], DOCS)
    got = [r["doc_id"] for r in stage(spark, df, "").select("doc_id").distinct().collect()]
    assert len(got) == 4 and None not in got and 3 in got
