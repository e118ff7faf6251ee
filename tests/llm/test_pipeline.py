"""The corpus pipeline end to end."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from hourlens.llm.tables import stored


def test_stages_keep_clean_documents(spark, tables_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept.count(), stored(stage(spark, kept, tables_dir), "stage-test")
        assert kept.columns == docs.columns
        assert 0 < kept.count() < before
        assert kept.exceptAll(docs).count() == 0
    assert kept.join(labels.where("quality = 0"), "doc_id").count() <= 1
    result = corpus_pipeline.run(spark, tables_dir)
    assert result.where("n_tokens < 2").count() == 0
    assert result.select("doc_id").distinct().exceptAll(kept.select("doc_id")).count() == 0
