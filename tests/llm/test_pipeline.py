import os

import pytest

import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, folder).cache()
        assert docs.columns == columns, name
        left = docs.count()
        assert kept / 2 < left <= kept, name
        kept = left
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept
