"""The corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4]
    packed = corpus_pipeline.to_sequences(spark, docs, folder)
    assert sum(len(r["text"]) for r in packed.collect()) == docs.selectExpr("sum(n_chars)").first()[0]
