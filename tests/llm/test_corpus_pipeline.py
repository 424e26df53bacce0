"""The whole pipeline on the smallest stored documents."""

from __future__ import annotations

import corpus_pipeline
from faregrid.llm import decontamination


def test_stages_keep_columns_and_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids, leaking = {r.doc_id for r in docs.collect()}, {r.doc_id for r in decontamination.find_leaks(docs, spark.read.parquet(f"{sf0001}/benchmark.parquet")).collect()}
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert left <= ids - leaking and len(left) > 0.8 * len(ids)
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    assert {r.doc_id for r in tokens} == left and len({r.start for r in tokens}) == len(tokens)
