"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) < set(out.columns)
    assert out.where("not round_trip").count() == 0
    assert out.count() >= 0.6 * docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).columns == docs.columns
