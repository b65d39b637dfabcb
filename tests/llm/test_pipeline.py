"""The corpus pipeline on tables with odd rows, and on empty ones."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).persist()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).select("doc_id").collect()} == ids


def test_empty_tables(spark, odd_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
