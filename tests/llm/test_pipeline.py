"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.materialize(stage(spark, docs, sf_dir), name)
        assert docs.columns == columns
        assert left * 0.6 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_unrelated_documents_with_one_id_all_stay(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(80)) for w in ("apple", "stone"))
    rows = [(1, first), (1, second), (1, first), (2, second), (3, first), (4, "a text of its own"), (None, first)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, first), (1, first), (1, second), (4, "a text of its own")]


def test_columns_of_any_name_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "a"), (1, "a text of its own", "b"), (2, text, "c")], "doc_id long, text string, fingerprint string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a text of its own", "b"), (1, text, "a")]
    assert corpus_pipeline.redact_personal_data(spark, docs, "").columns == docs.columns
