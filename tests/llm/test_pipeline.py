import os

import pytest


def test_stages_keep_the_columns_and_drop_copies(spark, small_dir, tokenizer_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.dtypes == columns and 0 < docs.count() <= before
        before = docs.count()
    assert docs.select("text").distinct().count() == before < 190
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_different_texts_stay_whatever_their_ids(make_docs):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(None, "one two"), (None, "three four"), (None, "three four"), (7, "five six"), (7, "seven eight"),
            (9, "same words"), (8, "Same words"), (None, "same words"), (3, "nine ten"), (3, "nine ten")]
    kept = corpus_pipeline.keep_one_of_each_group(None, make_docs(rows), "")
    assert kept.columns == make_docs(rows).columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(None, "one two"), (None, "three four"), (7, "five six"), (7, "seven eight"),
         (8, "Same words"), (3, "nine ten")], key=str)


def test_documents_keep_their_own_columns(spark, small_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    names = ["keep", "threshold", "row_key", "trusted_id", "_", "others", "kept", "n_chars"]
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).filter("doc_id < 60").selectExpr(
        "*", *[f"concat('{n}', doc_id) as `{n}`" for n in names[:-1]])
    long = docs.filter("lang = 'en'").limit(1).selectExpr("-1L as doc_id", "repeat(concat(text, ' '), 300) as text", *docs.columns[2:])
    docs = docs.unionByName(long).checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.dtypes == docs.dtypes
        rows = kept.filter("doc_id >= 0").collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names[:-1])
        assert stage(spark, docs.limit(0), small_dir).count() == 0
