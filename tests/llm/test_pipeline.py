from pyspark.sql import functions as F

import corpus_pipeline
from therapy_analytics.llm.queries import table


def test_stages_keep_clean_documents(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert 0.8 * docs.count() <= kept.count() <= docs.count(), name
        docs = kept
    pieces = corpus_pipeline.sequences(spark, docs, small_dir)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass_all_stages(spark, odd_docs, small_dir):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {1, 7, 8, None}


def test_documents_without_labels_are_kept(spark, odd_docs, small_dir):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, small_dir)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 7, 8, 9, None}
