import os

import pytest

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents, odd_texts


def test_every_stage_takes_odd_rows_and_no_rows(spark, sf001):
    for table in (documents(spark, odd_texts()), spark.createDataFrame([], SCHEMA)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, sf001)
            assert name == corpus_pipeline.STAGES[-1][0] or result.columns == table.columns
            assert result.count() <= 10 * table.count()


def test_stages_take_any_column_and_keep_one_of_repeated_rows(spark, sf001):
    docs = documents(spark, odd_texts()).selectExpr("*", "map('a', doc_id) as `crawl-date`", "1 as `a.b`")
    docs = docs.union(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert "crawl-date" in docs.columns and "a.b" in docs.columns
    ids = [r.doc_id for r in docs.collect()]
    assert ids and len(ids) == len(set(ids))


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(-1, 1), (-2, 0)], [(i, 1) for i in range(20)]])
def test_toxicity_keeps_all_documents_without_labels_to_tell_by(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, odd_texts())
    kept = corpus_pipeline.reject_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_run_packs_what_the_stages_keep(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001).toPandas()
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert 0 < packed.doc_id.nunique() < docs.count()
    assert packed.groupby("sequence_id").length.sum().max() <= 4096
