from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_tokens_come_last(spark, docs, table):
    for base in table:
        now = spark.read.parquet(f"{base}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, base)
            assert now.columns == docs.columns
            now.count()
        assert "ids" in corpus_pipeline.run(spark, base).columns


def test_one_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").toPandas()
    assert (kept.doc_id == 0).sum() == 1 and not (kept.doc_id == 1).any()
    assert kept.doc_id.isna().sum() == 1


def test_classifier_learns_from_documents_that_the_rules_dropped(spark, tmp_path):
    # Made-up texts: the bad ones are runs of digits. Only one unlabelled bad one is left to judge.
    texts = [f"word{i} and other plain words in a row " * 5 if i % 2 else f"{i} 0173 9482 " * 15 for i in range(201)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 200").selectExpr("doc_id", "cast(doc_id % 2 as int) quality").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs.where("doc_id % 2 = 1 or doc_id = 200")
    kept = {r.doc_id for r in corpus_pipeline.keep_by_classifier(spark, left, str(tmp_path)).collect()}
    assert kept == set(range(1, 200, 2))
