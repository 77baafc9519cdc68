from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_the_columns_of_documents(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, left = docs.dtypes, docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == columns
            assert 0.5 * left < docs.count() <= left
            left = docs.count()
    assert docs.select("doc_id").distinct().count() == left
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_no_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0


def test_without_labels_all_documents_stay(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.in_known_language(spark, unlabelled, odd_dir).count() == docs.count()
