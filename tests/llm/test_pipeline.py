"""The stages keep the documents' columns, and the pipeline packs what they leave."""

import os

import corpus_pipeline


def test_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0.6 * before < docs.count() <= before
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
