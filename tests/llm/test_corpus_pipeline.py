from pyspark.sql import functions as F

import corpus_pipeline
from healthsift.llm.tables import documents, stored


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = documents(spark, tables)
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns and 0 < docs.count() <= count, name
        count = docs.count()
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    blocks = corpus_pipeline.mix(spark, docs, tables)
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {i for r in blocks.select("doc_ids").collect() for i in r["doc_ids"]} <= known
