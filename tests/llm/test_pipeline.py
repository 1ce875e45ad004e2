"""The corpus pipeline, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from sigclass.llm.tables import written


def test_stages_keep_clean_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf001), name)
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "pack_sequences":
            assert docs.schema == documents.schema
            assert docs.count() == len(left[name])
    good = [d for d, q in labels.items() if q == 1]
    assert sum(d in left["keep_good_quality"] for d in good) >= 0.97 * len(good)
    assert left["drop_near_duplicates"] < left["keep_good_quality"]
    assert left["drop_benchmark_leaks"] < left["drop_near_duplicates"]
    assert left["pack_sequences"] == left["remove_credentials"] == left["drop_benchmark_leaks"]


def test_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, odd)
        table.collect()


def test_other_columns_may_have_any_name(spark, sf0001):
    """Names of helper columns that stages use, and others usual in exports."""
    names = ["_id", "found_id", "found_key", "secrets", "text_key", "bits", "root", "rows", "hash", "score", "value"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.select("*", *(F.lit(i).alias(name) for i, name in enumerate(names)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf0001), "any_name")
        assert docs.columns[-len(names) :] == names
        assert docs.select(*names).distinct().collect() == [tuple(range(len(names)))]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() >= docs.count() > 0
