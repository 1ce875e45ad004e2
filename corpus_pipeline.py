"""Cleaning a document corpus and packing it into training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, data folder) and
returns the documents it keeps, with their columns; the last returns packed
pieces instead. ``run`` applies all of them to the documents of a data folder.

``docs`` needs doc_id and text; source, n_chars and any other columns are
carried along. Every stage takes NULL and empty texts, repeated rows and empty
tables, as its operator describes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass.llm import contamination, credentials, packing, quality, simhash
from sigclass.llm.tables import written
from sigclass.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, accepts."""
    net = quality.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.score(F.col("text"), net) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates by SimHash."""
    return simhash.without_near_duplicates(docs, shingle=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def remove_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    clean = credentials.without_credentials(docs, path="source" if "source" in docs.columns else None)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenized pieces of the documents with their place in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenized_pieces(docs, tokenizer, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("keep_good_quality", keep_good_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("remove_credentials", remove_credentials),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
