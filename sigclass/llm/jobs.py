"""The corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.llm import contamination, credentials, licences, neighbours, packing, quality, repeats, sequences, simhash, suffixes, warc
from sigclass.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint over 3-word shingles and the
    component of documents at most 2 bits apart that it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in 50-word passages that an earlier
    document has, and the digest of the words that stay."""
    return repeats.with_digest(repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=50))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its bytes lie in 200-byte strings found elsewhere
    too, in how many stretches, and the digest of the bytes that stay."""
    return suffixes.with_digest(suffixes.remove_repeated_strings(read_table(spark, data_dir, "documents"), length=200))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a network trained on labelled documents,
    a third of which (by a checksum of the id) is held out for judging it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    net = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", quality.score(F.col("text"), net).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document tokenized and placed in training sequences of 2048 tokens. The
    tokenizer's file lies in the folder named by TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenized_pieces(read_table(spark, data_dir, "documents"), tokenizer, 2048)
    packed = packing.pack(pieces, 2048)
    return packed.select(*(c for c in packed.columns if c != "ids"), "ids")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, equal payloads once, and list what reading
    the archives back gives."""
    folder = session.run_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, least=0)
    records = warc.read_archives(spark, folder, with_payload=False).where("status = 'record'")
    page = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+):", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licences named by a phrase or found by a template."""
    found = licences.find_licences(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "template_labels")), ",").alias("labels"),
        "score",
    )


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 0.8 of the 5-word shingles of a benchmark item."""
    found = contamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def find_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings in documents that may be credentials, with a forest's judgement. Values
    are shown by their first characters and a digest only."""
    found = credentials.find_credentials(read_table(spark, data_dir, "documents"), path="source")
    return found.select(
        "doc_id", "word", F.length("value").alias("length"), F.substring("value", 1, 4).alias("starts_with"),
        F.sha2("value", 256).alias("value_sha256"), "score", (F.col("score") >= 0.5).alias("is_credential"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, most=10)


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document tokenized, the tokens of all cut into training sequences of 2048.
    The tokenizer's file lies in the folder named by TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return sequences.cut_sequences(read_table(spark, data_dir, "documents"), tokenizer, 2048)
