"""Finding benchmark items inside training documents.

An item is short and a document may be long, so their similarity as sets says
little; what counts is the share of the item's word shingles that the document
holds. Items are sketched by their smallest shingle hashes. If a document holds
the wanted share of an item, only so many shingles can be missing, and a sketch
of one more than that always meets it. The sketch length therefore follows from
the item's size, for which items are grouped into classes. Documents that meet
a sketch are verified on the shingles themselves.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.llm.passages import keyed
from sigclass.llm.tables import broadcast_if_small, join_documents, let, written


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(items: Column, size: int, of: Callable[..., Column]) -> Column:
    """``of`` applied to each ``size`` consecutive elements."""
    def all_of(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - size)
        windows = F.transform(starts, lambda i: of(*(F.get(found, i + j) for j in range(size))))
        return F.when(F.size(found) >= size, windows)

    return let(items, all_of)


def shingles(text: Column, size: int) -> Column:
    """The word shingles of a text, lower-cased and without punctuation; NULL if it is shorter."""
    return _windows(_words(text), size, lambda *words: F.concat_ws(" ", *words))


def shingle_hashes(text: Column, size: int) -> Column:
    """A hash for each shingle, made from the hashes of its words."""
    return _windows(F.transform(_words(text), lambda w: F.xxhash64(w)), size, F.xxhash64)


def sketches(items: DataFrame, size: int, share: float) -> DataFrame:
    """item_key, hash: the smallest shingle hashes of each item, enough for its size
    class that a document with ``share`` of its shingles has one of them."""
    hashes = items.select("item_key", F.sort_array(F.array_distinct(shingle_hashes(F.col("text"), size))).alias("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    length = (largest - F.ceil(largest * share - 1e-9) + 1).cast("int")
    return hashes.where("hashes IS NOT NULL").select("item_key", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def find_items(docs: DataFrame, items: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """doc_id, text_key, item_id, n_shingles, n_found, containment for every document that
    holds at least ``share`` of the distinct ``size``-word shingles of an item. An item
    of fewer words is one shingle: documents must hold all its words in a row.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. text_key is the XXH64 of the text, as rows may share a doc_id. Items
    without words, and NULL texts, are never found and hold nothing.
    Repeated rows, of documents or items, are reported once; item_ids that share
    several texts once for each.
    """
    docs = keyed(docs)
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item_key")).distinct()
    words = F.size(_words(F.col("text")))
    short = [r[0] for r in items.select(words.alias("n")).where((F.col("n") > 0) & (F.col("n") < size)).distinct().collect()]
    return reduce(DataFrame.unionByName, [_holding(docs, items.where(words == n), n, share) for n in short], _holding(docs, items, size, share))


def _holding(docs: DataFrame, items: DataFrame, size: int, share: float) -> DataFrame:
    """What ``find_items`` finds of the items that have ``size`` words or more."""
    sketch = broadcast_if_small(written(sketches(items, size, share), "contamination"))
    hashes = docs.select("doc_id", "text_key", F.explode(shingle_hashes(F.col("text"), size)).alias("hash"))
    candidates = written(hashes.join(sketch, "hash").select("doc_id", "text_key", "item_key").distinct(), "contamination")

    wanted = items.select("item_key", "item_id", F.array_distinct(shingles(F.col("text"), size)).alias("wanted")).where("wanted IS NOT NULL")
    keys = candidates.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs.doc_id.eqNullSafe(F.col("_id")) & (docs.text_key == F.col("_key"))
    held = docs.join(broadcast_if_small(keys), same, "left_semi").select(
        "doc_id", "text_key", F.array_distinct(shingles(F.col("text"), size)).alias("held")
    ).dropDuplicates(["doc_id", "text_key"])
    pairs = candidates.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}).join(wanted, "item_key")
    judged = held.join(pairs, held.doc_id.eqNullSafe(F.col("_id")) & (held.text_key == F.col("_key"))).select(
        "doc_id", "text_key", "item_id", F.size("wanted").cast("long").alias("n_shingles"),
        F.size(F.array_intersect("wanted", "held")).cast("long").alias("n_found"),
    )
    return judged.withColumn("containment", F.col("n_found") / F.col("n_shingles")).where(F.col("containment") >= share - 1e-9)


def without_items(docs: DataFrame, items: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item. Items of fewer than
    ``size`` words don't count here, as clean documents use such phrases too."""
    found = find_items(docs, items.where(F.size(_words(F.col("text"))) >= size), size, share).select("doc_id", "text_key").distinct()
    return join_documents(docs, broadcast_if_small(written(found, "contamination")), "left_anti")
