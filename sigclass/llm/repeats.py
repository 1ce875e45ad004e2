"""Removing passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows are
counted over the corpus in Spark, together where they share an anchor and one
by one where that does not settle them; repeated windows of a document then
merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.llm import passages
from sigclass.llm.windows import BYTE_VALUES, RollingHash, mix

#: Words of an anchor. Shorter ones meet by chance, longer ones make more runs.
ANCHOR_WORDS = 6


def word_values(text: str) -> np.ndarray:
    """A 64-bit hash for every word; words are parted by ASCII white space."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    return mix(RollingHash(BYTE_VALUES[data]).stretches(starts, ends) + (ends - starts).astype(np.uint64))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, text_key, start, windows: runs of windows that also occur in a
    document with a smaller doc_id. ``docs`` comes from ``passages.keyed``."""
    runs = passages.repeated_runs(docs, word_values, length, min(ANCHOR_WORDS, length))
    # Tables made by grouping are written before a join, which can then split frequent keys.
    firsts = passages.written(runs.groupBy("anchor", "content").agg(F.min("doc_id").alias("first")), "repeats")
    placed = passages.written(runs.join(firsts, ["anchor", "content"]), "repeats")
    later = F.col("first") < F.coalesce("doc_id", F.lit(2**63 - 1))
    settled = placed.where(later)
    # A run not found earlier as a whole may still share some of its windows.
    open_runs = placed.where(~F.coalesce(later, F.lit(False)) & F.col("mixed"))

    def hashes(row) -> dict:
        at = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in row.spans])
        return {"start": at, "hash": RollingHash(word_values(row.text)).stretches(at, at + length).view(np.int64)}

    listed = passages.with_spans(docs, open_runs).where("spans IS NOT NULL")
    windows = passages.written(listed.mapInPandas(lambda batches: passages.per_document(batches, hashes), "doc_id long, text_key long, start long, hash long"), "repeats")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(passages.written(earliest, "repeats"), "hash").where(later).select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("windows"))
    return settled.select(single.columns).unionByName(single)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, text (kept words joined by one space), n_words, n_removed for each row.

    A word goes when a window of ``length`` words that covers it also starts in
    a document with a smaller doc_id, judged on the texts as given. NULL and
    empty texts have no words. Rows with one doc_id are the same document and
    never remove each other's words; a row without doc_id counts as the last.
    Columns other than doc_id and text are ignored.
    """
    docs = passages.keyed(docs)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.text, batch.spans):
                words = text.encode().split()
                gone = passages.covered(len(words), spans, length)
                found.append((b" ".join(w for w, x in zip(words, gone) if not x).decode(), len(words), int(gone.sum())))
            rows = pd.DataFrame(found, columns=["text", "n_words", "n_removed"])
            rows.insert(0, "doc_id", batch.doc_id.astype("Int64").to_numpy())
            yield rows

    marked = passages.with_spans(docs, repeated_windows(docs, length))
    return marked.select("doc_id", "text", "spans").mapInPandas(keep, "doc_id long, text string, n_words long, n_removed long")


def with_digest(kept: DataFrame) -> DataFrame:
    """The kept text replaced by its SHA-256, in lowercase hex."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
