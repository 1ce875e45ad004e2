"""Finding the windows of documents that occur more than once in a corpus.

Windows are shuffled as runs that share an anchor (see ``windows``). An anchor
found once proves its windows unique; a run found several times is repeated as
a whole. Only runs whose anchor also occurs with other surroundings are left to
be compared window by window, once for each distinct run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.llm.tables import written
from sigclass.llm.windows import anchored_runs

FRAME = 500_000
RUN = "doc_id long, text_key long, start long, windows long, anchor long, content long"


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, text: what the repeat operators read of a document.
    Rows that share both keys are equal, and so are their results."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def per_document(batches: Iterator[pd.DataFrame], arrays_of: Callable[[tuple], dict]) -> Iterator[pd.DataFrame]:
    """The equally long arrays that ``arrays_of`` makes of each document, below each
    other and with the document's keys, in frames of about ``FRAME`` rows."""
    for batch in batches:
        ids, keys, found, rows = [], [], [], 0
        for row in batch.itertuples():
            found.append(arrays_of(row))
            ids.append(None if pd.isna(row.doc_id) else int(row.doc_id))
            keys.append(row.text_key)
            rows += len(next(iter(found[-1].values())))
            if rows >= FRAME or row.Index == len(batch) - 1:
                counts = [len(next(iter(x.values()))) for x in found]
                frame = {"doc_id": pd.array(ids, "Int64").repeat(counts), "text_key": np.repeat(np.array(keys, np.int64), counts)}
                yield pd.DataFrame(frame | {name: np.concatenate([x[name] for x in found]) for name in found[0]})
                ids, keys, found, rows = [], [], [], 0


def repeated_runs(docs: DataFrame, values_of: Callable[[str], np.ndarray], length: int, gram: int) -> DataFrame:
    """Runs of windows whose anchor occurs more than once, with ``mixed`` telling
    whether it occurs with different surroundings. ``docs`` comes from ``keyed``;
    ``values_of`` turns a text into one 64-bit value per symbol."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return per_document(batches, lambda row: anchored_runs(values_of(row.text), length, gram)._asdict())

    runs = written(docs.mapInPandas(cut, RUN), "repeats")
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")
    )
    # Written first: a join right on top of the aggregation could not split a frequent anchor.
    shared = written(anchors.where("n > 1").select("anchor", "mixed"), "repeats")
    return written(runs.join(shared, "anchor"), "repeats")


def with_spans(docs: DataFrame, runs: DataFrame, *more: str) -> DataFrame:
    """``docs`` with column ``spans``: start, windows and columns ``more`` of its
    rows in ``runs``, NULL where it has none."""
    spans = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows", *more)).alias("spans"))
    found = spans.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    match = docs.doc_id.eqNullSafe(found._doc_id) & (docs.text_key == found._text_key)
    return docs.join(found, match, "left").drop("_doc_id", "_text_key")


def covered(size: int, spans, length: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of ``length`` of these spans."""
    change = np.zeros(size + 1, np.int64)
    for span in spans if spans is not None else ():
        change[span["start"]] += 1
        change[span["start"] + span["windows"] - 1 + length] -= 1
    return np.cumsum(change[:-1]) > 0


def runs_of(marked: np.ndarray) -> int:
    """The number of maximal stretches of True."""
    return int(marked[:1].sum() + (marked[1:] & ~marked[:-1]).sum())
