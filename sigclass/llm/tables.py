"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass import session


def written(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then start from files that survive the loss of an executor,
    and nothing before this point is computed again.
    """
    spark = df.sparkSession
    path = session.run_folder(spark, job)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a few keys each that every executor can hold.
SMALL = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``SMALL`` rows; otherwise
    as it is, for a shuffled join. Its rows must be narrow."""
    return F.broadcast(df) if df.limit(SMALL + 1).count() <= SMALL else df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``found``, which tells documents by doc_id and text_key, the
    XXH64 of their text. ``docs`` may have columns of any name."""
    doc_id, text_key = unused(docs, "found_id"), unused(docs, "found_key")
    found = found.withColumnsRenamed({"doc_id": doc_id, "text_key": text_key})
    return docs.join(found, docs.doc_id.eqNullSafe(found[doc_id]) & (F.xxhash64(docs.text) == found[text_key]), how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
