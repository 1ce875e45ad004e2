"""Training sequences cut from the corpus as one long row of tokens.

The corpus is tokenized once; every task counts the tokens before each of its
documents. Adding up the totals of the tasks before then gives each document its
place in the whole row, without a shuffle. The row is cut into windows, and the
pieces say which document they belong to and where it was cut.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sigclass.llm.tables import written

#: Id that ends every document.
END = 1
#: Ids that a Python worker holds before passing them on.
HELD = 1_000_000
#: How byte-level tokenizers part a text before merging bytes.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"


class ByteTokenizer:
    """Token ids of texts by a byte-level BPE tokenizer. tiktoken merges its vocabulary
    several times faster; texts that its search gives up on, of millions of spaces in
    a row, go to the tokenizer itself."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._plain = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        # Vocabularies write a byte as the character of its code if that is printable, others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(map(byte.get, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self._fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return ByteTokenizer(path)


def _tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids (little-endian 32-bit), doc_tokens, part (the task), before (tokens
    of earlier documents in the same task)."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, before = _tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        frame = lambda rows: pd.DataFrame(rows, columns=["doc_id", "ids", "doc_tokens", "part", "before"]).astype({"doc_id": "Int64"})
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.doc_id.astype("Int64"), batch.text):
                ids = np.append(encoder.ids(text or ""), np.uint32(END)).astype("<u4")
                rows.append((doc_id, ids.tobytes(), len(ids), part, before))
                before, held = before + len(ids), held + len(ids)
                if held > HELD:
                    yield frame(rows)
                    rows, held = [], 0
            yield frame(rows)

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, doc_tokens long, part int, before long")


def tail_cuts(total: int, size: int) -> list[int]:
    """Where the tokens after the last full window are cut, so that every part is a
    power of two long: such sequences need no padding."""
    rest, at, cuts = total % size, total - total % size, []
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            at += 1 << bit
            cuts.append(at)
    return cuts[:-1]


def cut_sequences(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """The documents, below each other, cut into sequences of ``size`` tokens:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids per piece.

    A document is the ids of its text and one ``END``; NULL texts count as empty, and
    repeated rows are packed as often as they are there. start counts the document's
    tokens before the piece, offset those of the sequence; ids are little-endian 32-bit
    numbers. What remains after the last full sequence goes to shorter ones of a power
    of two, so no token of padding is needed. ``tokenizer`` names a byte-level BPE file
    that all executors can open. Columns other than doc_id and text are ignored.
    """
    stored = written(_tokenized(docs, tokenizer), "sequences", compression="zstd")
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    # One row for each task that tokenized, so it is small and fits into one place.
    places = totals.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("earlier"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    tail = F.lit(tail_cuts(total, size)).cast("array<long>")

    at, end = F.col("earlier") + F.col("before"), F.col("at") + F.col("doc_tokens")
    first, last = F.floor(F.col("at") / size), F.floor((end - 1) / size)
    full = F.when(last > first, F.transform(F.sequence(first + 1, last), lambda i: i * size)).otherwise(F.array().cast("array<long>"))
    cuts = F.concat(F.array("at"), full, F.filter(tail, lambda c: (c > F.col("at")) & (c < end)))
    located = stored.join(F.broadcast(places), "part").withColumn("at", at).withColumn("end", end).withColumn("cuts", cuts)

    def piece(cut, i):
        start, length = cut - F.col("at"), F.coalesce(F.get("cuts", i + 1), F.col("end")) - cut
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(cut.alias("cut"), start.alias("start"), length.alias("length"), ids.alias("ids"))

    pieces = located.select("doc_id", "doc_tokens", F.explode(F.transform("cuts", piece)).alias("piece")).select("doc_id", "doc_tokens", "piece.*")
    passed = F.filter(tail, lambda c: c <= F.col("cut"))
    opened = F.when(F.size(passed) > 0, F.array_max(passed)).otherwise(F.floor(F.col("cut") / size) * size)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        (F.floor(F.col("cut") / size) + F.size(passed)).alias("sequence_id"), (F.col("cut") - opened).alias("offset"), "ids",
    )
