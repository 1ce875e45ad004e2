"""Packing tokenized documents into training sequences of fixed size.

Packing documents one by one needs all of them in one place. Here only the
histogram of their lengths is planned: best-fit decreasing places whole counts
of equally long pieces at a time and says which ranks within a length go to
which sequences. Pieces then take their slots by a join on length and rank.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sigclass.llm.tables import written

#: Id that ends every document.
END = 0
#: Words whose ids a Python worker remembers, and ids of pieces that it holds before passing them on.
REMEMBERED, HELD = 400_000, 1_000_000
#: New words encoded at a time.
LEARNED = 4_096


_CLOSING = re.compile(rb"(?<=[a-z0-9])([.,!?]+)(?=[ \n]|\Z)")


def _plain(text: bytes) -> bytes:
    """The text with fewer different words but the same ids: the tokenizer ignores
    case and parts words from the marks after them."""
    if b"<|" in text:  # special tokens are told by their case
        return text
    return _CLOSING.sub(rb" \1", text.lower())


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and treat letters and
    punctuation, and words between ASCII white space, each by themselves. The ids
    of words seen are remembered. New words of a-z only are merged by tiktoken, which
    is several times faster; in its vocabulary a capital letter ends a word."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks, self._ends_word = {}, np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            letters = token.removesuffix("</w>").encode()
            if letters.isalpha() and letters.islower():
                self._ends_word[i] = ended = token.endswith("</w>")
                ranks[letters[:-1] + letters[-1:].upper() if ended else letters] = i
        self._letters = tiktoken.Encoding("words", pat_str="[a-z]*[A-Z]", mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._ends, self._used = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64), 0

    def _of_letters(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of a-z, and how many each has."""
        text = np.frombuffer(b" ".join(words) + b" ", np.uint8).copy()
        space = text == ord(" ")
        text[np.flatnonzero(space) - 1] -= 32
        ids = self._letters.encode_to_numpy(text[~space].tobytes().decode())
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _of_any(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # One text of all words is encoded much faster than each by itself.
        texts = [w.decode() for w in words]
        encoded = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        at = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
        return np.array(encoded.ids, np.uint32), np.bincount(np.searchsorted(starts, at, side="right") - 1, minlength=len(words))

    def _learn(self, words: list[bytes]) -> None:
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        for kind, encode in ((letters, self._of_letters), (others, self._of_any)):
            for start in range(0, len(kind), LEARNED):
                some = kind[start : start + LEARNED]
                self._remember(some, *encode(some))

    def _remember(self, words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        ends = self._used + np.cumsum(counts)
        while ends[-1] > len(self._ids):
            self._ids = np.append(self._ids, np.zeros_like(self._ids))
        self._ids[self._used : ends[-1]] = ids
        first = len(self._known) + 1
        while first + len(words) > len(self._ends):
            self._ends = np.append(self._ends, np.zeros_like(self._ends))
        self._ends[first : first + len(words)] = ends
        self._known.update(zip(words, range(first, first + len(words))))
        self._used = int(ends[-1])

    def ids(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, encoded about a megabyte at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text.encode())
            size += len(held[-1])
            if size > 1 << 20:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [_plain(t).split() for t in texts]
        words = list(chain.from_iterable(split))
        if len(self._known) > REMEMBERED:
            self._forget()
        at = np.fromiter(map(self._known.get, words, repeat(0)), np.int64, len(words))
        if len(unknown := np.flatnonzero(at == 0)):
            missed = [words[i] for i in unknown]
            self._learn(list(dict.fromkeys(missed)))
            at[unknown] = np.fromiter(map(self._known.__getitem__, missed), np.int64, len(missed))
        starts, sizes = self._ends[at - 1], self._ends[at] - self._ends[at - 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(found, ends[np.cumsum([len(x) for x in split], dtype=np.int64)][:-1]) if split else []


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, which keeps the words it knows."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and ids (little-endian 32-bit) of every document.

    A document is the ids of its text and one ``END``; only documents of more
    than ``size`` ids are cut, into pieces of ``size``. ``tokenizer`` names a file
    that all executors can open. NULL texts count as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.doc_id.astype("Int64"), encoder.ids(t or "" for t in batch.text)):
                data = np.append(ids, np.uint32(END)).astype("<u4").tobytes()
                for piece, start in enumerate(range(0, len(ids) + 1, size)):
                    part = data[4 * start : 4 * (start + size)]
                    rows.append((doc_id, piece, start, len(part) // 4, crc32(part), part))
                held += len(ids)
                if held > HELD:
                    yield frame(rows)
                    rows, held = [], 0
            yield frame(rows)

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def plan(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """length, first_rank, count, first_sequence, offset: slots for all pieces.

    Best-fit decreasing over counts: the pieces of one length go, as many at a
    time as there are, to the sequences with the least room that still holds them.
    """
    slots, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # by free space: (first sequence, number of them)
    free: list[int] = []
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                space = free[at]
                first, count = room[space].pop()
            else:
                space, first, count = size, sequences, max(1, left // (size // length))
                sequences += count
            taken = min(left, count)
            if taken < count:
                room.setdefault(space, []).append((first + taken, count - taken))
                if space not in free:
                    insort(free, space)
            elif space in room and not room[space]:
                del room[space]
                free.remove(space)
            slots.append((length, rank, taken, first, size - space))
            rank, left = rank + taken, left - taken
            if rest := space - length:
                if rest not in room:
                    insort(free, rest)
                room.setdefault(rest, []).append((first, taken))
    return slots


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of ``size``.

    Needs a column ``length`` of 1 to ``size``; other columns pass through. Offsets
    leave no gap. Pieces of one length are interchangeable. Only the histogram,
    of ``size`` rows at most, is planned on the driver.
    """
    found = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing")
    found = found.withColumn("_part", F.shiftright("_row", 33))
    counts = found.groupBy("_part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = found.sparkSession.createDataFrame(
        plan(histogram, size), "length long, _first long, _count long, _sequence long, offset long"
    )
    place = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    ranked = (
        found.withColumn("_place", place)
        .join(counts.select("_part", "length", before.alias("_before")), ["_part", "length"])
        .withColumn("_rank", F.col("_before") + F.col("_place"))
    )
    within = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    placed = ranked.alias("p").join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & within)
    return placed.select("p.*", (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset").select(
        *pieces.columns, "sequence_id", "offset"
    )
