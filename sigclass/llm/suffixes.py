"""Removing byte strings that occur more than once, by suffix arrays.

Text whose anchors (see ``passages``) occur once needs no comparison, and runs
of windows found again as a whole are settled by counting. The remaining runs,
one of each kind, are dealt by anchor into shards of bounded size. Each shard
sorts the suffixes of its text, and neighbours with a long enough common prefix
are repeats. Where an anchor has more surroundings than a shard holds, its runs are
dealt by longer and longer stretches around it. Copies of a string thus always meet in
one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.llm import passages
from sigclass.llm.tables import broadcast_if_small
from sigclass.llm.windows import HIGH, RollingHash, byte_values, mix

#: Bytes of an anchor.
ANCHOR_BYTES = 64
#: Text of one suffix array at most: two ranks and a position then fit into 64 bits.
SHARD_BITS = 20
#: Text of one anchor in a shard at most, in bytes.
GROUP_BYTES = 1 << SHARD_BITS - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of up to 2**20 bytes, in sorted order.

    Larsson-Sadakane refinement: suffixes are sorted by their first bytes, then
    groups of ties by the rank of the suffix that follows the part compared so
    far, which doubles that part; suffixes already told apart are not touched.
    """
    size = len(text)
    if size > 1 << SHARD_BITS:
        raise ValueError("the text is too long for one suffix array")
    at, low = np.uint64(SHARD_BITS), np.uint64((1 << SHARD_BITS) - 1)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64)])
    key = np.zeros(size, np.uint64)
    depth = 4  # values of 0 to 256 take 9 bits
    for i in range(depth):
        key = key << np.uint64(9) | padded[i : i + size]
    packed = np.sort(key << at | np.arange(size, dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    ranks = np.zeros(size + 1, np.int64)
    places = np.arange(size)
    while len(places):
        group = packed >> at
        first = np.append(True, group[1:] != group[:-1])
        head = np.maximum.accumulate(np.where(first, places, 0))
        here = (packed & low).astype(np.int64)
        order[places] = here
        ranks[here] = head + 1
        tied = ~(first & np.append(first[1:], True))
        places, here = places[tied], here[tied]
        after = ranks[np.minimum(here + depth, size)].astype(np.uint64)
        packed = np.sort(((ranks[here] - 1).astype(np.uint64) << np.uint64(21) | after) << at | here.astype(np.uint64))
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in sorted order, the length it shares with the one before,
    up to ``most``.

    Kasai's observation: if a suffix and its sorted predecessor follow the same
    byte, their common prefix is one shorter than that of the suffixes with
    that byte. So only suffixes that follow different bytes are compared.
    """
    size = len(text)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    i = np.arange(size)
    known = (before > 0) & (i > 0)
    known[known] = text[i[known] - 1] == text[before[known] - 1]
    a = np.flatnonzero(~known & (before >= 0))
    b, shared, length = before[a], np.zeros(size, np.int64), 0
    ended = np.concatenate([text.astype(np.int16), [-1]])
    # Lengths past ``most`` are needed too: the suffixes after this one count down from them.
    while len(a):
        same = ended[np.minimum(a + length, size)] == ended[np.minimum(b + length, size)]
        a, b, length = a[same], b[same], length + 1
        shared[a] = length
    reach = np.maximum.accumulate(np.where(known, 0, shared + i))
    return np.minimum(np.maximum(reach - i, 0), most)[order]


def repeated_starts(pieces: list[bytes], windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over the joined pieces: which positions start one of a piece's ``windows``
    windows, a class number per position (equal for equal windows), and how many
    windows each class has."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    within = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = within < np.repeat(windows, sizes)
    order = suffix_array(text)
    classes = np.empty(len(text), np.int64)
    classes[order] = np.cumsum(common_prefixes(text, order, length) < length)
    return starts, classes, np.bincount(classes[starts], minlength=len(text) + 1)


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by anchor in frames of whole anchors. An anchor takes at most half of a
    suffix array, so one that starts in the first half always fits."""
    held, size, last = [], 0, None
    for batch in batches:
        for anchor, group in batch.groupby("anchor"):
            if anchor != last and size > (1 << SHARD_BITS) - GROUP_BYTES:
                yield pd.concat(held, ignore_index=True)
                held, size = [], 0
            held.append(group)
            size += int(group.piece.str.len().sum())
            last = anchor
    if held:
        yield pd.concat(held, ignore_index=True)


def _compare(shard: pd.DataFrame, length: int) -> pd.DataFrame:
    """The shard's repeated windows as stretches."""
    starts, classes, counts = repeated_starts(list(shard.piece), shard.windows.to_numpy(), length)
    sizes = shard.piece.str.len().to_numpy()
    piece = np.repeat(np.arange(len(shard)), sizes)
    shift = shard.start.to_numpy() - (np.cumsum(sizes) - sizes)
    repeated = starts & (counts[classes] > 1)
    edges = np.diff(np.concatenate([[0], np.where(repeated, piece + 1, 0), [0]]))
    change = np.flatnonzero(edges)
    from_, to = change[:-1], change[1:]
    inside = repeated[from_] if len(from_) else np.zeros(0, bool)
    from_, to = from_[inside], to[inside]
    return pd.DataFrame({
        "doc_id": shard.doc_id.astype("Int64").to_numpy()[piece[from_]],
        "text_key": shard.text_key.to_numpy()[piece[from_]],
        "start": from_ + shift[piece[from_]],
        "windows": to - from_,
    })


def _halves(row, length: int, gram: int) -> Iterator[tuple]:
    """A run whose windows all hold bytes ``low`` to ``high`` of its piece, cut in two whose
    windows share more: those that reach at least half of the missing bytes further to the
    left, and the others, which reach further to the right. Yields doc_id, text_key, start,
    windows, anchor, piece, low, high and the bytes shared."""
    low, high, last = row.low, row.high, row.windows - 1
    if high == 0:  # only the anchor is shared so far
        grams = RollingHash(byte_values(row.piece[last:])).windows(gram)
        low = last + int(np.argmin(mix(grams) & HIGH))
        high = low + gram
    missing = length - (high - low)
    left = -(-missing // 2)
    middle = min(last, low - left)
    for first, end, a, b in ((0, middle, low - left, high), (max(0, middle + 1), last, low, high + missing - left + 1)):
        if first <= end:
            piece = row.piece[first : end + length]
            yield row.doc_id, row.text_key, row.start + first, end - first + 1, row.anchor, piece, a - first, b - first, row.piece[a:b]


def _dealt(pieces: DataFrame, length: int, gram: int) -> tuple[DataFrame, list[DataFrame]]:
    """Different runs dealt so that no anchor has more text than a shard may hold, and
    runs found to be repeated as a whole on the way. ``anchor`` becomes a hash of all that
    the windows of a group share."""
    place = ["doc_id", "text_key", "start", "windows"]
    columns = "doc_id long, text_key long, start long, windows long, anchor long, piece binary, low int, high int, shared binary"

    def halve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in columns.split(", ")]
        for batch in batches:
            batch["doc_id"] = batch.doc_id.astype("Int64")
            yield pd.DataFrame([half for row in batch.itertuples() for half in _halves(row, length, gram)], columns=names).astype({"doc_id": "Int64"})

    ready, copied = [], []
    while True:
        sizes = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.octet_length("piece")).alias("bytes"))
        sizes = passages.written(sizes.where("n > 1"), "suffixes")
        large = sizes.where(F.col("bytes") > GROUP_BYTES).select("anchor")
        fitting = sizes.where(F.col("bytes") <= GROUP_BYTES).select("anchor")
        ready.append(pieces.join(fitting, "anchor", "left_semi").select(*place, "anchor", "piece"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, ready), copied
        cut = pieces.join(broadcast_if_small(large), "anchor", "left_semi").select(*pieces.columns).mapInPandas(halve, columns)
        halves = passages.written(cut.withColumn("anchor", F.xxhash64("anchor", "shared")).drop("shared"), "suffixes")
        kinds = halves.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(F.struct(*place, "low", "high")).alias("at"))
        kinds = passages.written(kinds, "suffixes")
        copied.append(halves.join(kinds.where("copies > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi").select(place))
        pieces = kinds.select("at.doc_id", "at.text_key", "at.start", "at.windows", "anchor", "piece", "at.low", "at.high")


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, text_key, start, windows: runs of byte windows that also start
    elsewhere. ``docs`` comes from ``passages.keyed``."""
    encoded = lambda text: byte_values(text.encode())
    gram = min(ANCHOR_BYTES, length)
    runs = passages.repeated_runs(docs, encoded, length, gram)
    place = F.struct("doc_id", "text_key", "start", "windows")
    kinds = passages.written(
        runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("at"), F.first("mixed").alias("mixed")),
        "suffixes",
    )
    copied = runs.join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    def pieces(row) -> dict:
        data = row.text.encode()
        found = {name: np.array([s[name] for s in row.spans], np.int64) for name in ("start", "windows", "anchor")}
        cut = np.empty(len(row.spans), object)
        cut[:] = [data[s : s + n - 1 + length] for s, n in zip(found["start"], found["windows"])]
        return found | {"piece": cut}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_compare(shard, length) for shard in _shards(batches))

    listed = passages.with_spans(docs, kinds.where("mixed").select("at.*", "anchor"), "anchor").where("spans IS NOT NULL")
    columns = "doc_id long, text_key long, start long, windows long"
    cut = passages.written(listed.mapInPandas(lambda batches: passages.per_document(batches, pieces), f"{columns}, anchor long, piece binary"), "suffixes")
    groups, settled = _dealt(cut.select("*", F.lit(0).alias("low"), F.lit(0).alias("high")), length, gram)
    found = groups.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, columns)
    return reduce(DataFrame.unionByName, [copied.select("doc_id", "text_key", "start", "windows"), passages.written(found, "suffixes"), *settled])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, kept (the remaining UTF-8 bytes), n_bytes, n_removed, n_spans for each row.

    A byte goes when a string of ``length`` bytes that covers it also starts
    anywhere else, in the same document too, judged on the texts as given. No string
    crosses documents. NULL texts count as empty. A repeated row is another
    place where its strings start. What is kept may end inside a character.
    Columns other than doc_id and text are ignored.
    """
    docs = passages.keyed(docs)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.text, batch.spans):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = passages.covered(len(data), spans, length)
                found.append((data[~gone].tobytes(), len(data), int(gone.sum()), passages.runs_of(gone)))
            rows = pd.DataFrame(found, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            rows.insert(0, "doc_id", batch.doc_id.astype("Int64").to_numpy())
            yield rows

    marked = passages.with_spans(docs, repeated_strings(docs, length))
    return marked.select("doc_id", "text", "spans").mapInPandas(
        keep, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def with_digest(kept: DataFrame) -> DataFrame:
    """The kept bytes replaced by their SHA-256, in lowercase hex."""
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
