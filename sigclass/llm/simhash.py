"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of a 64-bit hash: the value that most of
the document's word shingles have there. Documents are near-duplicates when
their fingerprints differ in a few bits only.

Finding such pairs: with k differing bits allowed, a fingerprint is cut into
k // 2 + 1 segments, so that one segment of a pair differs in at most one bit.
Every segment is indexed once per position with that bit blanked out; a pair
then agrees on one of these variants, is found by an equality join, and is
verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sigclass.llm.components import connected_components
from sigclass.llm.tables import broadcast_if_small, join_documents, written

BITS = 64
#: Fingerprints under one variant up to which they are compared in pairs.
PAIRED = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of a text, as a signed 64-bit integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], ">u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return of_batch(text)


def _bit(position: Column) -> Column:
    """A long with one bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _variants(points: DataFrame, max_distance: int) -> DataFrame:
    """bits, blank, rest: each segment of each fingerprint, once for each of its
    positions, with that bit blanked out."""
    width = -(-BITS // (max_distance // 2 + 1))
    start = F.floor(F.col("blank") / width).cast("int") * width
    ones = F.lit((1 << width) - 1 if width < BITS else -1).cast("long")
    segment = F.call_function("shiftleft", ones, start)
    rest = F.col("bits").bitwiseAND(segment).bitwiseAND(F.bitwise_not(_bit(F.col("blank"))))
    return points.select("bits", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("blank")).withColumn("rest", rest)


def _shared_variants(points: DataFrame, max_distance: int) -> DataFrame:
    """blank, rest, bits, count: the variants that several fingerprints have.

    Spark judges the variants by the size of the fingerprints, 64 times too small,
    and would send them all to the driver and every executor; so the join is
    a merge join.
    """
    index = _variants(points, max_distance)
    sizes = index.groupBy("blank", "rest").count().where("count > 1")
    return index.hint("merge").join(sizes, ["blank", "rest"])


def _centres(points: DataFrame, max_distance: int) -> DataFrame:
    """bits, blank, centre: points such that two fingerprints share one exactly
    if they are linked.

    Two fingerprints 2 bits apart have a common neighbour 1 bit from either;
    an odd distance leaves one more bit, which is blanked out.
    """
    flips = F.explode(F.sequence(F.lit(-1), F.lit(BITS - 1 if max_distance >= 2 else -1)))
    blanks = F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))) if max_distance % 2 else F.lit(-1)
    one = lambda name: F.when(F.col(name) < 0, F.lit(0).cast("long")).otherwise(_bit(F.col(name)))
    return (
        points.select("bits", flips.alias("flip"))
        .select("bits", "flip", blanks.alias("blank"))
        .select("bits", "blank", F.col("bits").bitwiseXOR(one("flip")).bitwiseAND(F.bitwise_not(one("blank"))).alias("centre"))
    )


def fingerprint_links(points: DataFrame, max_distance: int) -> DataFrame:
    """a, b: links that connect all distinct fingerprints (column ``bits``) at most
    ``max_distance`` apart, each link a true one.

    Under variants shared by many fingerprints no pairs are formed: their
    fingerprints are linked through common neighbours instead, groups of at
    most 65 that are all linked to each other, so one link to the smallest of
    each group connects them.
    """
    # A small table would otherwise be read by a few tasks, which then make 64 rows of each.
    # Dealing by a hash of the bits keeps this step where the table is already dealt by the bits.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = written(_shared_variants(points.repartition(parts, F.xxhash64("bits")), max_distance), "simhash")
    few = shared.where(F.col("count") <= PAIRED).select("blank", "rest", "bits")
    pairs = (
        few.withColumnRenamed("bits", "a")
        .hint("merge")  # in files, the variants are much smaller than in memory
        .join(few.withColumnRenamed("bits", "b"), ["blank", "rest"])
        .where("a < b")
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
    )
    crowded = shared.where(F.col("count") > PAIRED).select("bits").distinct()
    around = _centres(crowded, max_distance).groupBy("blank", "centre").agg(F.collect_set("bits").alias("all"))
    through = around.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    return pairs.unionByName(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included. Texts that are NULL or hold no word have fingerprint zero and are
    linked like any other. Repeated rows give repeated results. Rows without a
    doc_id join their component but never name it; a component of such rows
    only has no id. Columns other than doc_id and text are ignored.
    """
    return _components(docs, shingle, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _components(docs: DataFrame, shingle: int, max_distance: int) -> DataFrame:
    """doc_id, text_key, bits, root (names a component), component_id per row."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3 bits")
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprints(F.col("text"), shingle).alias("bits"))
    marked = written(marked, "simhash")
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(firsts.select("bits"), max_distance))
    placed = firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("bits", "root", "component_id"), "bits")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs``, with all its columns, of each component of near-duplicates:
    the one with the smallest doc_id. Rows without a doc_id stay only if all are."""
    found = _components(docs, shingle, max_distance)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    copies = found.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    kept = copies.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_key", "rows"), place).alias("kept")).select("kept.*")
    kept = written(kept, "simhash")
    of = lambda condition: broadcast_if_small(kept.where(condition).select("doc_id", "text_key"))
    single, repeated = (join_documents(docs, of(condition), "left_semi") for condition in ("rows = 1", "rows > 1"))
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
