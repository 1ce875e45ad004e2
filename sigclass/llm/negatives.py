"""Hard negatives for contrastive training, scored by table lookups.

Vectors are rounded to integers, so scores are exact. For eight dimensions at a
time an anchor has only 256 different sums of components: they are computed
once, and a candidate finds the ones it needs by its own bits. Its components are
kept as bit planes, eight dimensions to a byte; the sums of one plane are added
up, then shifted and added to those of the next.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigclass.llm.tables import written

#: Candidates and anchors that meet in one task at most, about.
CANDIDATES, ANCHORS = 16_384, 2_048
#: Anchors scored at a time, so that their tables stay in a processor's cache.
BATCH = 64
#: Integer components stay below this power of two, so that no sum leaves 64 bits.
COMPONENT_BITS = 22
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """(planes, rows, groups) bytes: bit i of a byte is from dimension i of its group
    of eight. Components are in two's complement: the last plane counts negatively."""
    return np.stack([np.packbits(vectors >> p & 1, axis=1, bitorder="little") for p in range(planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): each anchor's sum of every subset of eight dimensions."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(padded), 256, len(anchors)), np.int64)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + padded[:, i, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors): exact inner products with the candidates that ``planes`` hold."""
    largest = int(np.abs(anchors).sum(axis=1).max()) << len(planes)
    sums = subset_sums(anchors).astype(np.int32 if largest < 1 << 31 else np.int64)
    total = np.zeros((planes.shape[1], len(anchors)), sums.dtype)
    found = np.empty_like(total)
    for plane in range(len(planes) - 1, -1, -1):
        total <<= 1
        add = np.subtract if plane == len(planes) - 1 else np.add
        for group, members in enumerate(planes[plane].T):
            np.take(sums[group], members, axis=0, out=found, mode="clip")
            add(total, found, out=total)
    return total


def best(found: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest allowed scores in each column; of
    equal scores, those in earlier rows."""
    nothing = np.iinfo(found.dtype).min
    left = np.where(allowed, found, nothing)
    columns, taken = np.arange(found.shape[1]), []
    for _ in range(min(most, len(found))):
        row = left.argmax(axis=0)
        some = left[row, columns] != nothing
        taken.append((row[some], columns[some]))
        left[row, columns] = nothing
    return tuple(np.concatenate(x) for x in zip(*taken))


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, vector: one row for each vec_id that takes part, with the whole
    numbers floor(scale * x)."""
    x = F.col("embedding").cast("array<double>")
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * scale < 1 << COMPONENT_BITS)) & (F.size(x) > 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fits, F.lit(False)))
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")
    one = written(one, "negatives")
    common = one.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return one.where(F.size("vector") == (common.n if common else 0))


def with_planes(vectors: DataFrame, planes: int) -> DataFrame:
    """vec_id, label, bits: the vectors as bytes of their bit planes."""

    @F.pandas_udf("binary")
    def packed(batch: pd.Series) -> pd.Series:
        rows = bit_planes(np.stack(batch), planes).transpose(1, 0, 2) if len(batch) else []
        return pd.Series([row.tobytes() for row in rows], dtype=object)

    return vectors.select("vec_id", "label", packed("vector").alias("bits"))


def _search(anchors: DataFrame, candidates: DataFrame, planes: int, pick: Callable, columns: str) -> DataFrame:
    """What ``pick`` finds for the anchors among the candidates of their ``pool``. Large
    pools are cut into blocks, and every block of anchors meets every block of candidates.

    ``pick`` gets some anchors, all candidates of a block by vec_id, and their scores."""
    count = lambda rows, most, name: rows.groupBy("pool").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = written(count(anchors, ANCHORS, "groups").join(count(candidates, CANDIDATES, "parts"), "pool"), "negatives")
    deal = lambda total: F.pmod(F.xxhash64("vec_id"), F.col(total)).cast("int")
    every = lambda total: F.explode(F.sequence(F.lit(0), F.col(total) - 1))
    left = anchors.join(F.broadcast(blocks), "pool").withColumn("group", deal("groups")).withColumn("part", every("parts")).drop("groups", "parts")
    right = candidates.join(F.broadcast(blocks), "pool").withColumn("part", deal("parts")).withColumn("group", every("groups")).drop("groups", "parts")

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("vec_id", ignore_index=True)
        found = []
        if len(held):
            stored = np.frombuffer(b"".join(held.bits), np.uint8).reshape(len(held), planes, -1).transpose(1, 0, 2)
            for start in range(0, len(asked), BATCH):
                some = asked.iloc[start : start + BATCH]
                found.append(pick(some, held, scores(np.stack(some.vector), stored)))
        return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in columns.split(", ")})

    key = ["pool", "part", "group"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, columns)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    best ``negatives`` rows of other labels that score between ``low`` and ``high``
    percent of the positive: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id.
    A score is the inner product of the whole numbers floor(scale * x), exact; ties go
    to the smaller vec_id. An anchor is never its own positive. Fewer rows than asked
    for are all returned, and pairs without a negative give none. A vec_id given several times counts once,
    with its smallest label and vector. Rows without vec_id, label or vector take
    no part, nor do vectors that are empty, hold a NULL, a non-finite or a huge
    component (scaled, 2**22 or more), or differ in length from most.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, scale)
    largest = rows.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if largest is None:
        return spark.createDataFrame([], RESULT)
    planes = int(largest).bit_length() + 1
    asked = rows.where(anchors)
    held = written(with_planes(rows, planes), "negatives")

    def pick_positives(some: pd.DataFrame, held: pd.DataFrame, found: np.ndarray) -> pd.DataFrame:
        ids, own = held.vec_id.to_numpy(), some.vec_id.to_numpy()
        row, column = best(found, ids[:, None] != own, positives)
        return pd.DataFrame({"anchor_id": own[column], "positive_id": ids[row], "positive_score": found[row, column]})

    near = _search(asked.withColumn("pool", F.col("label")), held.withColumn("pool", F.col("label")), planes, pick_positives,
                   "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives).drop("place")
    # A negative share of a negative score is above it, so only other positives have negatives.
    wanted = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )

    def pick_negatives(some: pd.DataFrame, held: pd.DataFrame, found: np.ndarray) -> pd.DataFrame:
        ids, own = held.vec_id.to_numpy(), some.vec_id.to_numpy()
        other = held.label.to_numpy()[:, None] != some.label.to_numpy()
        parts = []
        for i in range(max(map(len, some.positives))):
            has = np.array([len(p) > i for p in some.positives])
            pairs = [p[i] if len(p) > i else p[0] for p in some.positives]
            positive, score = (np.array([p[name] for p in pairs], np.int64) for name in ("positive_id", "positive_score"))
            within = other & has & (found >= -(-low * score // 100)) & (found <= high * score // 100)
            row, column = best(found, within, negatives)
            parts.append(pd.DataFrame({
                "anchor_id": own[column], "positive_id": positive[column], "negative_id": ids[row],
                "positive_score": score[column], "negative_score": found[row, column],
            }))
        return pd.concat(parts)

    mined = _search(asked.join(wanted, "vec_id").withColumn("pool", F.lit(0)), held.withColumn("pool", F.lit(0)), planes, pick_negatives,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return mined.withColumn("rank", rank).where(F.col("rank") <= negatives).select(*(c.split()[0] for c in RESULT.split(", ")))
