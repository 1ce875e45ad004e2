"""Nearest vectors by Euclidean distance, with an adaptive scan of dimensions.

Vectors are dealt into lists around centres learned on a bounded sample; a query
only looks into the lists nearest to it. There, vectors are compared in a
randomly rotated space, a block of dimensions at a time. After a random rotation
the distance over some dimensions estimates the whole distance, so a candidate is
abandoned as soon as a hypothesis test says it cannot be among the best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigclass.llm.tables import written

#: Vectors and queries that meet in one task at most, about.
VECTORS, QUERIES = 50_000, 5_000
#: Dimensions per block, and how many standard deviations a candidate may seem too far.
DIMENSIONS, DEVIATIONS = 16, 2.1
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centres(sample: np.ndarray, count: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """k-means centres of a sample; repeated vectors get one centre."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    found = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(sample, found).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def adaptive_scan(query: np.ndarray, blocks: list[np.ndarray], most: int) -> np.ndarray:
    """Positions of the vectors that may be among the ``most`` nearest to ``query``.

    ``blocks`` hold the rotated vectors, ``DIMENSIONS`` columns each. After every
    block the distances of the ``most`` that look best are completed; the largest of
    them bounds what the others may still reach.
    """
    total, start, bound = len(query), 0, np.inf
    alive, partial = np.arange(len(blocks[0])), np.zeros(len(blocks[0]))
    for block in blocks:
        end = start + block.shape[1]
        partial = partial + ((block[alive] - query[start:end]) ** 2).sum(axis=1)
        if len(alive) > most:
            best = alive[np.argpartition(partial, most - 1)[:most]]
            full = sum(((b[best] - query[i * DIMENSIONS :][: b.shape[1]]) ** 2).sum(axis=1) for i, b in enumerate(blocks))
            bound = min(bound, full.max())
        slack = 1 if end == total else (end / total) * (1 + DEVIATIONS / np.sqrt(end)) ** 2
        keep = partial <= bound * slack * (1 + 1e-9)
        alive, partial, start = alive[keep], partial[keep], end
    return alive


def lists_to_probe(sample: np.ndarray, middles: np.ndarray, most: int, recall: float, queries: int = 300) -> int:
    """How many of its nearest lists a query must see to find the share ``recall`` of
    its ``most`` nearest vectors, measured by brute force within the sample."""
    asked = sample[:: max(1, len(sample) // queries)]
    near = _squares(asked, sample).argsort(axis=1)[:, 1 : most + 1]
    order = _squares(asked, middles).argsort(axis=1).argsort(axis=1)
    at = np.take_along_axis(order, _squares(sample, middles).argmin(axis=1)[near], axis=1)
    return int(np.quantile(at, recall, method="higher")) + 1 if at.size else 1


def nearest(vectors: DataFrame, queries: Column, most: int = 10, recall: float = 0.97, lists: int | None = None, sample: int = 20_000) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``most`` nearest found for each query.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on vec_id that
    says which are queries. A query never finds its own vec_id. score is the Euclidean
    distance of the vectors as given, in double precision; ties go to the smaller
    vec_id. Each query looks into as many lists as the share ``recall`` of neighbours
    takes within the sample, and into more until these hold enough vectors. Vectors that are not ``usable``, have no vec_id, or differ in
    length from the most common one take no part. A vec_id given several times counts
    once, with its smallest vector. Centres are learned on ``sample`` vectors at most.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    given = written(given.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "neighbours")
    common = given.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    given = given.where(F.size("embedding") == common.n)
    drawn = given.orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    middles = centres(np.stack(drawn.embedding), lists or max(1, int(min(common["count"], sample) ** 0.5)))
    probes = lists_to_probe(np.stack(drawn.embedding), middles, most, recall)
    rotation = np.linalg.qr(np.random.default_rng(9).normal(size=(common.n, common.n)))[0]

    @F.pandas_udf("int")
    def own_list(found: pd.Series) -> pd.Series:
        return pd.Series(_squares(np.stack(found), middles).argmin(axis=1).astype(np.int32) if len(found) else [], dtype="int32")

    placed = written(given.withColumn("list", own_list("embedding")), "neighbours")
    sizes = np.zeros(len(middles), np.int64)
    for row in placed.groupBy("list").count().collect():
        sizes[row.list] = row["count"]

    @F.pandas_udf("array<int>")
    def probed(found: pd.Series) -> pd.Series:
        order = _squares(np.stack(found), middles).argsort(axis=1) if len(found) else np.zeros((0, 1), int)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        wanted = (np.arange(order.shape[1]) < probes) | (held <= most)
        return pd.Series([row[use & (sizes[row] > 0)].astype(np.int32) for row, use in zip(order, wanted)])

    # Large lists are cut into parts, and the queries that meet them into groups.
    asked = written(given.where(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.explode(probed("embedding")).alias("list")), "neighbours")
    meeting = asked.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).alias("groups"))
    parts = spark.createDataFrame([(i, int(-(-n // VECTORS))) for i, n in enumerate(sizes) if n], "list int, parts int").join(meeting, "list")
    deal = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    left = asked.join(parts, "list").withColumn("group", deal("query_id", "groups")).withColumn("part", each("parts"))
    right = placed.join(parts, "list").withColumn("part", deal("vec_id", "parts")).withColumn("group", each("groups"))

    def compare(questions: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(questions) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        original, ids, rows = np.stack(held.embedding), held.vec_id.to_numpy(), []
        turned = original @ rotation
        blocks = [np.ascontiguousarray(turned[:, i : i + DIMENSIONS]) for i in range(0, turned.shape[1], DIMENSIONS)]
        for query_id, vector in zip(questions.query_id, questions.embedding):
            near = adaptive_scan(vector @ rotation, blocks, most + 1)
            near = near[ids[near] != query_id]
            scores = np.sqrt(((original[near] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], scores))[:most]
            rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(rows)

    key = ["list", "part", "group"]
    found = (
        left.select(*key, "query_id", "embedding").groupBy(*key)
        .cogroup(right.select(*key, "vec_id", "embedding").groupBy(*key))
        .applyInPandas(compare, FOUND)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
