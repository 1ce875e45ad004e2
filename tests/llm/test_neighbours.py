"""Nearest neighbours: recall against brute force, exact scores, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from sigclass.llm import jobs, neighbours


def brute_force(ids: np.ndarray, vectors: np.ndarray, query: int, most: int) -> list[tuple]:
    scores = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, scores)) if ids[i] != query][:most]
    return [(int(ids[i]), scores[i]) for i in order]


def test_recall(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").where(neighbours.usable(F.col("embedding"))).toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding).astype(np.float64)
    found = jobs.nearest_embeddings(spark, sf01).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, rows in found.groupby("query_id"):
        expected = brute_force(ids, vectors, query, 10)
        assert rows["rank"].tolist() == list(range(1, 11))
        hits += len({i for i, _ in expected} & set(rows.vec_id))
        exact = {i: np.sqrt(((vectors[ids == i][0] - vectors[ids == query][0]) ** 2).sum()) for i in rows.vec_id}
        assert np.allclose(rows.score, [exact[i] for i in rows.vec_id], rtol=1e-12, atol=0)
    assert found.query_id.nunique() == (ids % 100 == 0).sum()
    assert hits / len(found) >= 0.93


def test_all_lists_give_exact_results_with_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS", 40)
    monkeypatch.setattr(neighbours, "QUERIES", 3)
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 3, (150, 20)).astype(float)
    vectors[:60] = vectors[0] + 1  # a third of all rows are one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(200, None, "x"), (210, [], "x"), (220, [0.0] * 20, "x"), (230, [None] * 20, "x"), (240, [float("nan")] * 20, "x"), (250, [1.0], "x"), (None, [1.0] * 20, "x"), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list string")
    monkeypatch.setattr(neighbours, "DEVIATIONS", 50)
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, most=4, recall=1.0, lists=1).toPandas().sort_values(["query_id", "rank"])
    assert sorted(set(found.query_id)) == list(range(0, 150, 10))
    for query, got in found.groupby("query_id"):
        assert [i for i, _ in brute_force(np.arange(150), vectors, query, 4)] == got.vec_id.tolist()
    assert len(neighbours.nearest(table, F.col("vec_id") == 70, most=140, lists=9).collect()) == 140
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0, most=4).collect()
    assert [r.vec_id for r in few] == [1, 2]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
