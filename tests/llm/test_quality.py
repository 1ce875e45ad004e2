"""The byte network: gradients, whole-text scoring and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from sigclass.llm import jobs, quality

# Texts made up for these tests; the bad ones shout.
GOOD = ["the cat sat on the mat and slept " * n for n in range(1, 30)]
BAD = ["BUY NOW!! CHEAP!! CLICK HERE!! " * n for n in range(1, 30)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = quality.fit([*GOOD, *BAD], np.repeat([1, 0], 29), epochs=1)
    net.filters, net.output = net.filters.astype(np.float64), net.output.astype(np.float64)
    documents, labels = [quality._padded(t) for t in (GOOD[20], BAD[9], "")], np.array([1.0, 0.0, 1.0])

    def loss():
        p = net._score(documents)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    gradients = quality._gradients(net, documents, labels)
    for weights, gradient in ((net.filters, gradients[0]), (net.output, gradients[2])):
        for at in np.argsort(-np.abs(gradient).ravel())[:5]:
            before = weights.flat[at]
            weights.flat[at] = before + 1e-5
            up = loss()
            weights.flat[at] = before - 1e-5
            down = loss()
            weights.flat[at] = before
            assert abs((up - down) / 2e-5 - gradient.flat[at]) < 1e-3 * max(1, abs(gradient.flat[at]))


def test_whole_texts_are_scored():
    net = quality.fit([*GOOD, *BAD], np.repeat([1, 0], 29), epochs=20)
    long = GOOD[9] * 4000  # several slices
    scores = net.score([GOOD[9], BAD[9], long, long + BAD[20] * 4000, "", None])
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert scores[2] > 0.9 and scores[3] < scores[2]
    assert scores[4] == scores[5] and 0 <= scores[4] <= 1
    assert np.allclose(net.score([long] * 2), scores[2])


def test_held_out_accuracy(spark, sf01):
    scored = jobs.score_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    judged = scored.join(labels, "doc_id").where("held_out")
    found = judged.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right"))
    right = {r.quality: r.right for r in found.collect()}
    assert right[1] > 0.97 and right[0] > 0.75


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "x" * 70000, "c")], "doc_id long, text string, score string")
    for labels in ([], [(1, 1), (1, 0), (None, 0), (7, None), (8, 5)]):
        net = quality.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = docs.select(quality.score(docs.text, net).alias("score"))
        assert [0 <= r.score <= 1 for r in scores.collect()] == [True] * 3
    assert docs.limit(0).select(quality.score(docs.text, net)).collect() == []
