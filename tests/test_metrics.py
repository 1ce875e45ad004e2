"""Evaluation figures against hand-computed cases and brute force."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigclass.operators import metrics
from sigclass.operators.running import running

SMALL_CASE = [
    (0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.5, 1), (0.4, 0), (0.4, 1), (0.3, 0), (0.2, 0), (0.1, 0),
]


def scored_frame(spark, rows, group=None):
    df = spark.createDataFrame([(float(s), int(y)) for s, y in rows], "score double, label long")
    df = df.withColumn("prediction", metrics.predict(F.col("score")))
    if group is not None:
        df = df.withColumn("g", F.lit(group))
    return df


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_small_case_report(spark):
    row = metrics.evaluate(scored_frame(spark, SMALL_CASE)).collect()[0]
    assert (row.n, row.tp, row.fp, row.tn, row.fn) == (10, 3, 1, 4, 2)
    assert row.accuracy == pytest.approx(0.7)
    assert row.sensitivity == pytest.approx(0.6)
    assert row.specificity == pytest.approx(0.8)
    assert row.precision == pytest.approx(0.75)
    assert row.f1 == pytest.approx(2 / 3)
    assert row.roc_auc == pytest.approx(0.84)


def test_one_class_gives_null_auc(spark):
    row = metrics.evaluate(scored_frame(spark, [(0.9, 1), (0.2, 1)])).collect()[0]
    assert row.roc_auc is None
    assert row.specificity is None


def test_no_predicted_positives(spark):
    row = metrics.evaluate(scored_frame(spark, [(0.1, 1), (0.2, 0), (0.3, 0)])).collect()[0]
    assert row.precision is None
    assert row.f1 == 0.0


def test_empty_input_counts_zero(spark):
    empty = scored_frame(spark, [(0.5, 1)]).where(F.lit(False))
    counts = metrics.confusion(empty).collect()
    assert len(counts) == 1 and tuple(counts[0]) == (0, 0, 0, 0, 0)
    row = metrics.evaluate(empty).collect()[0]
    assert row.accuracy is None and row.roc_auc is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 1)), min_size=1, max_size=60))
def test_exact_auc_equals_all_pairs(spark, rows):
    scores = [(s / 12.0, y) for s, y in rows]
    got = metrics.roc_auc(scored_frame(spark, scores), buckets=4).collect()[0]
    want = brute_auc(scores)
    assert got.p == sum(y for _, y in scores)
    if want is None:
        assert got.roc_auc is None
    else:
        assert got.roc_auc == pytest.approx(want, abs=1e-12)


def test_grouped_auc_and_binned_auc(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 3), int(rng.random() < 0.3 + 0.4 * i / 3000)) for i in range(3000)]
    frame = scored_frame(spark, rows)
    exact = metrics.roc_auc(frame, buckets=16).collect()[0].roc_auc
    assert exact == pytest.approx(brute_auc(rows), abs=1e-12)
    binned = metrics.roc_auc_binned(frame).collect()[0]
    assert abs(binned.roc_auc - exact) <= 0.002
    halves = frame.withColumn("g", (F.col("score") * 1000 % 2).cast("int"))
    per_group = {r.g: r.roc_auc for r in metrics.roc_auc(halves, ["g"], buckets=8).collect()}
    for g in (0, 1):
        part = [(s, y) for s, y in rows if int(s * 1000 % 2) == g]
        assert per_group[g] == pytest.approx(brute_auc(part), abs=1e-12)


def test_roc_curve_is_monotone_and_ends_at_one(spark):
    pts = sorted(metrics.roc_curve(scored_frame(spark, SMALL_CASE), buckets=3).collect(), key=lambda r: -r.threshold)
    assert len(pts) == len({s for s, _ in SMALL_CASE})
    for a, b in zip(pts, pts[1:]):
        assert b.tpr >= a.tpr and b.fpr >= a.fpr
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0


def test_threshold_sweep_matches_counts(spark):
    frame = scored_frame(spark, SMALL_CASE)
    rows = {r.threshold: r for r in metrics.threshold_sweep(frame, [0.1, 0.5, 0.9]).collect()}
    for t, r in rows.items():
        tp = sum(1 for s, y in SMALL_CASE if y == 1 and s > t)
        fp = sum(1 for s, y in SMALL_CASE if y == 0 and s > t)
        assert (r.tp, r.fp) == (tp, fp)
        assert r.tp + r.fp + r.tn + r.fn == len(SMALL_CASE)
    assert rows[0.9].precision is None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=80, unique_by=lambda t: t))
def test_running_sum_and_max_match_brute_force(spark, pairs):
    rows = [(k, o, (o * 7) % 11) for k, o in pairs]
    df = spark.createDataFrame(rows, "k int, o long, v long")
    got_sum = {(r.k, r.o): r.v_before for r in running(df, ["k"], "o", ["v"], buckets=5).collect()}
    got_max = {(r.k, r.o): r.v_before for r in running(df, ["k"], "o", ["v"], how="max", buckets=5).collect()}
    for k, o, _ in rows:
        before = [v for k2, o2, v in rows if k2 == k and o2 < o]
        assert got_sum[(k, o)] == sum(before)
        assert got_max[(k, o)] == (max(before) if before else None)


def test_auc_is_half_for_identical_scores(spark):
    row = metrics.roc_auc(scored_frame(spark, [(0.5, 1), (0.5, 0), (0.5, 1)])).collect()[0]
    assert math.isclose(row.roc_auc, 0.5)


def test_running_totals_split_a_hot_key(spark):
    from sigclass.operators.running import range_buckets

    # Made-up rows: key 0 holds a third of them.
    rows = [(0 if i % 3 == 0 else 1 + i % 50, i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, o long, v long")
    sizes = range_buckets(df, "o", 16).groupBy("k", "_range").count().collect()
    assert max(r["count"] for r in sizes) <= 3000 / 16 * 1.2
    got = {(r.k, r.o): r.v_before for r in running(df, ["k"], "o", ["v"], buckets=16).collect()}
    totals = {}
    for k, o, v in sorted(rows, key=lambda t: t[1]):
        assert got[(k, o)] == totals.get(k, 0)
        totals[k] = totals.get(k, 0) + v


def test_a_null_group_is_reported_like_any_other(spark):
    rows = [(None, 0.9, 1), (None, 0.1, 0), ("a", 0.2, 1), ("a", 0.8, 0)]
    scored = spark.createDataFrame(rows, "g string, score double, label long").withColumn("prediction", metrics.predict(F.col("score")))
    assert {r.g: (r.n, r.roc_auc) for r in metrics.evaluate(scored, ["g"]).collect()} == {None: (2, 1.0), "a": (2, 0.0)}
    assert {r.g for r in metrics.roc_curve(scored, ["g"]).collect()} == {None, "a"}
