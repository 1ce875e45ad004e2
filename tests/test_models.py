"""Trained pipelines: held-out quality, persistence, scoring without labels,
the fitted objective and the guard against label leakage."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sigclass.config import WIDTH
from sigclass.operators import metrics, models, samples
from sigclass.plans import common, training


@pytest.fixture(scope="module")
def logistic_report(spark, sf01):
    return {r.split: r for r in training.train_evaluate_logistic(spark, sf01).collect()}


def test_logistic_holds_out_well(logistic_report):
    test = logistic_report["test"]
    assert test.roc_auc >= 0.80
    assert test.n == test.tp + test.fp + test.tn + test.fn
    assert set(logistic_report) == {"train", "test"}


def test_forest_holds_out_well(spark, sf01):
    report = {r.split: r for r in training.train_evaluate_forest(spark, sf01).collect()}
    assert report["test"].roc_auc >= 0.80


def test_mlp_holds_out_well(spark, sf01):
    report = {r.split: r for r in training.train_evaluate_mlp(spark, sf01).collect()}
    assert report["test"].roc_auc >= 0.75


def test_saved_model_scores_unlabelled_rows(spark, sf01, logistic_report):
    scored = training.batch_score_saved_model(spark, sf01)
    rows = scored.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.score > 0.5 else 0.0) for r in rows)
    assert any(r.label not in (0, 1) for r in rows)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.sample_id, set()).add(r.score)
    assert all(len(v) == 1 for v in by_id.values())


def test_save_and_load_give_the_same_scores(spark, sf001):
    rows = training.model_save_load(spark, sf001).collect()
    assert rows
    assert all(r.score_before == r.score_after and r.prediction_before == r.prediction_after for r in rows)


def test_logistic_coefficients_minimise_the_objective(spark, sf001):
    coef = {r.position: r.value for r in training.fit_logistic_coefficients(spark, sf001).collect()}
    train = common.train_rows(spark, sf001)
    scaler = models.fit_scaler(train)
    scaled = models.scale(scaler, train.select("label", "signal")).collect()
    x = np.array([r.scaled for r in scaled])
    y = np.array([r.label for r in scaled], dtype=float)
    b = np.array([coef[i] for i in range(1, 188)])
    sd = x.std(axis=0, ddof=1)
    z = x @ b + coef[0]
    p = 1.0 / (1.0 + np.exp(-z))
    grad = x.T @ (p - y) / len(y) + 0.01 * b * sd**2
    grad0 = np.mean(p - y)
    assert abs(grad0) < 1e-5
    assert np.max(np.abs(grad[sd > 0])) < 1e-5
    assert np.all(b[sd == 0] == 0.0)


def test_forest_importances_sum_to_one(spark, sf001):
    rows = training.forest_feature_importance(spark, sf001).collect()
    assert len(rows) == 187
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_label_is_refused_as_a_feature():
    with pytest.raises(ValueError):
        samples.feature_columns(["t1", "t2", "label"], features=["t1", "label"])


def test_shuffled_labels_are_not_learnable(spark, sf001):
    beats = common.valid_split_beats(spark, sf001)
    # Labels are redrawn at random, so any skill would mean leakage.
    noisy = beats.withColumn("label", (F.rand(11) < 0.75).cast("long"))
    model = models.fit("logistic", noisy.where(F.col("split") == "train"))
    scored = models.score(model, noisy.where(F.col("split") == "test").select("label", "signal"))
    auc = metrics.roc_auc(scored).collect()[0].roc_auc
    assert 0.3 < auc < 0.7


def test_fixed_model_matches_its_formula(spark, sf001):
    beats = common.valid_split_beats(spark, sf001)
    model = common.fixed_model(spark, sf001)
    scored = model.transform(models.with_features(beats.select("signal"))).select(
        "signal", vector_to_array("probability").getItem(1).alias("score")
    )
    mm = model.stages[0]
    lo, hi = np.array(mm.originalMin.toArray()), np.array(mm.originalMax.toArray())
    for r in scored.collect():
        s = np.where(hi > lo, (np.array(r.signal) - lo) / np.where(hi > lo, hi - lo, 1.0), 0.5)
        z = -1 + 0.75 * s[9:29].sum() - 0.75 * s[34:49].sum()
        assert r.score == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-12)


def test_subject_split_report_has_both_splits(spark, sf001):
    report = {r.split: r for r in training.train_evaluate_logistic_by_subject(spark, sf001).collect()}
    assert set(report) == {"train", "test"}
    assert all(r.n == r.tp + r.fp + r.tn + r.fn for r in report.values())


def test_fixed_model_keeps_constant_positions(spark):
    rng = random.Random(1)
    rows = [([rng.random() for _ in range(WIDTH)], i % 2) for i in range(20)]
    for signal, _ in rows:
        signal[14] = signal[39] = 0.25
    beats = spark.createDataFrame(rows, "signal array<double>, label long")
    model = models.fit_fixed(beats)
    bounds = [(min(s[i] for s, _ in rows), max(s[i] for s, _ in rows)) for i in range(WIDTH)]
    weights, intercept = models.fixed_weights()

    def expected(signal):
        scaled = [(x - lo) / (hi - lo) if hi > lo else 0.5 for x, (lo, hi) in zip(signal, bounds)]
        return 1 / (1 + math.exp(-(intercept + sum(w * x for w, x in zip(weights, scaled)))))

    found = sorted(r.score for r in models.score(model, beats).collect())
    assert found == pytest.approx(sorted(expected(s) for s, _ in rows), abs=1e-12)


def test_model_comparison_shares_one_test_set(spark, sf001):
    rows = {r.model: r for r in training.model_comparison_report(spark, sf001).collect()}
    assert set(rows) == {"logistic", "forest", "mlp"}
    assert len({r.n for r in rows.values()}) == 1
    assert len({(r.tp + r.fn, r.tn + r.fp) for r in rows.values()}) == 1
