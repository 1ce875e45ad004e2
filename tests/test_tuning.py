"""Cross-validation over people."""

from __future__ import annotations

from pyspark.sql import functions as F

from sigclass.operators import models, samples
from sigclass.plans import common, training, tuning


def test_no_person_is_on_both_sides(spark, sf001):
    beats = samples.valid_beats(common.labelled_beats(spark, sf001)).select("subject_id", tuning.subject_fold(F.col("subject_id")).alias("fold"))
    assert beats.groupBy("subject_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    assert {r.fold for r in beats.select("fold").distinct().collect()} == {1, 2, 3}


def test_tuning_report_and_refit(spark, sf001):
    rows = tuning.tune_logistic_by_subject(spark, sf001).collect()
    valid = samples.valid_beats(common.labelled_beats(spark, sf001)).count()
    assert [(r.reg_param, r.fold) for r in rows] == [(reg, fold) for reg in tuning.REG_PARAMS for fold in (1, 2, 3)]
    assert all(r.n_train + r.n_test == valid and 0 <= r.roc_auc <= 1 for r in rows)
    mean = lambda reg: sum(r.roc_auc for r in rows if r.reg_param == reg) / 3
    chosen = {r.reg_param for r in rows if r.chosen}
    assert chosen == {max(tuning.REG_PARAMS, key=lambda reg: (mean(reg), reg))}
    saved = models.load(common.model_path(spark, sf001, "logistic_tuned"))
    assert saved.stages[-1].getRegParam() == chosen.pop()


def test_folds_without_both_classes(spark):
    rows = [(f, y, [float(y), float(i % 3)]) for i in range(12) for f, y in ((1, i % 2), (2, 1))]
    beats = spark.createDataFrame(rows, "fold int, label long, signal array<double>")
    assert tuning.cross_validate(beats, "logistic", [{}]) == [[None, None, None]]
    assert tuning.best_setting([[None], [None]]) is None
    assert tuning.best_setting([[0.5, None], [0.4, 0.6], [0.2, 0.3]]) == 1


def test_subject_figures_add_up_to_the_report(spark, sf001):
    report = {r.split: r for r in training.train_evaluate_logistic(spark, sf001).collect()}["test"]
    people = training.subject_grouped_evaluation(spark, sf001).collect()
    for name in ("n", "tp", "fp", "tn", "fn"):
        assert sum(r[name] for r in people) == report[name]
    assert all(r.n_pos == r.tp + r.fn and 0 <= r.mean_score <= 1 for r in people)
    assert len({r.subject_id for r in people}) == len(people)
