"""Choosing a classifier's settings by cross-validation over people.

Beats of one person resemble each other, so a setting chosen on beats of known people
may not hold for new patients. Here all beats of a person are in one fold.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.functions.hashing import key_hash32
from sigclass.operators import metrics, models, samples
from sigclass.plans import common

FOLDS = 3
REG_PARAMS = (0.001, 0.01, 0.1)
#: Fits that run at the same time; each pass over the beats is short, so one fit leaves cores idle.
PARALLEL = 3
RESULT = "reg_param double, fold int, n_train long, n_test long, roc_auc double, chosen boolean"


def subject_fold(subject: Column, folds: int = FOLDS) -> Column:
    """The fold, from 1, that all beats of a person are in. Beats of nobody are in the first."""
    return (F.coalesce(key_hash32(subject), F.lit(0)) % folds + 1).cast("int")


def cross_validate(beats: DataFrame, kind: str, settings: list[dict], folds: int = FOLDS, parallel: int = PARALLEL) -> list[list[float | None]]:
    """The exact AUC of each setting on each fold, by a pipeline fitted on the other folds only,
    scaler included. None where either side lacks a class. ``beats`` has fold, label and signal."""
    spark = beats.sparkSession
    root = session.run_folder(spark, "cross_validate")
    kinds = {(r.fold, r.label) for r in beats.select("fold", "label").distinct().collect()}
    has_both = lambda inside: {label for f, label in kinds if inside(f)} >= {0, 1}
    able = [f for f in range(1, folds + 1) if has_both(lambda x: x == f) and has_both(lambda x: x != f)]

    def fit_and_score(task: tuple[int, int]) -> None:
        i, fold = task
        model = models.fit(kind, beats.where(F.col("fold") != fold), **settings[i])
        scored = models.score(model, beats.where(F.col("fold") == fold).select("label", "signal"))
        scored.select("label", "score").write.parquet(f"{root}/setting={i}/fold={fold}")

    tasks = [(i, fold) for i in range(len(settings)) for fold in able]
    found = {}
    if tasks:
        with ThreadPool(parallel) as pool:
            pool.map(inheritable_thread_target(spark)(fit_and_score), tasks)
        scored = spark.read.parquet(root)
        found = {(r.setting, r.fold): r.roc_auc for r in metrics.roc_auc(scored, ["setting", "fold"]).collect()}
    return [[found.get((i, fold)) for fold in range(1, folds + 1)] for i in range(len(settings))]


def best_setting(areas: list[list[float | None]]) -> int | None:
    """The setting with the greatest mean AUC over the folds that have one; of equals,
    the last. None if no fold has one."""
    known = [[a for a in row if a is not None] for row in areas]
    means = [(sum(row) / len(row), i) for i, row in enumerate(known) if row]
    return max(means)[1] if means else None


def tune_logistic_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the logistic pipeline's regularisation over people: reg_param, fold,
    n_train, n_test, roc_auc, chosen. The pipeline is then fitted on all valid beats with
    the chosen value and saved as model 'logistic_tuned'."""
    valid = samples.valid_beats(common.labelled_beats(spark, data_dir))
    beats = valid.select(subject_fold(F.col("subject_id")).alias("fold"), "label", "signal").persist()
    try:
        areas = cross_validate(beats, "logistic", [{"regParam": reg} for reg in REG_PARAMS])
        chosen = best_setting(areas)
        sizes = {r.fold: r["count"] for r in beats.groupBy("fold").count().collect()}
        if chosen is not None:
            model = models.fit("logistic", beats, regParam=REG_PARAMS[chosen])
            models.save(model, common.model_path(spark, data_dir, "logistic_tuned"))
    finally:
        beats.unpersist()
    total = sum(sizes.values())
    rows = [
        (reg, fold, total - sizes.get(fold, 0), sizes.get(fold, 0), areas[i][fold - 1], i == chosen)
        for i, reg in enumerate(REG_PARAMS)
        for fold in range(1, FOLDS + 1)
    ]
    return spark.createDataFrame(rows, RESULT)
