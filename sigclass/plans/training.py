"""Training jobs: fit, save and evaluate the logistic, forest and perceptron
pipelines on the keyed split, compare them, and inspect what they learned.

Each job quarantines invalid beats, fits the scaler and the classifier on the
valid training beats only, saves both as one model folder, scores both
splits and reports the figures per split. Scored rows are narrowed to
(split, label, score, prediction) and checkpointed to the shared folder
before evaluation, which reads them several times.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.config import WIDTH
from sigclass.operators import lines as csvlines
from sigclass.operators import confidence, metrics, models, samples, splits
from sigclass.plans import common
from sigclass.sources import csvfiles


COEFFICIENT_TOLERANCE = 1e-12
SUBJECT_REPORT = (
    "subject_id long, n long, n_pos long, tp long, fp long, tn long, fn long, "
    "accuracy double, sensitivity double, specificity double, mean_score double"
)


def _prepared(spark: SparkSession, data_dir: str, job: str, split_key: str = "sample_id") -> DataFrame:
    """Quarantine the invalid beats of a run and return the valid ones with
    their keyed split (by beat, or by subject with ``split_key='subject_id'``)."""
    quality = common.beats_with_quality(spark, data_dir)
    samples.write_quarantine(quality, session.run_folder(spark, job) + "/quarantine")
    valid = quality.where(F.col("status") == samples.VALID).drop("status", "reason")
    return splits.with_keyed_split(valid, split_key)


def train_and_save(
    spark: SparkSession, data_dir: str, kind: str, path: str | None = None, split_key: str = "sample_id"
) -> tuple[PipelineModel, DataFrame]:
    """Fit a pipeline of ``kind`` on the valid training beats, save it
    (replacing an earlier model at the same place) and return it with the
    valid beats it was split from."""
    beats = _prepared(spark, data_dir, f"train_{kind}", split_key)
    model = models.fit(kind, beats.where(F.col("split") == "train"))
    models.save(model, path or common.model_path(spark, data_dir, kind), overwrite=True)
    return model, beats


def train_evaluate(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Train, save and evaluate one kind of pipeline: one row per split."""
    model, beats = train_and_save(spark, data_dir, kind)
    scored = models.score(model, beats.select("split", "label", "signal")).checkpoint()
    return metrics.evaluate(scored, ["split"]).orderBy("split")


def train_from_files(
    spark: SparkSession, files: str | list[str], path: str, kind: str = "logistic", quarantine: str | None = None
) -> DataFrame:
    """Train a pipeline on headered class CSV files (187 amplitudes and a label a
    line), save it at ``path`` in place of any earlier one and evaluate it: one row
    per split, with the model's path.

    Lines that are no beats are left out and, if ``quarantine`` names a folder, written
    there with their reason. Beats are split by a hash of their line, so copies of a
    line are never on both sides. If the training lines lack a class, nothing is
    trained or saved, and there are no rows."""
    lines = csvfiles.numbered_lines(spark, files)
    lines = splits.with_keyed_split(lines.withColumn("text", csvlines.strip_cr(F.col("line"))), "text")
    root = session.run_folder(spark, "train_from_files")
    csvlines.typed_fields(lines).write.parquet(root + "/beats")
    beats = spark.read.parquet(root + "/beats")
    if quarantine:
        beats.where("status = 'rejected'").select("file_name", "line_no", "text", "reason").write.mode("overwrite").parquet(quarantine)
    beats = beats.where("status = 'valid'").select("split", "label", "signal")
    train = beats.where("split = 'train'")
    if train.select("label").distinct().count() < 2:
        return spark.createDataFrame([], f"split string, {metrics.REPORT_SCHEMA}, model_path string")
    model = models.fit(kind, train)
    models.save(model, path, overwrite=True)
    scored = models.score(model, beats).checkpoint()
    return metrics.evaluate(scored, ["split"]).withColumn("model_path", F.lit(path))


def train_evaluate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (regParam 0.01, up to 1000 iterations)."""
    return train_evaluate(spark, data_dir, "logistic")


def train_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees, depth up to 10, Gini, seed 42."""
    return train_evaluate(spark, data_dir, "forest")


def train_evaluate_logistic_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic job with beats split by subject: no person has beats on
    both sides, so the test figures measure how the model does on people it
    has never seen. Beside the per-beat report it shows how much of that
    report comes from recognising known patients."""
    path = session.run_folder(spark, "train_logistic_by_subject") + "/model"
    model, beats = train_and_save(spark, data_dir, "logistic", path, split_key="subject_id")
    scored = models.score(model, beats.select("split", "label", "signal")).checkpoint()
    return metrics.evaluate(scored, ["split"])


def train_evaluate_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perceptron 187-128-64-32-2, up to 200 iterations, block size 128, seed 42."""
    return train_evaluate(spark, data_dir, "mlp")


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers trained on the same training beats and scored on
    the same test beats: one row of test figures per model."""
    beats = _prepared(spark, data_dir, "model_comparison").persist()
    try:
        train = beats.where(F.col("split") == "train")
        test = beats.where(F.col("split") == "test").select("label", "signal")
        parts = []
        for kind in models.MODEL_KINDS:
            model = models.fit(kind, train)
            scored = models.score(model, test).withColumn("model", F.lit(kind))
            parts.append(scored.select("model", "label", "score", "prediction"))
        all_scored = samples.union_sources(*parts).checkpoint()
    finally:
        beats.unpersist()
    return metrics.evaluate(all_scored, ["model"])


def saved_model(spark: SparkSession, data_dir: str, kind: str = "logistic") -> PipelineModel:
    """The pipeline the training job of ``kind`` saved for this input; it is
    trained and saved first where there is none yet. A saved model that cannot
    be loaded is an error."""
    path = common.model_path(spark, data_dir, kind)
    if not models.exists(spark, path):
        train_and_save(spark, data_dir, kind, path)
    return models.load(path)


def batch_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beat with a usable signal, whatever its label, scored by the saved
    logistic pipeline: sample_id, label, score, prediction."""
    model = saved_model(spark, data_dir, "logistic")
    beats = common.labelled_beats(spark, data_dir)
    usable = beats.where(samples.usable_signal(F.col("signal")))
    return models.score(model, usable.select("sample_id", "label", "signal"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic pipeline, load it through a separate session and
    score the valid test beats with both, label removed: sample_id,
    score_before, score_after, prediction_before, prediction_after.

    Both pipelines score the same rows in one pass, so every output row pairs
    the two scores of one input row."""
    path = session.run_folder(spark, "model_save_load") + "/model"
    model, beats = train_and_save(spark, data_dir, "logistic", path)
    reloaded = models.load(path, spark.newSession())
    test = beats.where(F.col("split") == "test").select("sample_id", "signal", F.col("signal").alias("_copy"))
    first = models.score(model, test, keep=["sample_id", "_copy"])
    first = first.withColumnRenamed("score", "score_before").withColumnRenamed("prediction", "prediction_before")
    both = models.score(reloaded, first, signal="_copy", keep=["sample_id", "score_before", "prediction_before"])
    return both.select(
        "sample_id",
        "score_before",
        F.col("score").alias("score_after"),
        "prediction_before",
        F.col("prediction").alias("prediction_after"),
    )


def subject_grouped_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the saved logistic pipeline on the valid test beats of each person:
    subject_id, n, n_pos, tp, fp, tn, fn, accuracy, sensitivity, specificity, mean_score.
    People on whom the classifier fails stand out here, not in the overall report."""
    if not common.can_train(spark, data_dir):
        return spark.createDataFrame([], SUBJECT_REPORT)
    test = common.valid_split_beats(spark, data_dir).where("split = 'test'").select("subject_id", "label", "signal")
    scored = models.score(saved_model(spark, data_dir, "logistic"), test)
    counts = metrics.count_exprs(F.col("label"), F.col("prediction"))
    report = metrics.with_rates(scored.groupBy("subject_id").agg(*counts, F.avg("score").alias("mean_score")))
    return report.withColumn("n_pos", F.col("tp") + F.col("fn")).select(*(c.split()[0] for c in SUBJECT_REPORT.split(", ")))


def evaluation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test figure of the logistic pipeline with its standard error over people: metric,
    value, n_subjects, std_error, low, high. The pipeline is fitted on some people and scores the others."""
    beats = splits.with_keyed_split(samples.valid_beats(common.labelled_beats(spark, data_dir)), "subject_id")
    train, test = splits.split_frames(beats)
    if train.select("label").distinct().count() < 2 or test.isEmpty():
        return spark.createDataFrame([], confidence.CONFIDENCE)
    scored = models.score(models.fit("logistic", train), test.select("subject_id", "label", "signal")).checkpoint()
    return confidence.with_confidence(scored)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impurity importance of each position in the forest that the
    training job saved for this input (trained first if there is none),
    summing to 1."""
    model = saved_model(spark, data_dir, "forest")
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i + 1, float(v)) for i, v in enumerate(importances)]
    rows += [(i + 1, 0.0) for i in range(len(rows), WIDTH)]
    return spark.createDataFrame(rows, "position int, importance double")


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimiser of the logistic objective on the scaled training beats:
    coefficients on positions 1..187 and the intercept as position 0
    (position, value).

    The objective and regularisation are the training job's; the solver runs
    to a tolerance of 1e-12 (still at most 1000 iterations), since the
    default tolerance stops about 1e-3 short of the minimiser."""
    model = models.fit("logistic", common.train_rows(spark, data_dir), tol=COEFFICIENT_TOLERANCE)
    lr = model.stages[-1]
    rows = [(0, float(lr.intercept))] + [(i + 1, float(v)) for i, v in enumerate(lr.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "position int, value double")
