"""Evaluation jobs on the model-free score F = mean(t10..t29) - mean(t35..t49)
(prediction 1 when F > 0), whose figures can be checked exactly.

The same metric operators evaluate the trained pipelines; here the score
needs no model, so confusion counts, rates, exact and binned AUC, ROC points
and the per-site and per-subject reports all have a fixed expected result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass.operators import metrics
from sigclass.plans import common, sqlparts
from sigclass.sources import tables


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.model_free_scored(spark, data_dir).where(F.col("split") == "test")


def _narrow_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(score, label) of the valid test beats, checkpointed to the shared
    folder: the AUC passes read these two columns instead of rescanning the
    wide beat table."""
    return _test_rows(spark, data_dir).select("score", "label").checkpoint()


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn on valid test beats; always one row."""
    return metrics.confusion(_test_rows(spark, data_dir)).select("tp", "fp", "tn", "fn")


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """split, n, accuracy for each split present."""
    scored = common.model_free_scored(spark, data_dir)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def classification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """accuracy, sensitivity, specificity, precision, f1 on valid test beats."""
    counts = metrics.confusion(_test_rows(spark, data_dir))
    return metrics.with_rates(counts).select(*metrics.RATE_COLUMNS)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """p, n_neg and the exact AUC of F on valid test beats."""
    return metrics.roc_auc(_narrow_test_rows(spark, data_dir))


def approx_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """p, n_neg and the AUC of F from quantile bins, within 0.002 of exact."""
    return metrics.roc_auc_binned(_narrow_test_rows(spark, data_dir))


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """threshold, tpr, fpr at every distinct score of valid test beats."""
    return metrics.roc_curve(_narrow_test_rows(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All figures per split and recording site. Beats reach the site through
    the subject roster; the roster is a dimension table, so adaptive execution
    broadcasts it when it is small and falls back to a shuffle join when not."""
    scored = common.model_free_scored(spark, data_dir)
    roster = tables.subjects(spark, data_dir).select("subject_id", "site")
    with_site = scored.join(roster, on="subject_id", how="inner")
    narrow = with_site.select("split", "site", "label", "score", "prediction").checkpoint()
    return metrics.evaluate(narrow, ["split", "site"])


def per_subject_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject on valid test beats: n, n_pos, n_pred_pos, accuracy,
    sensitivity, specificity."""
    rows = _test_rows(spark, data_dir)
    y, p = F.col("label"), F.col("prediction")
    per = rows.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("n_pos"),
        F.count_if(p == 1).alias("n_pred_pos"),
        F.count_if(y == p).alias("_hit"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 0)).alias("_tn"),
    )
    return per.select(
        "subject_id",
        "n",
        "n_pos",
        "n_pred_pos",
        (F.col("_hit") / F.col("n")).alias("accuracy"),
        F.try_divide(F.col("_tp").cast("double"), F.col("n_pos")).alias("sensitivity"),
        F.try_divide(F.col("_tn").cast("double"), F.col("n") - F.col("n_pos")).alias("specificity"),
    )


# DuckDB statements of what the jobs above return, for their tests.
_TEST_ROWS_SQL = f"SELECT * FROM ({sqlparts.MODEL_FREE_SCORED}) WHERE split = 'test'"
CONFUSION_COUNTS_SQL = (
    f"SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn "
    f"FROM (SELECT {sqlparts.confusion_columns()} FROM ({_TEST_ROWS_SQL}))"
)
ACCURACY_BY_SPLIT_SQL = (
    "SELECT split, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy "
    f"FROM ({sqlparts.MODEL_FREE_SCORED}) GROUP BY split"
)
CLASSIFICATION_RATES_SQL = (
    f"SELECT {sqlparts.RATES} FROM (SELECT {sqlparts.confusion_columns()} FROM ({_TEST_ROWS_SQL}))"
)
ROC_AUC_EXACT_SQL = sqlparts.auc_by(_TEST_ROWS_SQL, [])
ROC_CURVE_POINTS_SQL = (
    "WITH per AS (SELECT score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg "
    f"FROM ({_TEST_ROWS_SQL}) GROUP BY score), tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per) "
    "SELECT score AS threshold, (sum(pos) OVER (ORDER BY score DESC)) / p AS tpr, "
    "(sum(neg) OVER (ORDER BY score DESC)) / n AS fpr FROM per, tot WHERE p > 0 AND n > 0"
)
EVALUATION_REPORT_SQL = sqlparts.report_by(
    f"SELECT b.*, s.site FROM ({sqlparts.MODEL_FREE_SCORED}) b JOIN subjects s USING (subject_id)", ["split", "site"]
)
PER_SUBJECT_EVALUATION_SQL = (
    "SELECT subject_id, n, n_pos, n_pred_pos, hit / n AS accuracy, "
    "CASE WHEN n_pos > 0 THEN tp / n_pos END AS sensitivity, "
    "CASE WHEN n > n_pos THEN tn / (n - n_pos) END AS specificity FROM ("
    "SELECT subject_id, count(*) AS n, count(*) FILTER (label = 1) AS n_pos, "
    "count(*) FILTER (prediction = 1) AS n_pred_pos, count(*) FILTER (prediction = label) AS hit, "
    "count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 0) AS tn "
    f"FROM ({_TEST_ROWS_SQL}) GROUP BY subject_id)"
)
