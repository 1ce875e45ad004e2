"""Evaluation of binary classifiers as DataFrame aggregates.

Class 1 is the positive class. Every figure is computed by Spark over the
scored rows, grouped by any columns (split, site, model, subject, ...), and
returned as a small DataFrame; nothing is collected to the driver except the
quantile boundaries that cut the score range into buckets. A ratio whose
denominator is 0, and an AUC without both classes, is NULL.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigclass.config import THRESHOLD
from sigclass.operators.running import join_groups, running

COUNT_COLUMNS = ("n", "tp", "fp", "tn", "fn")
RATE_COLUMNS = ("accuracy", "sensitivity", "specificity", "precision", "f1")
REPORT_SCHEMA = ", ".join([f"{c} long" for c in COUNT_COLUMNS] + [f"{c} double" for c in (*RATE_COLUMNS, "roc_auc")])


def predict(score: Column, threshold: float = THRESHOLD) -> Column:
    """1.0 when the class-1 score is strictly above the threshold, else 0.0."""
    return F.when(score > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def count_exprs(label: Column, prediction: Column) -> list[Column]:
    """Aggregates n, tp, fp, tn, fn of predictions against labels."""
    pos = prediction == 1
    neg = prediction == 0
    return [
        F.count(F.lit(1)).alias("n"),
        _count((label == 1) & pos).alias("tp"),
        _count((label == 0) & pos).alias("fp"),
        _count((label == 0) & neg).alias("tn"),
        _count((label == 1) & neg).alias("fn"),
    ]


def rate_exprs(tp: Column, fp: Column, tn: Column, fn: Column) -> list[Column]:
    """Accuracy, sensitivity, specificity, precision and F1 of class 1."""
    n = tp + fp + tn + fn
    return [
        F.try_divide((tp + tn).cast("double"), n).alias("accuracy"),
        F.try_divide(tp.cast("double"), tp + fn).alias("sensitivity"),
        F.try_divide(tn.cast("double"), tn + fp).alias("specificity"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide((F.lit(2) * tp).cast("double"), F.lit(2) * tp + fp + fn).alias("f1"),
    ]


def confusion(scored: DataFrame, by: list[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts n, tp, fp, tn, fn. Without ``by`` there is always exactly one
    row, with zeros when there are no rows."""
    exprs = count_exprs(F.col(label), F.col(prediction))
    if by:
        return scored.groupBy(*by).agg(*exprs)
    return scored.agg(*exprs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the five ratios to a table of confusion counts."""
    return counts.select("*", *rate_exprs(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")))


def roc_auc(
    scored: DataFrame, by: list[str] = (), score: str = "score", label: str = "label", buckets: int | None = None
) -> DataFrame:
    """Exact area under the ROC curve per group: columns ``by``, p, n_neg, roc_auc.

    AUC = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (P * N), the Mann-Whitney form, so tied pairs count one
    half. Rows are first reduced to one row per distinct score with its
    positive and negative counts; the running count of negatives below each
    score is computed range by range (see :mod:`sigclass.operators.running`),
    so no task ever holds a whole group.
    """
    by = list(by)
    per_score = scored.groupBy(*by, score).agg(
        _count(F.col(label) == 1).alias("_pos"), _count(F.col(label) == 0).alias("_neg")
    )
    ranked = running(per_score, by, score, ["_neg"], buckets=buckets)
    wins = F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg").cast("double") / 2.0)
    sums = [
        F.sum("_pos").cast("bigint").alias("p"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_u"),
    ]
    totals = ranked.groupBy(*by).agg(*sums) if by else ranked.agg(*sums)
    totals = totals.select(
        *by,
        F.coalesce(F.col("p"), F.lit(0).cast("bigint")).alias("p"),
        F.coalesce(F.col("n_neg"), F.lit(0).cast("bigint")).alias("n_neg"),
        F.col("_u"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("p").cast("double") * F.col("n_neg").cast("double")))
    return totals.select(*by, "p", "n_neg", auc.alias("roc_auc"))


def roc_auc_binned(
    scored: DataFrame, score: str = "score", label: str = "label", bins: int = 2000, rel_error: float = 1e-4
) -> DataFrame:
    """Area under the ROC curve from binned scores, for one group of rows.

    Bin edges are approximate quantiles of the positive rows' scores, so each
    open bin holds at most (1/bins + 2 * rel_error) of the positives; every
    edge value is a bin of its own, so exact ties stay exact. Pairs that share
    a bin count one half, which moves the result from the exact AUC by at most
    (1/bins + 2 * rel_error) / 2: 0.00035 with the defaults, at any data size.
    Returns one row: p, n_neg (exact counts) and roc_auc (NULL when a class is
    missing).
    """
    positives = scored.where(F.col(label) == 1)
    probs = [i / bins for i in range(1, bins)]
    edges = sorted({e for e in positives.approxQuantile(score, probs, rel_error) if e == e})
    splits = [float("-inf"), *edges, float("inf")]
    lower_edges = F.array(*[F.lit(e) for e in splits[:-1]])
    rows = scored.select(F.col(score).cast("double").alias(score), F.col(label))
    if edges:
        binned = Bucketizer(splits=splits, inputCol=score, outputCol="_b", handleInvalid="keep").transform(rows)
    else:
        binned = rows.withColumn("_b", F.lit(0.0))
    idx = F.col("_b").cast("int")
    on_edge = F.coalesce(F.try_element_at(lower_edges, idx + 1) == F.col(score), F.lit(False))
    binned = binned.withColumn("_bin", idx * 2 + F.when(on_edge, F.lit(0)).otherwise(F.lit(1)))
    per_bin = binned.groupBy("_bin").agg(
        _count(F.col(label) == 1).alias("_pos"), _count(F.col(label) == 0).alias("_neg")
    )
    # At most 2 * bins + 2 rows: a single ordered window over them is cheap.
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    wins = F.col("_pos").cast("double") * (F.col("_neg_before").cast("double") + F.col("_neg").cast("double") / 2.0)
    totals = per_bin.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("p"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_u"),
    )
    auc = F.when((F.col("p") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("p").cast("double") * F.col("n_neg").cast("double")))
    return totals.select("p", "n_neg", auc.alias("roc_auc"))


def roc_curve(
    scored: DataFrame, by: list[str] = (), score: str = "score", label: str = "label", buckets: int | None = None
) -> DataFrame:
    """True and false positive rates at every distinct score: columns ``by``,
    threshold, tpr, fpr, where a row counts as positive when its score is at
    least the threshold. Groups without both classes give no rows."""
    by = list(by)
    per_score = scored.groupBy(*by, score).agg(
        _count(F.col(label) == 1).alias("_pos"), _count(F.col(label) == 0).alias("_neg")
    )
    keys = by or ["_all"]
    if not by:
        per_score = per_score.withColumn("_all", F.lit(0))
    ranked = running(per_score, keys, score, ["_pos", "_neg"], buckets=buckets)
    totals = per_score.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    joined = join_groups(ranked, totals, keys).where((F.col("_P") > 0) & (F.col("_N") > 0))
    tpr = (F.col("_P") - F.col("_pos_before")).cast("double") / F.col("_P").cast("double")
    fpr = (F.col("_N") - F.col("_neg_before")).cast("double") / F.col("_N").cast("double")
    return joined.select(*by, F.col(score).cast("double").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def evaluate(
    scored: DataFrame,
    by: list[str] = (),
    score: str = "score",
    label: str = "label",
    prediction: str = "prediction",
    auc_buckets: int | None = None,
) -> DataFrame:
    """The full report per group: ``by``, n, tp, fp, tn, fn, accuracy,
    sensitivity, specificity, precision, f1, roc_auc.

    ``scored`` is read several times (counts, AUC ranges, AUC); persist or
    checkpoint it first when it is costly to recompute.
    """
    by = list(by)
    counts = with_rates(confusion(scored, by, label, prediction))
    auc = roc_auc(scored, by, score, label, auc_buckets).select(*by, "roc_auc")
    if not by:
        # Both sides are single rows: pair them on a constant key.
        counts, auc, on = counts.withColumn("_all", F.lit(0)), auc.withColumn("_all", F.lit(0)), ["_all"]
    else:
        on = by
    report = join_groups(counts, auc, on, "left")
    return report.select(*by, *COUNT_COLUMNS, *RATE_COLUMNS, "roc_auc")


def threshold_sweep(
    scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label"
) -> DataFrame:
    """Confusion counts and ratios at each threshold, in one pass over the
    rows: one row per threshold with threshold, tp, fp, tn, fn, precision,
    sensitivity, specificity, f1."""
    y = F.col(label)
    s = F.col(score)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = s > F.lit(t)
        aggs += [
            _count((y == 1) & hit).alias(f"tp{i}"),
            _count((y == 0) & hit).alias(f"fp{i}"),
            _count((y == 0) & ~hit).alias(f"tn{i}"),
            _count((y == 1) & ~hit).alias(f"fn{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"tn{i}").alias("tn"),
                F.col(f"fn{i}").alias("fn"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = wide.select(F.inline(rows))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return long.select(
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("sensitivity"),
        F.try_divide(tn.cast("double"), tn + fp).alias("specificity"),
        F.try_divide((F.lit(2) * tp).cast("double"), F.lit(2) * tp + fp + fn).alias("f1"),
    )
