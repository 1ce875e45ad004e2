"""How far a classifier's figures can be trusted for people it has never seen.

Rows of one person resemble each other, so the number of rows says little. Each figure is
computed again without each person in turn (the jackknife), from counts per person: no row
is scored or read once for every person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.operators import metrics
from sigclass.operators.running import join_groups, running

FIGURES = (*metrics.RATE_COLUMNS, "roc_auc")
CONFIDENCE = "metric string, value double, n_subjects long, std_error double, low double, high double"
#: Standard errors on either side that hold 95 % of a normal distribution.
SPREAD = 1.96


def _pairs(scored: DataFrame, person: str, positives: int) -> DataFrame:
    """Per person ``wins`` (pairs of one of their positives and any negative, ranked rightly;
    ties count a half), ``pairs`` (the same of all pairs they are in, their own twice)."""
    count = lambda label, name: F.count_if(F.col("label") == label).alias(name)
    ranked = running(scored.groupBy("score").agg(count(1, "pos"), count(0, "neg")), [], "score", ["pos", "neg"]).checkpoint()
    own = scored.groupBy(person, "score").agg(count(1, "own_pos"), count(0, "own_neg"))
    lower, higher = F.col("neg_before") + F.col("neg") / 2, F.lit(positives) - F.col("pos_before") - F.col("pos") / 2
    return own.join(ranked, "score").groupBy(person).agg(
        F.sum(F.col("own_pos") * lower).alias("wins"), F.sum(F.col("own_pos") * lower + F.col("own_neg") * higher).alias("pairs")
    )


def without_each(scored: DataFrame, person: str = "subject_id") -> DataFrame:
    """``person`` and the figures of all rows but theirs, NULL where undefined. ``scored`` has
    label, score and prediction and is read several times. A NULL person is one like others."""
    counts = metrics.confusion(scored, [person]).checkpoint()
    total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in metrics.COUNT_COLUMNS)).first()
    pairs = _pairs(scored, person, total.tp + total.fn).checkpoint()
    wins = pairs.agg(F.sum("wins")).first()[0]
    within = metrics.roc_auc(scored, [person]).select(person, F.coalesce(F.col("roc_auc") * F.col("p") * F.col("n_neg"), F.lit(0.0)).alias("within"))
    rest = join_groups(join_groups(counts, pairs, [person]), within, [person])
    tp, fp, tn, fn = (F.lit(total[c]) - F.col(c) for c in ("tp", "fp", "tn", "fn"))
    area = F.try_divide(F.lit(wins) - F.col("pairs") + F.col("within"), (tp + fn).cast("double") * (tn + fp))
    return rest.select(person, *metrics.rate_exprs(tp, fp, tn, fn), area.alias("roc_auc"))


def with_confidence(scored: DataFrame, person: str = "subject_id") -> DataFrame:
    """metric, value, n_subjects, std_error, low, high for each of ``FIGURES``.

    The standard error is that of the jackknife over people; low and high are 1.96 of them
    away from the value, within 0 and 1. They are NULL for fewer than two people, and where
    the figure is undefined for all rows or without someone."""
    value = metrics.evaluate(scored).first()
    rest = without_each(scored, person)
    found = rest.agg(F.count("*").alias("n"), *(F.count(f).alias(f"{f}_n") for f in FIGURES), *(F.var_pop(f).alias(f"{f}_var") for f in FIGURES)).first()
    rows = []
    for figure in FIGURES:
        known = value[figure] is not None and found.n >= 2 and found[f"{figure}_n"] == found.n
        error = ((found.n - 1) * found[f"{figure}_var"]) ** 0.5 if known else None
        ends = (max(0.0, value[figure] - SPREAD * error), min(1.0, value[figure] + SPREAD * error)) if known else (None, None)
        rows.append((figure, value[figure], found.n, error, *ends))
    return scored.sparkSession.createDataFrame(rows, CONFIDENCE)
