"""Turning classifier scores into likelihoods that can be taken at face value.

The likelihood of a score is the share of class 1 actually seen there, as the function
that never falls as the score rises and fits the labels best (isotonic regression). It
is constant over *levels*, stretches of neighbouring scores.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = "level int, score_from double, score_to double, n long, n_pos long, likelihood double"


def _per_score(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("score").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_pos"))
    return counts.withColumn("weight", F.col("n").cast("double")).withColumn("share", F.col("n_pos") / F.col("n"))


def fit(scored: DataFrame) -> IsotonicRegressionModel:
    """A calibration fitted to rows with ``score`` and ``label`` 0 or 1. It can be saved
    and loaded like any MLlib model."""
    regression = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="likelihood")
    return regression.fit(_per_score(scored))


def levels(scored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """level (from 1, by score), score_from, score_to, n, n_pos, likelihood: what the
    calibration says about the rows that it was fitted to."""
    def together(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(
            F.min("score_from").alias("score_from"), F.max("score_to").alias("score_to"), F.sum("n").alias("n"), F.sum("n_pos").alias("n_pos")
        ).withColumn("exact", F.col("n_pos") / F.col("n"))

    fitted = calibration.transform(_per_score(scored)).withColumns({"score_from": F.col("score"), "score_to": F.col("score")})
    # Fitted values carry rounding errors, so neighbours with the same share may still be apart.
    found = together(together(fitted, "likelihood").drop("likelihood"), "exact").drop("exact")
    # One row a level: they are far fewer than scores, and the model on the driver holds them too.
    return found.select(
        F.row_number().over(Window.orderBy("score_from")).alias("level"), "score_from", "score_to", "n", "n_pos",
        (F.col("n_pos") / F.col("n")).alias("likelihood"),
    )


def with_likelihood(scored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """``scored`` with ``likelihood``. Between two levels it rises evenly; outside all of them
    it is that of the nearest. Without a score there is none."""
    known = F.coalesce("score", F.lit(0.0))
    found = calibration.transform(scored.withColumn("_given", F.col("score")).withColumn("score", known))
    return found.select(
        *(F.col("_given").alias(c) if c == "score" else c for c in scored.columns),
        F.when(F.col("_given").isNotNull(), F.col("likelihood")).alias("likelihood"),
    )
