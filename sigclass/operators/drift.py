"""How far scores of one period lie from those of a reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.operators.running import join_groups, running


def score_distance(scored: DataFrame, reference: DataFrame, by: str, score: str = "score") -> DataFrame:
    """Per value of ``by``: n and distance, the greatest difference over all values v
    between the shares of the group's and of the reference's scores that are at most v
    (the two-sample Kolmogorov-Smirnov distance), exact with ties.

    Equal scores are counted first; running counts are then made range by range, so no
    task holds a whole group. The shares only need comparing at and right before each
    score of the group: in between, its own share stands still and the reference's
    only grows.
    """
    groups = scored.groupBy(by, score).agg(F.count(F.lit(1)).alias("_n"))
    of_reference = reference.groupBy(score).agg(F.count(F.lit(1)).alias("_reference"))
    both = groups.select(score).distinct().withColumn("_reference", F.lit(0).cast("long")).unionByName(of_reference)
    both = both.groupBy(score).agg(F.sum("_reference").alias("_reference"))
    seen = running(groups, [by], score, ["_n"]).join(running(both, [], score, ["_reference"]), score)
    total = reference.agg(F.count(F.lit(1))).first()[0]
    sizes = groups.groupBy(by).agg(F.sum("_n").alias("_size"))
    seen = join_groups(seen, sizes, [by])
    apart = lambda own, other: F.abs(own / F.col("_size") - other / F.lit(total))
    before = apart(F.col("_n_before"), F.col("_reference_before"))
    after = apart(F.col("_n_before") + F.col("_n"), F.col("_reference_before") + F.col("_reference"))
    return seen.groupBy(by).agg(F.sum("_n").cast("bigint").alias("n"), F.max(F.greatest(before, after)).alias("distance"))
