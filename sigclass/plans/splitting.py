"""Split jobs: keyed and seeded random splits of beats, the split by subject,
and the patient leakage of the per-beat split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass.functions.hashing import keyed_split as keyed_split_expr
from sigclass.operators import samples, splits
from sigclass.plans import common, sqlparts
from sigclass.sources import tables


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beat with its split from the seeded hash of sample_id."""
    beats = tables.beat_samples(spark, data_dir).select("sample_id")
    return splits.with_keyed_split(beats, "sample_id")


def random_split_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beat with a 75/25 split drawn at random with seed 42, as
    ``randomSplit`` draws it: sample_id, split."""
    beats = tables.beat_samples(spark, data_dir).select("sample_id")
    return splits.with_random_split(beats).select("sample_id", "split")


def subject_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split by subject: subject_id, split, n_rows, n_valid. All beats of a
    subject share its split, however many there are."""
    beats = common.beats_with_quality(spark, data_dir)
    per_subject = beats.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == samples.VALID).alias("n_valid"),
    )
    return per_subject.select(
        "subject_id", keyed_split_expr(F.col("subject_id")).alias("split"), "n_rows", "n_valid"
    )


def split_subject_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject with valid beats: n_train, n_test and whether both are
    above 0, i.e. whether the per-beat split leaks the person into test."""
    beats = common.valid_split_beats(spark, data_dir)
    per_subject = beats.groupBy("subject_id").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return per_subject.withColumn("in_both", (F.col("n_train") > 0) & (F.col("n_test") > 0))


# DuckDB statements of what the jobs above return, for their tests.
KEYED_SPLIT_SQL = f"SELECT sample_id, {sqlparts.split_of('sample_id')} AS split FROM beat_samples"
SUBJECT_KEYED_SPLIT_SQL = (
    f"SELECT subject_id, {sqlparts.split_of('subject_id')} AS split, count(*) AS n_rows, "
    f"count(*) FILTER (({sqlparts.BEAT_REASON}) IS NULL) AS n_valid FROM beat_samples GROUP BY subject_id"
)
SPLIT_SUBJECT_OVERLAP_SQL = (
    "SELECT subject_id, n_train, n_test, n_train > 0 AND n_test > 0 AS in_both FROM ("
    "SELECT subject_id, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test "
    f"FROM ({sqlparts.VALID_BEATS}) GROUP BY subject_id)"
)
