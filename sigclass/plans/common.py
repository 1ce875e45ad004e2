"""Building blocks shared by the jobs: labelled beats in array form, their
validity and split, the fixed checkable model and the model-free score."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.functions import signals
from sigclass.operators import models, samples, splits
from sigclass.sources import tables


def labelled_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """beat_samples packed: sample_id, subject_id, source_file, signal, label."""
    return samples.to_arrays(tables.beat_samples(spark, data_dir))


def beats_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed beats with status and reason."""
    return samples.with_quality(labelled_beats(spark, data_dir))


def valid_split_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid beats (label 0/1, every point present and finite), each with its
    keyed split: sample_id, subject_id, source_file, signal, label, split."""
    return splits.with_keyed_split(samples.valid_beats(labelled_beats(spark, data_dir)), "sample_id")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_split_beats(spark, data_dir).where(F.col("split") == "train")


def fixed_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The fixed pipeline: scaler bounds from the valid training beats, and
    logistic weights pinned to +0.75 on positions 10..29, -0.75 on 35..49,
    intercept -1. It is fitted once for the training beats as they are and saved;
    later jobs load it."""
    path = model_path(spark, data_dir, "fixed")
    if not models.exists(spark, path):
        models.save(models.fit_fixed(train_rows(spark, data_dir)), path, overwrite=True)
    return models.load(path)


def model_free_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid beats with split, the model-free score F and its prediction
    (1 when F > 0): sample_id, subject_id, split, label, score, prediction."""
    beats = valid_split_beats(spark, data_dir)
    score = signals.st_shift_score(F.col("signal"))
    return beats.select(
        "sample_id",
        "subject_id",
        "split",
        "label",
        score.alias("score"),
        F.when(score > 0, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def can_train(spark: SparkSession, data_dir: str) -> bool:
    """Whether there are valid training beats; without them no model can score."""
    return not train_rows(spark, data_dir).isEmpty()


def needs_training_beats(schema: str) -> Callable[[Callable], Callable]:
    """Marks a job that scores with a trained model: without valid training beats it
    returns no rows, with the columns of ``schema``."""
    def mark(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            return job(spark, data_dir) if can_train(spark, data_dir) else spark.createDataFrame([], schema)

        return run

    return mark


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """A short name for the beats of a data folder as they are now, to keep artifacts
    of other or older inputs apart. Only the names, sizes and times of files are read."""
    path = tables.table_path(data_dir, "beat_samples")
    files = spark.read.format("binaryFile").load(path)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{data_dir.rstrip('/')} {state[0]} {state[1]}".encode()).hexdigest()[:12]


def model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the training job of ``kind`` saves its pipeline for this input: under the
    folder named by the setting ``spark.sigclass.models``, where other applications
    find it too, or else in a folder of this application."""
    root = spark.conf.get("spark.sigclass.models", None)
    if root:
        return "/".join([root.rstrip("/"), dataset_tag(spark, data_dir), kind])
    return session.app_folder(spark, "models", dataset_tag(spark, data_dir), kind)
