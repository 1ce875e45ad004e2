"""Jobs over labelled beats: quality, deduplication, class sources, array
form, feature choice, class balance, average waveforms and CSV export.

Every job takes the session and the folder holding the tables and returns a
DataFrame; jobs that must leave a table behind write it under the
application's shared folder first.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.config import LABEL, WIDTH
from sigclass.functions import signals
from sigclass.operators import models, samples, splits
from sigclass.plans import common, sqlparts
from sigclass.sources import csvfiles, tables

log = logging.getLogger(__name__)


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort every beat into valid or rejected (bad_label, missing_point,
    not_finite) and write the rejected ones, with their reason, to a
    quarantine table. Returns sample_id, status, reason for every row."""
    quality = common.beats_with_quality(spark, data_dir)
    path = session.run_folder(spark, "sample_quarantine") + "/quarantine"
    samples.write_quarantine(quality, path)
    return quality.select("sample_id", "status", "reason")


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample_id with the number of copies; invalid rows stay."""
    beats = tables.beat_samples(spark, data_dir).select("sample_id", "subject_id", "source_file", LABEL)
    return samples.dedupe(beats)


def union_class_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normal and abnormal class files read as two sources and combined
    with every repeat: sample_id, source_class, label (as given)."""
    beats = tables.beat_samples(spark, data_dir).select("sample_id", "source_file", LABEL)
    normal = beats.where(F.col("source_file").startswith("normal"))
    abnormal = beats.where(F.col("source_file").startswith("abnormal"))
    combined = samples.union_sources(normal, abnormal)
    return combined.select("sample_id", samples.source_class(F.col("source_file")).alias("source_class"), LABEL)


def samples_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every beat in array form: sample_id, subject_id, signal, label."""
    return common.labelled_beats(spark, data_dir).select("sample_id", "subject_id", "signal", LABEL)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's feature columns in order: position, name."""
    names = samples.feature_columns(tables.beat_samples(spark, data_dir).columns)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, name string")


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct samples per split, source class, label and validity."""
    beats = splits.with_keyed_split(common.beats_with_quality(spark, data_dir), "sample_id")
    grouped = beats.groupBy(
        "split",
        samples.source_class(F.col("source_file")).alias("source_class"),
        LABEL,
        (F.col("status") == samples.VALID).alias("valid"),
    )
    return grouped.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sample_id").alias("n_distinct"))


def class_mean_waveform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and position: n, mean, sample stddev, min and max amplitude
    over valid beats. Beats are exploded to (label, position, value) and
    aggregated with map-side combining, so the shuffle carries at most
    2 x 187 partial rows per task."""
    beats = common.valid_split_beats(spark, data_dir).select(LABEL, F.posexplode("signal").alias("pos", "x"))
    return beats.groupBy(LABEL, (F.col("pos") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beats whose points are all present and finite, as feature vectors
    (compared as arrays): sample_id, features. Other rows are left out and
    counted in the log."""
    beats = common.labelled_beats(spark, data_dir)
    usable = samples.usable_signal(F.col("signal"))
    left_out = beats.where(~usable).count()
    log.info("assemble_features: %d rows left out for missing or non-finite points", left_out)
    vectors = models.with_features(beats.where(usable).select("sample_id", "signal"))
    return vectors.select("sample_id", vector_to_array(F.col(models.FEATURES)).alias("features"))


def export_class_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid beats as headered 'normal' and 'abnormal' CSV folders in
    the training format, then read them back: class, signal, label."""
    valid = common.valid_split_beats(spark, data_dir).select("signal", LABEL)
    root = session.run_folder(spark, "export_class_csv")
    folders = csvfiles.write_class_folders(valid, root, WIDTH)
    parts = [
        csvfiles.read_samples(spark, path).select(
            F.lit(name).alias("class"), signals.pack().alias("signal"), F.col(LABEL)
        )
        for name, path in folders.items()
    ]
    return samples.union_sources(*parts)


# DuckDB statements of what the jobs above return, for their tests.
SAMPLE_QUARANTINE_SQL = (
    "SELECT sample_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason "
    f"FROM (SELECT sample_id, {sqlparts.BEAT_REASON} AS reason FROM beat_samples)"
)
DEDUPE_SAMPLES_SQL = (
    "SELECT sample_id, any_value(subject_id) AS subject_id, any_value(source_file) AS source_file, "
    "any_value(label) AS label, count(*) AS copies FROM beat_samples GROUP BY sample_id"
)
UNION_CLASS_SOURCES_SQL = (
    "SELECT sample_id, 'normal' AS source_class, label FROM beat_samples WHERE starts_with(source_file, 'normal') "
    "UNION ALL SELECT sample_id, 'abnormal' AS source_class, label FROM beat_samples "
    "WHERE starts_with(source_file, 'abnormal')"
)
SAMPLES_TO_ARRAYS_SQL = f"SELECT sample_id, subject_id, {sqlparts.T_LIST} AS signal, label FROM beat_samples"
FEATURE_COLUMNS_SQL = f"SELECT i::INT AS position, 't' || i AS name FROM range(1, {WIDTH + 1}) r(i)"
CLASS_BALANCE_REPORT_SQL = (
    "SELECT split, source_class, label, valid, count(*) AS n, count(DISTINCT sample_id) AS n_distinct FROM ("
    f"SELECT sample_id, label, {sqlparts.split_of('sample_id')} AS split, "
    "CASE WHEN starts_with(source_file, 'abnormal') THEN 'abnormal' ELSE 'normal' END AS source_class, "
    f"({sqlparts.BEAT_REASON}) IS NULL AS valid FROM beat_samples) GROUP BY split, source_class, label, valid"
)
CLASS_MEAN_WAVEFORM_SQL = (
    "SELECT label, pos::INT AS position, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, "
    f"min(x) AS min, max(x) AS max FROM (SELECT label, unnest({sqlparts.T_LIST}) AS x, "
    f"unnest(range(1, {WIDTH + 1})) AS pos FROM ({sqlparts.VALID_BEATS})) GROUP BY label, pos"
)
ASSEMBLE_FEATURES_SQL = (
    f"SELECT sample_id, {sqlparts.T_LIST} AS features FROM beat_samples "
    f"WHERE {sqlparts.ALL_PRESENT} AND {sqlparts.ALL_FINITE}"
)
EXPORT_CLASS_CSV_SQL = (
    f"SELECT CASE WHEN label = 1 THEN 'abnormal' ELSE 'normal' END AS class, {sqlparts.T_LIST} AS signal, label "
    f"FROM ({sqlparts.VALID_BEATS})"
)
