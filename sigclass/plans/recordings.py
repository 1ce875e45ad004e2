"""Jobs over raw recordings: cohort selection, signal repair, resampling,
fixed-length beats, quality and cohort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.config import WIDTH
from sigclass.functions import signals
from sigclass.operators import heartbeats, records
from sigclass.sources import tables
from sigclass.plans import sqlparts
from sigclass.streaming import sinks


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.distinct_records(tables.ecg_records(spark, data_dir))


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected records, one per record_id. Copies are identical, so the
    selection runs before the deduplication and only the cohort is shuffled."""
    return records.distinct_records(records.select_cohort(tables.ecg_records(spark, data_dir)))


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead II records of MI (1) and healthy-control (0) subjects: record_id,
    subject_id, label, sampling_hz, signal."""
    cohort = _cohort(spark, data_dir)
    return cohort.select("record_id", "subject_id", "label", "sampling_hz", "signal")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with NULL and NaN points replaced by 0.0: record_id, signal."""
    recs = _records(spark, data_dir)
    return recs.select("record_id", signals.fill_missing(F.col("signal")).alias("signal"))


def _downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row downsampled. Copies of a record are identical, so callers remove
    them afterwards, when the signals to shuffle are short."""
    recs = tables.ecg_records(spark, data_dir)
    k = records.downsample_factor(F.col("sampling_hz"))
    return recs.select("record_id", k.alias("k"), F.when(k.isNotNull(), signals.downsample(F.col("signal"), k)).alias("signal"))


def downsample_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record resampled to 125 Hz by keeping every k-th point: record_id, k, signal."""
    return records.distinct_records(_downsampled(spark, data_dir))


def crop_pad_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsampled signals cropped or zero-padded to 187 points: record_id, signal."""
    down = _downsampled(spark, data_dir)
    return records.distinct_records(down.select("record_id", signals.crop_pad(F.col("signal"), WIDTH).alias("signal")))


def prepare(records_df: DataFrame) -> DataFrame:
    """Prepared beats of raw records: record_id, subject_id, label, signal,
    status, reason (see :func:`sigclass.operators.records.prepare`)."""
    return records.distinct_records(records.prepare(records.select_cohort(records_df)))


def prepare_beats_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead II records of the cohort prepared as 187-point beats at 125 Hz.
    Ok rows are written as a beat table in the training format (t1..t187,
    label); rejected records go to a quarantine table with their reason."""
    prepared = prepare(tables.ecg_records(spark, data_dir))
    root = session.run_folder(spark, "prepare_beats")
    prepared.write.parquet(root + "/prepared")
    stored = spark.read.parquet(root + "/prepared")
    ok = stored.where(F.col("status") == "ok")
    ok.select("record_id", "subject_id", *signals.unpack("signal", WIDTH), "label").write.parquet(root + "/beats")
    stored.where(F.col("status") == "rejected").write.parquet(root + "/quarantine")
    return stored.select("record_id", "subject_id", "label", "signal", "status", "reason")


def extract_beats_from_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single heartbeats cut from the cohort's recordings: record_id, subject_id, label,
    beat_no, r_index, signal. They are also written as a beat table in the training format;
    recordings without beats go to a quarantine table with their reason."""
    root = session.run_folder(spark, "extract_beats")
    heartbeats.find_peaks(records.select_cohort(tables.ecg_records(spark, data_dir))).write.parquet(root + "/peaks")
    found = spark.read.parquet(root + "/peaks")
    found.where("reason IS NOT NULL").select("record_id", "subject_id", "label", "reason").write.parquet(root + "/quarantine")
    beats = heartbeats.cut_beats(found)
    beats.select("record_id", "subject_id", "beat_no", "r_index", *signals.unpack("signal", WIDTH), "label").write.parquet(root + "/beats")
    stored = spark.read.parquet(root + "/beats")
    return stored.select("record_id", "subject_id", "label", "beat_no", "r_index", signals.pack().alias("signal"))


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: n_points, n_null, n_nan, duration_s, ingest_delay_s."""
    return records.distinct_records(records.quality(tables.ecg_records(spark, data_dir)))


def lead_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct subjects per normalised lead and diagnosis."""
    recs = _records(spark, data_dir)
    grouped = recs.groupBy(
        records.normalize_text(F.col("lead")).alias("lead_norm"),
        records.normalize_text(F.col("diagnosis")).alias("diagnosis_norm"),
    )
    return grouped.agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("subject_id").alias("n_subjects"))


def cohort_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label of the cohort: subjects, records, sex split and mean age.

    Records are first reduced to one row per (label, subject) with its record
    count, so the join to the roster carries one row per subject."""
    cohort = _cohort(spark, data_dir)
    per_subject = cohort.groupBy("label", "subject_id").agg(F.count(F.lit(1)).alias("_records"))
    roster = tables.subjects(spark, data_dir).select("subject_id", "sex", "age")
    joined = per_subject.join(roster, on="subject_id", how="left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.sum("_records").cast("bigint").alias("n_records"),
        F.count_if(F.col("sex") == "m").alias("n_male"),
        F.count_if(F.col("sex") == "f").alias("n_female"),
        F.count_if(F.col("sex").isNull()).alias("n_sex_unknown"),
        F.avg("age").alias("mean_age"),
    )


def start_incremental_prepare(
    spark: SparkSession, records_path: str, table: str, checkpoint: str, trigger: dict | None = None
):
    """Prepare raw records batch by batch as files of records land in
    ``records_path``, merging each batch into the prepared table at ``table``
    by record_id.

    The stream's checkpoint remembers which files were processed, so running
    it again adds nothing; a record sent again in a later batch replaces its
    earlier row. Returns the running ``StreamingQuery``.
    """
    schema = spark.read.parquet(records_path).schema
    incoming = spark.readStream.schema(schema).parquet(records_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    writer = incoming.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def prepared_table(spark: SparkSession, table: str) -> DataFrame:
    """The current prepared table: for every record_id, its row from the
    latest batch that carried it."""
    current = sinks.read_current(spark, table, ["record_id"])
    return current.select("record_id", "subject_id", "label", "signal", "status", "reason")


# DuckDB statements of what the jobs above return, for their tests.
SELECT_COHORT_SQL = f"SELECT record_id, subject_id, label, sampling_hz, signal FROM ({sqlparts.COHORT})"
FILL_MISSING_SQL = f"SELECT record_id, {sqlparts.filled('signal')} AS signal FROM ({sqlparts.DISTINCT_RECORDS})"
_DOWNSAMPLED_SQL = (
    f"SELECT record_id, k, CASE WHEN k IS NOT NULL THEN {sqlparts.downsampled('signal', 'k')} END AS signal "
    f"FROM (SELECT *, {sqlparts.DOWNSAMPLE_K} AS k FROM ({sqlparts.DISTINCT_RECORDS}))"
)
DOWNSAMPLE_SIGNAL_SQL = _DOWNSAMPLED_SQL
CROP_PAD_SIGNAL_SQL = f"SELECT record_id, {sqlparts.crop_padded('signal')} AS signal FROM ({_DOWNSAMPLED_SQL})"
PREPARE_BEATS_FROM_RECORDS_SQL = (
    "SELECT record_id, subject_id, label, CASE WHEN reason IS NULL THEN "
    f"{sqlparts.crop_padded(sqlparts.downsampled(sqlparts.filled('signal'), 'k'))} END AS signal, "
    "CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM ("
    "SELECT *, CASE WHEN signal IS NULL THEN 'no_signal' WHEN k IS NULL THEN 'bad_rate' END AS reason FROM ("
    f"SELECT *, {sqlparts.DOWNSAMPLE_K} AS k FROM ({sqlparts.COHORT})))"
)
RECORD_QUALITY_REPORT_SQL = (
    "SELECT record_id, len(signal)::INT AS n_points, len(list_filter(signal, lambda x: x IS NULL))::INT AS n_null, "
    "len(list_filter(signal, lambda x: isnan(x)))::INT AS n_nan, len(signal) / sampling_hz AS duration_s, "
    "(epoch_us(ingested_at) - epoch_us(recorded_at)) / 1e6 AS ingest_delay_s "
    f"FROM ({sqlparts.DISTINCT_RECORDS})"
)
LEAD_DIAGNOSIS_COUNTS_SQL = (
    f"SELECT {sqlparts.normalized('lead')} AS lead_norm, {sqlparts.normalized('diagnosis')} AS diagnosis_norm, "
    f"count(*) AS n_records, count(DISTINCT subject_id) AS n_subjects FROM ({sqlparts.DISTINCT_RECORDS}) "
    "GROUP BY lead_norm, diagnosis_norm"
)
COHORT_SUBJECT_COUNTS_SQL = (
    "SELECT label, count(*) AS n_subjects, sum(n_rec)::BIGINT AS n_records, count(*) FILTER (sex = 'm') AS n_male, "
    "count(*) FILTER (sex = 'f') AS n_female, count(*) FILTER (sex IS NULL) AS n_sex_unknown, avg(age) AS mean_age "
    f"FROM (SELECT label, subject_id, count(*) AS n_rec FROM ({sqlparts.COHORT}) GROUP BY label, subject_id) c "
    "LEFT JOIN subjects USING (subject_id) GROUP BY label"
)
