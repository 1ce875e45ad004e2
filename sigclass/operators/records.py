"""Raw single-lead recordings to prepared beats.

A record holds a lead name, the subject's diagnosis as typed at the site, a
sampling rate and the raw signal. Preparation keeps lead II of
myocardial-infarction and healthy-control subjects, fills gaps with 0, brings
the signal to 125 Hz by keeping every k-th point, and crops or zero-pads it to
187 points: the training format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.config import SAMPLE_RATE_HZ, WIDTH
from sigclass.functions import signals

LEAD = "ii"
POSITIVE_DIAGNOSIS = "myocardial infarction"
NEGATIVE_DIAGNOSIS = "healthy control"


def normalize_text(text: Column) -> Column:
    """Trim white space at both ends and lower-case by Unicode rules; NULL stays NULL."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def distinct_records(records: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record id; rows sharing it are identical copies."""
    return records.dropDuplicates([key])


def cohort_label(diagnosis: Column, positive: str = POSITIVE_DIAGNOSIS, negative: str = NEGATIVE_DIAGNOSIS) -> Column:
    """1 for the positive diagnosis, 0 for the negative one, NULL otherwise."""
    d = normalize_text(diagnosis)
    return F.when(d == positive, F.lit(1).cast("bigint")).when(d == negative, F.lit(0).cast("bigint"))


def select_cohort(
    records: DataFrame,
    lead: str = LEAD,
    positive: str = POSITIVE_DIAGNOSIS,
    negative: str = NEGATIVE_DIAGNOSIS,
) -> DataFrame:
    """Records of one lead and two diagnoses, with the 0/1 label attached.

    Only the exact lead name matches after trimming and lower-casing: 'Lead II'
    and the single roman-numeral character do not.
    """
    label = cohort_label(F.col("diagnosis"), positive, negative)
    return records.where(normalize_text(F.col("lead")) == lead).withColumn("label", label).where(
        F.col("label").isNotNull()
    )


def downsample_factor(sampling_hz: Column, target_hz: int = SAMPLE_RATE_HZ) -> Column:
    """sampling_hz / target_hz when the rate is a positive multiple of the
    target, else NULL."""
    ok = (sampling_hz > 0) & (sampling_hz % target_hz == 0)
    return F.when(ok, (sampling_hz / F.lit(target_hz)).cast("int"))


def prepared_signal(signal: Column, sampling_hz: Column, width: int = WIDTH) -> Column:
    """Fill, downsample, crop and pad a raw signal to ``width`` points."""
    k = downsample_factor(sampling_hz)
    return signals.crop_pad(signals.downsample(signals.fill_missing(signal), k), width)


def prepare(cohort: DataFrame, width: int = WIDTH) -> DataFrame:
    """Prepared beats of selected records: record_id, subject_id, label,
    signal, status ('ok' or 'rejected') and reason ('no_signal' or
    'bad_rate')."""
    reason = (
        F.when(F.col("signal").isNull(), F.lit("no_signal"))
        .when(downsample_factor(F.col("sampling_hz")).isNull(), F.lit("bad_rate"))
    )
    return cohort.select(
        "record_id",
        "subject_id",
        "label",
        F.when(reason.isNull(), prepared_signal(F.col("signal"), F.col("sampling_hz"), width)).alias("signal"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def quality(records: DataFrame) -> DataFrame:
    """Per record: n_points, n_null, n_nan, duration_s and ingest_delay_s."""
    sig = F.col("signal")
    n_points = F.size(sig)
    delay = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("recorded_at"))) / F.lit(1e6)
    return records.select(
        "record_id",
        n_points.alias("n_points"),
        signals.n_missing(sig).alias("n_null"),
        signals.n_nan(sig).alias("n_nan"),
        F.try_divide(n_points.cast("double"), F.col("sampling_hz").cast("double")).alias("duration_s"),
        delay.cast("double").alias("ingest_delay_s"),
    )
