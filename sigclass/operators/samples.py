"""Operators on labelled beats: packing, validation, quarantine, deduplication
and the union of class sources.

A labelled beat arrives in the wide training format (``t1``..``t187`` and
``label``) and is packed into one ``signal`` array right after the scan, so
later steps handle a narrow row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.config import LABEL, WIDTH, amplitude_names
from sigclass.functions import signals

VALID = "valid"
REJECTED = "rejected"


def to_arrays(samples: DataFrame, keep: tuple[str, ...] = ("sample_id", "subject_id", "source_file")) -> DataFrame:
    """Pack t1..t187 into ``signal`` in one projection; keep ``keep`` and the label."""
    present = [c for c in keep if c in samples.columns]
    return samples.select(*present, signals.pack().alias("signal"), F.col(LABEL))


def valid_label(label: Column) -> Column:
    """True when the label is 0 or 1 (never NULL)."""
    return F.coalesce(label.isin(0, 1), F.lit(False))


def reject_reason(signal: Column, label: Column) -> Column:
    """The first reason that makes a beat unfit for training: 'bad_label',
    'missing_point' or 'not_finite'; NULL for a valid beat. Amplitudes outside
    [0, 1] are valid."""
    return (
        F.when(~valid_label(label), F.lit("bad_label"))
        .when(signals.has_missing(signal), F.lit("missing_point"))
        .when(~signals.all_finite(signal), F.lit("not_finite"))
    )


def usable_signal(signal: Column, width: int = WIDTH) -> Column:
    """True when a signal can be scored: ``width`` points, none NULL, NaN or infinite."""
    return (
        signal.isNotNull()
        & (F.size(signal) == width)
        & ~signals.has_missing(signal)
        & signals.all_finite(signal)
    )


def with_quality(beats: DataFrame, signal: str = "signal", label: str = LABEL) -> DataFrame:
    """Add ``status`` ('valid' or 'rejected') and ``reason`` to packed beats."""
    reason = reject_reason(F.col(signal), F.col(label))
    return beats.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    )


def valid_beats(beats: DataFrame, signal: str = "signal", label: str = LABEL) -> DataFrame:
    """Only the beats fit for training and evaluation."""
    return beats.where(reject_reason(F.col(signal), F.col(label)).isNull())


def write_quarantine(quality: DataFrame, path: str) -> None:
    """Write the rejected rows, with their reason, as a Parquet table."""
    quality.where(F.col("status") == REJECTED).write.mode("errorifexists").parquet(path)


def dedupe(samples: DataFrame, key: str = "sample_id", columns: tuple[str, ...] = ("subject_id", "source_file", LABEL)) -> DataFrame:
    """One row per key with the number of times it occurs.

    Rows that share the key are identical, so any copy stands for all. The
    aggregation combines map-side first, so a key repeated many times costs a
    single row per task in the shuffle.
    """
    return samples.groupBy(key).agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in columns],
        F.count(F.lit(1)).alias("copies"),
    )


def source_class(source_file: Column) -> Column:
    """'abnormal' for files named abnormal*, else 'normal'."""
    return F.when(source_file.startswith("abnormal"), F.lit("abnormal")).otherwise(F.lit("normal"))


def union_sources(*sources: DataFrame) -> DataFrame:
    """Concatenate class sources by column name, keeping every repeat."""
    if not sources:
        raise ValueError("at least one source is needed")
    combined = sources[0]
    for other in sources[1:]:
        combined = combined.unionByName(other)
    return combined


def feature_columns(columns: list[str], features: list[str] | None = None, width: int = WIDTH) -> list[str]:
    """The classifier's inputs: amplitude columns t1..t<width> in order.

    Identifiers and the label are never features. An explicit list that names
    the label is refused: a model that sees its own target learns nothing
    usable and cannot score unlabelled rows.
    """
    wanted = list(features) if features is not None else amplitude_names(width)
    if LABEL in wanted:
        raise ValueError("the label cannot be a feature")
    missing = [c for c in wanted if c not in columns]
    if missing:
        raise ValueError(f"feature columns not in the input: {missing[:5]}")
    return wanted
