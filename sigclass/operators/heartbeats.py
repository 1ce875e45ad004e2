"""Cutting single heartbeats out of longer recordings.

A beat starts at an R peak, the tallest spike of the heart's cycle, and is scaled to
lie between 0 and 1, as the training data are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigclass.config import WIDTH
from sigclass.functions import signals
from sigclass.functions.fences import computed_once
from sigclass.operators.records import distinct_records, downsample_factor

#: Least height of an R peak, as a share of the recording's range.
PEAK_HEIGHT = 0.7


def r_peaks(signal: Column, height: float = PEAK_HEIGHT) -> Column:
    """0-based places of inner points above both neighbours and at least ``height`` up
    between the signal's lowest and highest value."""
    low, high = F.array_min(signal), F.array_max(signal)
    point = F.struct(low.alias("low"), (high - low).alias("range"), signal.alias("x"))

    def place(v: Column, i: Column, p: Column) -> Column:
        peak = (v > F.get(p.x, i - 1)) & (v > F.get(p.x, i + 1)) & ((v - p.low) / p.range >= height)
        return F.when((i > 0) & (i < F.size(p.x) - 1) & peak, i)

    return F.flatten(F.transform(F.array(point), lambda p: F.array_compact(F.transform(p.x, lambda v, i: place(v, i, p)))))


def find_peaks(recordings: DataFrame, keep: tuple[str, ...] = ("subject_id", "label")) -> DataFrame:
    """Recordings at the rate of the training data: record_id, ``keep``, signal, peaks and
    reason, which says why a recording has no beats: 'no_signal', 'bad_rate', 'not_finite'
    (an infinite point) or 'too_few_peaks' (under two). One row per record_id."""
    rate = downsample_factor(F.col("sampling_hz"))
    signal = F.when(rate.isNotNull(), signals.downsample(signals.fill_missing(F.col("signal")), rate))
    early = F.when(F.col("signal").isNull(), F.lit("no_signal")).when(rate.isNull(), F.lit("bad_rate"))
    short = recordings.select("record_id", *keep, signal.alias("signal"), early.alias("early"))
    short = distinct_records(short)
    usable = F.col("early").isNull() & signals.all_finite(F.col("signal"))
    found = short.select("*", computed_once(F.when(usable, r_peaks(F.col("signal")))).alias("peaks"))
    reason = F.coalesce(
        "early", F.when(F.col("peaks").isNull(), F.lit("not_finite")).when(F.size("peaks") < 2, F.lit("too_few_peaks"))
    )
    return found.select("record_id", *keep, "signal", "peaks", reason.alias("reason"))


def cut_beats(found: DataFrame, keep: tuple[str, ...] = ("subject_id", "label"), width: int = WIDTH) -> DataFrame:
    """record_id, ``keep``, beat_no (from 1), r_index, signal: one row for each
    R peak that another follows. ``found`` comes from ``find_peaks``.

    A beat takes the points from its peak to a fifth past the next one, at most
    ``width`` and not past the recording's end, scaled to [0, 1] and filled up with 0.0.
    """

    def beat(start: Column, i: Column) -> Column:
        points = F.least(F.floor((F.get("peaks", i + 1) - start) * 6 / 5).cast("int"), F.lit(width), F.size("signal") - start)
        return F.struct((i + 1).alias("beat_no"), start.alias("r_index"), F.slice("signal", start + 1, points).alias("points"))

    usable = found.where("reason IS NULL").withColumn("first", F.expr("slice(peaks, 1, size(peaks) - 1)"))
    beats = usable.select("record_id", *keep, F.explode(F.transform("first", beat)).alias("beat"))
    beats = beats.select("record_id", *keep, "beat.*")
    beats = beats.withColumn("low", F.array_min("points")).withColumn("range", F.array_max("points") - F.col("low"))
    scaled = F.transform("points", lambda v: (v - F.col("low")) / F.col("range"))
    return beats.select("record_id", *keep, "beat_no", "r_index", signals.crop_pad(scaled, width).alias("signal"))
