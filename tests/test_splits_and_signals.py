"""Splits, beat validity and signal preparation on small rows built here."""

from __future__ import annotations

import hashlib
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigclass.functions import signals
from sigclass.operators import records, samples, splits
from sigclass.plans import splitting

NAN = float("nan")


def python_split(key: int) -> str:
    h = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
    return "train" if h < 3221225472 else "test"


def test_keyed_split_matches_md5_rule(spark):
    ids = list(range(-20, 200)) + [3100000000034, 2**62]
    df = spark.createDataFrame([(i,) for i in ids], "sample_id long")
    got = {r.sample_id: r.split for r in splits.with_keyed_split(df).collect()}
    assert got == {i: python_split(i) for i in ids}


def test_keyed_split_ignores_partitioning(spark, sf001):
    a = {tuple(r) for r in splitting.keyed_split(spark, sf001).collect()}
    b = {tuple(r) for r in splits.with_keyed_split(
        spark.read.parquet(f"{sf001}/beat_samples.parquet").select("sample_id").repartition(7).orderBy(F.rand(3))
    ).collect()}
    assert a == b


def test_random_split_is_complete_and_disjoint(spark, sf001):
    out = splitting.random_split_seeded(spark, sf001)
    n = spark.read.parquet(f"{sf001}/beat_samples.parquet").count()
    assert out.count() == n
    assert out.where(~F.col("split").isin("train", "test")).count() == 0
    share = out.where(F.col("split") == "train").count() / n
    assert 0.6 < share < 0.9


def test_subject_split_keeps_a_subject_together(spark, sf001):
    beats = splits.with_keyed_split(
        spark.read.parquet(f"{sf001}/beat_samples.parquet").select("sample_id", "subject_id"), "subject_id"
    )
    assert beats.groupBy("subject_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0


def test_reject_reasons_in_order(spark):
    # Made-up beats of width 3 for the test.
    rows = [
        (1, [0.1, 0.2, 0.3], 1),
        (2, [0.1, None, NAN], 1),
        (3, [0.1, NAN, 0.3], 0),
        (4, [0.1, float("inf"), 0.3], 0),
        (5, [0.1, 0.2, 0.3], 2),
        (6, [0.1, 0.2, 0.3], None),
        (7, [2.5, -1.0, 0.3], 0),
    ]
    df = spark.createDataFrame(rows, "sample_id long, signal array<double>, label long")
    got = {r.sample_id: r.reason for r in samples.with_quality(df).collect()}
    assert got == {1: None, 2: "missing_point", 3: "not_finite", 4: "not_finite", 5: "bad_label", 6: "bad_label", 7: None}


def test_fill_downsample_crop_pad(spark):
    rows = [(1, [1.0, 2.0, None, 4.0, 5.0]), (2, [float(i) for i in range(1, 11)]), (3, [NAN, 2.0, 3.0]), (4, [])]
    df = spark.createDataFrame(rows, "id long, signal array<double>")
    out = df.select("id", signals.crop_pad(signals.downsample(signals.fill_missing(F.col("signal")), 2), 4).alias("s"))
    got = {r.id: r.s for r in out.collect()}
    assert got == {1: [1.0, 0.0, 5.0, 0.0], 2: [1.0, 3.0, 5.0, 7.0], 3: [0.0, 3.0, 0.0, 0.0], 4: [0.0, 0.0, 0.0, 0.0]}


def test_downsample_keeps_nan_and_null_in_place(spark):
    df = spark.createDataFrame([([1.0, NAN, None, 4.0, NAN],)], "signal array<double>")
    got = df.select(signals.downsample(F.col("signal"), 2).alias("s")).collect()[0].s
    assert got[0] == 1.0 and got[1] is None and math.isnan(got[2])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False)), max_size=400),
       st.sampled_from([125, 250, 500, 1000]))
def test_prepared_signal_always_has_width(spark, signal, hz):
    df = spark.createDataFrame([(signal, hz)], "signal array<double>, hz int")
    out = df.select(records.prepared_signal(F.col("signal"), F.col("hz")).alias("s")).collect()[0].s
    k = hz // 125
    kept = [0.0 if (x is None or x != x) else x for x in signal][::k][:187]
    assert out == kept + [0.0] * (187 - len(kept))


def test_cohort_lead_and_diagnosis_matching(spark):
    # Made-up raw records for the test.
    rows = [
        (1, " II ", "Myocardial infarction  "),
        (2, "ii", "healthy control"),
        (3, "Lead II", "Myocardial infarction"),
        (4, "Ⅱ", "Myocardial infarction"),
        (5, "ii", "n/a"),
        (6, "ii", None),
        (7, "v1", "Healthy control"),
    ]
    df = spark.createDataFrame(rows, "record_id long, lead string, diagnosis string")
    got = {r.record_id: r.label for r in records.select_cohort(df).collect()}
    assert got == {1: 1, 2: 0}
