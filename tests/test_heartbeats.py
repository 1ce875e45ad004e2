"""Heartbeats cut from recordings, against a plain loop over the same points."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sigclass.operators import records
from sigclass.plans import recordings
from sigclass.sources import tables


def cut(signal: list, rate: int) -> list[tuple[int, list[float]]] | str:
    x = [0.0 if v is None or math.isnan(v) else v for v in signal][:: rate // 125]
    if any(math.isinf(v) for v in x):
        return "not_finite"
    low, high = min(x, default=0), max(x, default=0)
    peaks = [i for i in range(1, len(x) - 1) if x[i] > x[i - 1] and x[i] > x[i + 1] and (x[i] - low) / (high - low) >= 0.7]
    if len(peaks) < 2:
        return "too_few_peaks"
    beats = []
    for a, b in zip(peaks, peaks[1:]):
        points = x[a : a + min(6 * (b - a) // 5, 187)]
        scaled = [(v - min(points)) / (max(points) - min(points)) for v in points]
        beats.append((a, scaled + [0.0] * (187 - len(points))))
    return beats


def expected_beats(rows) -> set[tuple]:
    found = set()
    for r in rows:
        beats = "no_signal" if r.signal is None else "bad_rate" if not r.sampling_hz or r.sampling_hz % 125 else cut(r.signal, r.sampling_hz)
        if not isinstance(beats, str):
            found |= {(r.record_id, r.subject_id, r.label, n, a, tuple(s)) for n, (a, s) in enumerate(beats, 1)}
    return found


def test_beats_equal_a_plain_loop(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = records.select_cohort(tables.ecg_records(spark, folder)).dropDuplicates(["record_id"]).collect()
        found = recordings.extract_beats_from_recordings(spark, folder).collect()
        assert {(*r[:5], tuple(r.signal)) for r in found} == expected_beats(rows)
        assert len({(r.record_id, r.beat_no) for r in found}) == len(found) > 0


def test_reasons(spark, tmp_path):
    from sigclass.operators import heartbeats

    spike = [0.0, 1.0, 0.0, 0.2]
    rows = [(1, None, 125), (2, spike, 100), (3, spike * 2 + [math.inf], 125), (4, spike, 125), (5, [], 125), (6, [1.0] * 9, 125), (7, spike * 3, 125)]
    table = spark.createDataFrame([(i, 1, 0, s, k) for i, s, k in rows], "record_id long, subject_id long, label long, signal array<double>, sampling_hz int")
    found = {r.record_id: r.reason for r in heartbeats.find_peaks(table).collect()}
    assert found == {1: "no_signal", 2: "bad_rate", 3: "not_finite", 4: "too_few_peaks", 5: "too_few_peaks", 6: "too_few_peaks", 7: None}


def test_screening_covers_every_lead_ii_recording(spark, sf001):
    from sigclass.plans import monitoring

    archive = tables.ecg_records(spark, sf001).dropDuplicates(["record_id"]).where(records.normalize_text(F.col("lead")) == "ii").collect()
    found = {r.record_id: r for r in monitoring.screen_recordings(spark, sf001).collect()}
    assert set(found) == {r.record_id for r in archive}
    beats = recordings.extract_beats_from_recordings(spark, sf001).groupBy("record_id").count().collect()
    assert all(found[r.record_id].n_beats == r["count"] for r in beats)
    for r in found.values():
        assert (r.status == "scored") == (r.reason is None) == (r.n_beats > 0) == (r.score is not None)
        assert r.prediction == (None if r.score is None else float(r.score > 0.5))
