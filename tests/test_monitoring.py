"""Alerts by person, risk summaries and score drift against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sigclass.operators import drift, running, wearers
from sigclass.plans import monitoring
from sigclass.streaming import aggregates
from tests.compare import assert_same_rows

CASES = [
    (monitoring.stream_alerts_by_subject, monitoring.STREAM_ALERTS_BY_SUBJECT_SQL),
    (monitoring.subject_risk_summary, monitoring.SUBJECT_RISK_SUMMARY_SQL),
    (monitoring.live_drift_report, monitoring.LIVE_DRIFT_REPORT_SQL),
    (monitoring.stream_alert_episodes, monitoring.STREAM_ALERT_EPISODES_SQL),
    (monitoring.calibrate_scores, monitoring.CALIBRATE_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, rel=1e-9, abs_=1e-9)


def test_wearers_with_overlapping_and_open_periods(spark):
    rng = random.Random(5)
    at = lambda hours: dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)
    rows = []
    for i in range(120):  # made-up periods: some overlap, some end before they start, some never end
        start = rng.randrange(200)
        end = None if rng.random() < 0.1 else start + rng.randrange(-5, 60)
        rows.append((i, rng.choice("abc"), rng.choice([None, 1, 2, 3]), at(start), None if end is None else at(end)))
    rows += [(500, "a", 9, None, at(5)), (501, None, 9, at(1), None)]
    assignments = spark.createDataFrame(rows, "assignment_id long, device_id string, subject_id long, valid_from timestamp, valid_to timestamp")
    messages = [(i, rng.choice(["a", "b", "c", "d", None]), at(rng.randrange(260))) for i in range(400)]
    table = spark.createDataFrame(messages, "n long, device string, time timestamp")

    def wearer(device, time):
        fits = [r for r in rows if r[1] == device and r[3] and r[3] <= time and (r[4] is None or time < r[4])]
        return max(fits, key=lambda r: (r[3], r[0]))[2] if fits and device else None

    found = wearers.with_subject(table, wearers.worn_periods(assignments), "time").collect()
    assert {r.n: r.subject_id for r in found} == {n: wearer(d, t) for n, d, t in messages}
    assert len(found) == len(messages) and any(r.subject_id for r in found)


@pytest.mark.parametrize("rows_per_range", [7, 250_000])
def test_distance_equals_brute_force_with_ties(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", rows_per_range)
    rng = random.Random(7)
    base = [rng.randrange(40) / 40 for _ in range(90)]
    days = {"x": [0.99], "y": [rng.randrange(40) / 40 for _ in range(60)], "z": [rng.random() ** 2 for _ in range(50)], None: base[:]}
    scored = spark.createDataFrame([(d, s) for d, all_ in days.items() for s in all_], "day string, score double")
    reference = spark.createDataFrame([(s,) for s in base], "score double")
    share = lambda values, v: sum(s <= v for s in values) / len(values)
    expected = {d: max(abs(share(all_, v) - share(base, v)) for v in all_ + base) for d, all_ in days.items()}
    found = {r.day: r for r in drift.score_distance(scored, reference, "day").collect()}
    assert {d: r.n for d, r in found.items()} == {d: len(all_) for d, all_ in days.items()}
    assert all(abs(found[d].distance - x) < 1e-12 for d, x in expected.items())


def test_episodes_across_devices_and_exact_gaps(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 3, 2)
    rows = [(rng.choice([1, 2, 3]), rng.choice("ab"), start + dt.timedelta(minutes=10 * rng.randrange(600)), rng.random()) for _ in range(150)]
    rows += [(4, "a", start, 0.6), (4, "b", start + dt.timedelta(hours=1), 0.7), (4, "a", start + dt.timedelta(hours=2, microseconds=1), 0.8)]
    expected = []
    for person in (1, 2, 3, 4):
        last = None
        for _, device, at, score in sorted((r for r in rows if r[0] == person), key=lambda r: r[2]):
            if last is None or at - last > dt.timedelta(hours=1):
                expected.append([person, at, at, 0, set(), 0.0])
            episode, last = expected[-1], at
            episode[2:] = [at, episode[3] + 1, episode[4] | {device}, max(episode[5], score)]
    table = spark.createDataFrame(rows, "subject_id long, device string, event_time timestamp, score double")
    found = aggregates.episodes(aggregates.alert_spells(table)).collect()
    got = [(r.subject_id, r.started_at, r.ended_at, r.n_alerts, r.n_devices, r.max_score) for r in found]
    assert sorted(got) == [(*e[:4], len(e[4]), e[5]) for e in expected]
