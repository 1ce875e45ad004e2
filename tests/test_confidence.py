"""Calibration, figures with standard errors over people, and retraining, against brute force and laws."""

from __future__ import annotations

import random
from fractions import Fraction

from sigclass import session
from sigclass.operators import calibration, confidence, models, serving
from sigclass.plans import common, retraining, training

SCORED = "subject_id long, label int, score double, prediction double"


def made_up_scores(rng: random.Random, people: list, rows: int) -> list[tuple]:
    scores = [rng.randrange(30) / 30 for _ in range(rows)]
    return [(rng.choice(people), int(rng.random() < s), s, float(s > 0.5)) for s in scores]


def test_calibration_equals_pooling_of_neighbours(spark):
    rows = made_up_scores(random.Random(3), [1], 300)
    blocks: list[list] = []
    for score in sorted({r[2] for r in rows}):
        labels = [r[1] for r in rows if r[2] == score]
        blocks.append([score, score, len(labels), sum(labels)])
        while len(blocks) > 1 and Fraction(blocks[-2][3], blocks[-2][2]) >= Fraction(blocks[-1][3], blocks[-1][2]):
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0], last[1], blocks[-1][2] + last[2], blocks[-1][3] + last[3]]
    scored = spark.createDataFrame(rows, SCORED)
    fitted = calibration.fit(scored)
    found = calibration.levels(scored, fitted).orderBy("level").collect()
    assert [tuple(r) for r in found] == [(i, *b, b[3] / b[2]) for i, b in enumerate(blocks, 1)]
    new = spark.createDataFrame([(-1.0, "a"), (blocks[1][0], "b"), (9.0, "c"), (None, "d")], "score double, likelihood_of string")
    likely = [r.likelihood for r in calibration.with_likelihood(new, fitted).orderBy("likelihood_of").collect()]
    expected = [b[3] / b[2] for b in (blocks[0], blocks[1], blocks[-1])]
    assert all(abs(a - b) < 1e-12 for a, b in zip(likely, expected)) and likely[3] is None


def figures(rows: list[tuple]) -> list[float | None]:
    count = lambda label, said: sum(r[1] == label and r[3] == said for r in rows)
    tp, fp, tn, fn = count(1, 1), count(0, 1), count(0, 0), count(1, 0)
    pairs = [(p[2] > n[2]) + (p[2] == n[2]) / 2 for p in rows for n in rows if p[1] == 1 and n[1] == 0]
    share = lambda a, b: a / b if b else None
    return [share(tp + tn, len(rows)), share(tp, tp + fn), share(tn, tn + fp), share(tp, tp + fp), share(2 * tp, 2 * tp + fp + fn), share(sum(pairs), len(pairs))]


def test_standard_errors_equal_leaving_out_each_person(spark):
    rng = random.Random(4)
    cases = [
        made_up_scores(rng, [1, 2, 3, 4, 5, None], 120), made_up_scores(rng, [1], 20),
        [(1, 1, 0.9, 1.0), (2, 0, 0.2, 0.0), (2, 1, 0.1, 0.0), (3, 0, 0.9, 1.0)], [(1, 0, 0.9, 1.0), (2, 0, 0.2, 0.0)],
    ]
    for rows in cases:
        people = {r[0] for r in rows}
        without = [figures([r for r in rows if r[0] != person]) for person in people]
        found = {r.metric: r for r in confidence.with_confidence(spark.createDataFrame(rows, SCORED)).collect()}
        assert list(found) == list(confidence.FIGURES)
        for i, value in enumerate(figures(rows)):
            row, left = found[confidence.FIGURES[i]], [w[i] for w in without]
            assert row.n_subjects == len(people) and (row.value is None) == (value is None)
            assert value is None or abs(row.value - value) < 1e-12
            if len(people) < 2 or value is None or None in left:
                assert row.std_error is row.low is row.high is None
                continue
            mean = sum(left) / len(left)
            error = ((len(left) - 1) / len(left) * sum((v - mean) ** 2 for v in left)) ** 0.5
            assert abs(row.std_error - error) < 1e-9
            assert abs(row.low - max(0, value - 1.96 * error)) < 1e-9 and abs(row.high - min(1, value + 1.96 * error)) < 1e-9


def test_a_better_model_comes_into_service_and_a_worse_one_does_not(spark):
    rng = random.Random(5)
    beat = lambda label, flip: [rng.random() * 0.2 + (label ^ flip) * (i < 20) for i in range(187)]
    table = lambda rows: spark.createDataFrame(rows, "split string, label int, signal array<double>")
    # Made-up beats: the known ones follow a rule that live ones turn round.
    known = table([(("train", "test")[i % 5 == 0], i % 2, beat(i % 2, 0)) for i in range(40)])
    live = table([(("train", "test")[i % 5 == 0], i % 2, beat(i % 2, 1)) for i in range(200)])
    service = session.run_folder(spark, "service_test")
    assert serving.current(spark, service) is None
    first = serving.put_into_service(spark, models.fit("logistic", known.where("split = 'train'")), service)
    same = {r.model: r for r in retraining.retrain(service, known, live.limit(0)).collect()}
    assert same["serving"].in_service and not same["candidate"].in_service and same["candidate"].n_train == 32
    assert serving.current(spark, service) == first
    changed = {r.model: r for r in retraining.retrain(service, known, live).collect()}
    assert changed["candidate"].in_service and not changed["serving"].in_service
    assert changed["candidate"].roc_auc > changed["serving"].roc_auc and changed["candidate"].n == 48
    assert serving.current(spark, service) != first and len(models.load(serving.current(spark, service)).stages) == 2
    assert len(models.load(first).stages) == 2


def test_jobs_at_scale(spark, sf01, odd):
    report = {r.model: r for r in retraining.retrain_with_live_labels(spark, sf01).collect()}
    assert report["candidate"].n_train > report["serving"].n_train == common.train_rows(spark, sf01).count()
    assert min(r.roc_auc for r in report.values()) >= 0.8 and sum(r.in_service for r in report.values()) == 1
    found = {r.metric: r for r in training.evaluation_confidence(spark, sf01).collect()}
    assert found["roc_auc"].value >= 0.75 and 0 < found["roc_auc"].std_error < 0.2
    assert retraining.retrain_with_live_labels(spark, odd).count() == training.evaluation_confidence(spark, odd).count() == 0
