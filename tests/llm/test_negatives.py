"""Hard negatives against scores computed by plain multiplication."""

import numpy as np
from pyspark.sql import functions as F

from sigclass.llm import negatives


def brute_force(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    found = set()
    for a in anchors:
        label, vector = rows[a]
        order = sorted((-int(v @ vector), i, l) for i, (l, v) in rows.items() if i != a)
        for p, positive, _ in [x for x in order if x[2] == label][:5]:
            fits = [(s, i) for s, i, l in order if l != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def test_lookups_give_exact_products():
    rng = np.random.default_rng(3)
    for top, width in ((3, 8), (256, 13), (1 << 21, 20)):
        vectors = rng.integers(-top, top + 1, (50, width))
        planes = negatives.bit_planes(vectors, int(top).bit_length() + 1)
        assert (negatives.scores(vectors[:7], planes) == vectors @ vectors[:7].T).all()


def test_equals_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 40)
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    monkeypatch.setattr(negatives, "BATCH", 2)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-2, 4, (160, 11)) / 4
    vectors[40:100] = vectors[40]  # more than a third of all rows are one vector
    labels = np.where(rng.random(160) < 0.5, 1, rng.integers(0, 5, 160))
    rows = [(i, int(l), v.tolist(), 0) for i, (l, v) in enumerate(zip(labels, vectors))]
    odd = [
        (200, None, [0.5] * 11, 0), (210, 1, None, 0), (220, 1, [], 0), (230, 1, [None] + [0.5] * 10, 0), (240, 1, [float("nan")] * 11, 0),
        (250, 1, [float("inf")] * 11, 0), (260, 1, [1e9] * 11, 0), (270, 1, [0.5], 0), (None, 1, [0.5] * 11, 0), rows[10], rows[10],
    ]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, pool int")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force({i: (l, np.floor(np.array(v) * 256).astype(int)) for i, l, v, _ in rows}, list(range(0, 160, 10)))
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert negatives.hard_negatives(table.where("label = 2"), F.col("vec_id") % 2 == 0).collect() == []
