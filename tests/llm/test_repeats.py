"""Removal of repeated word windows against brute force."""

import hashlib
import random

from sigclass.llm import repeats


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    firsts: dict[tuple, int] = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for doc_id, words in split:
        for s in range(len(words) - length + 1):
            window = tuple(words[s : s + length])
            if doc_id is not None:
                firsts[window] = min(firsts.get(window, doc_id), doc_id)
    found = []
    for doc_id, words in split:
        gone = set()
        for s in range(len(words) - length + 1):
            first = firsts.get(tuple(words[s : s + length]))
            if first is not None and (doc_id is None or first < doc_id):
                gone |= set(range(s, s + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        found.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def documents(seed: int) -> list[tuple]:
    """Documents of few different words, with copied, edited and periodic stretches."""
    rng = random.Random(seed)
    words = ["a", "b", "É", "dd", "A", "e f"]
    rows = []
    for doc_id in range(60):
        text = [rng.choice(words) for _ in range(rng.randrange(0, 40))]
        if rows and rng.random() < 0.7:
            other = (rng.choice(rows)[1] or "").split(" ")
            cut = rng.randrange(len(other))
            text[rng.randrange(len(text) + 1) :] = other[cut : cut + rng.randrange(50)]
        if rng.random() < 0.2:
            text += ["x"] * rng.randrange(30)
        rows.append((doc_id, rng.choice([" ", "\t"]).join(text)))
    rng.shuffle(rows)
    return [*rows, rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1]), (99, None), (98, "")]


def test_removal_matches_brute_force(spark):
    rows = documents(5)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    for length in (8, 1):
        found = repeats.with_digest(repeats.remove_repeats(docs, length)).collect()
        assert sorted(map(tuple, found), key=str) == brute_force(rows, length)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
