"""Benchmark items found in documents, against brute force."""

import random
import re

from sigclass.llm import contamination


def split(text: str | None) -> list[str]:
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split(text)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def held(item: str | None, text: str | None, size: int, share: float) -> bool:
    """Whether a text holds an item; one of fewer words than a shingle is a shingle of its own."""
    size = min(size, max(1, len(split(item))))
    wanted = shingles(item, size)
    return bool(wanted) and len(wanted & shingles(text, size)) >= share * len(wanted) - 1e-9


def test_all_contained_items_are_found(spark):
    rng = random.Random(6)
    words = ["ab", "É", "c1", "Dd", "e", "ff", "g"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 30))) for i in range(30)] + [(30, None), (31, ""), (None, text(9))]
    docs = []
    for i in range(60):
        item = re.split(r"(?<=\s)", rng.choice(items)[1] or "")
        if rng.random() < 0.5:
            item[rng.randrange(len(item))] = "zz "
        docs.append((i, text(rng.randrange(60)) + "".join(item).upper() + " " + text(rng.randrange(60)), 0))
    docs += [docs[0], (1, docs[2][1], 0), (None, docs[3][1], 0), (70, None, 0), (71, "", 0)]
    expected = set()
    for size, share in ((3, 0.8), (2, 0.5)):
        expected = {
            (d, t, i, len(shingles(x, size)) > 0) for d, t, _ in docs for i, x in items if held(x, t, size, share)
        }
        table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
        found = contamination.find_items(table, spark.createDataFrame(items, "item_id long, text string"), size, share)
        assert sorted((str(r.doc_id), str(r.item_id)) for r in found.collect()) == sorted((str(d), str(i)) for d, _, i, _ in expected)
    kept = contamination.without_items(table, spark.createDataFrame(items, "item_id long, text string"), size, share)
    leaky = {(d, t) for d, t, _, whole in expected if whole}
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in table.collect() if (r.doc_id, r.text) not in leaky)
    assert contamination.find_items(table.limit(0), table.select("item_id", "text").limit(0)).count() == 0
