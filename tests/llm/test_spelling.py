"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

import pandas as pd
import pytest

from sigclass.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: sorted((x for x in words if one_edit(w, x)), key=lambda x: (-words[x], x)) for w in words}
    forms = {w: x[0] for w, x in near.items() if x and words[x[0]] >= 2 * words[w]}
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), words.get(form)))
    return rows


@pytest.mark.parametrize("classes, limits", [(1, (7, 9, 16)), (5, (3, 5, 64))])
def test_equals_brute_force(spark, monkeypatch, classes, limits):
    for name, value in zip(("BLOCK", "VISITORS", "CELLS"), limits):
        monkeypatch.setattr(spelling, name, value)
    monkeypatch.setattr(spelling, "COUNTED", 50)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (classes,))
    rng = random.Random(6)
    words = ["".join(rng.choices("abÀé", k=rng.randint(3, 8))) for _ in range(400)] + ["Straße", "Strasse", "Àbcde", "àbcde"]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    texts += [None, "", "1 2!", "x" * 100_000, "ababab1ababab\xd7abababĀababab"] + [texts[0]] * 20
    texts.append("kkkkkk " * 16 + "kkkkkx " * 8 + "kkkkxx " * 4)
    docs = spark.createDataFrame([(None if i % 7 else i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.spelling_variants(docs.repartition(3)).collect()
    expected = brute_force(texts)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")).collect() == []


def test_near_pairs_of_any_lengths():
    words = pd.Series(["abcd", "abcde", "bcde", "abxd", "abdc", "aabcd", "abcd", "dcba", "abc"])
    rows = set(zip(*map(list, spelling.near_pairs(words, words))))
    assert rows == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b)}
