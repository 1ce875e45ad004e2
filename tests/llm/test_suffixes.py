"""Suffix arrays, common prefixes and removal of repeated strings against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sigclass.llm import suffixes
from tests.llm.test_repeats import documents


def test_suffix_array_and_common_prefixes():
    rng = random.Random(1)
    for text in (b"", b"a", b"a" * 300, b"banana" * 20, bytes(rng.choices(b"ab\x00\xff", k=700)), bytes(rng.randbytes(400)) * 2):
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8))
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        shared = [0]
        for a, b in zip(expected, expected[1:]):
            pairs = zip(text[a:], text[b:])
            shared.append(min(9, next((i for i, (x, y) in enumerate(pairs) if x != y), len(text) - max(a, b))))
        assert suffixes.common_prefixes(np.frombuffer(text, np.uint8), order, 9).tolist() == shared[: len(text)]


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(t or "").encode() for _, t in rows]
    counts = Counter(t[s : s + length] for t in texts for s in range(len(t) - length + 1))
    found = []
    for (doc_id, _), text in zip(rows, texts):
        gone = set()
        for s in range(len(text) - length + 1):
            if counts[text[s : s + length]] > 1:
                gone |= set(range(s, s + length))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        found.append((doc_id, len(text), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("group", [suffixes.GROUP_BYTES, 90])
def test_removal_matches_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(suffixes, "GROUP_BYTES", group)
    monkeypatch.setattr(suffixes, "ANCHOR_BYTES", 6)
    rows = documents(8)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, piece string")
    found = suffixes.with_digest(suffixes.remove_repeated_strings(docs, 20)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 20)
    assert suffixes.remove_repeated_strings(docs.limit(0), 20).count() == 0
