"""Tokenized pieces and their places in sequences."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from sigclass.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_the_tokenizers(monkeypatch):
    monkeypatch.setattr(packing, "LEARNED", 7)
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeinorst" * 3 + ".,'-é1", k=rng.randint(1, 12))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=40)).title() for _ in range(50)] + ["don't", "a" * 5000, "STRASSE ſ", "a!!? b.c. d!!"]
    plain = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, packing.WordTokenizer(TOKENIZER).ids(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_plan_gives_every_rank_one_slot_without_overlap():
    rng = random.Random(2)
    for size, kinds in ((10, 10), (64, 30), (64, 1)):
        histogram = {rng.randint(1, size): rng.randint(1, 50) for _ in range(kinds)} | {size: 3}
        filled = defaultdict(list)
        for length, rank, count, first, offset in packing.plan(histogram, size):
            for i in range(count):
                filled[first + i].append((offset, length, rank + i))
        ranks = defaultdict(list)
        for places in filled.values():
            end = 0
            for offset, length, rank in sorted(places):
                assert offset == end
                end += length
                ranks[length].append(rank)
            assert end <= size
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
        total = sum(k * n for k, n in histogram.items())
        assert len(filled) <= 11 / 9 * -(-total // size) + 1


def test_sequences_rebuild_the_documents(spark):
    rng = random.Random(4)
    words = ["Straße", "it's", "<|endoftext|>x", "\x1c\xa0b", "naïve,", "é", "ΑΣ", "12"]
    texts = [" \n".join(rng.choices(words, k=rng.randrange(40))) for _ in range(80)] + [None, "", "a " * 500]
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)] + [(3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    found = packing.pack(packing.tokenized_pieces(docs, TOKENIZER, 32), 32).collect()
    encoded = Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)
    expected = sorted(
        (str(r[0]), p, s, e[s : s + 32]) for r, e in zip(rows, ([*x.ids, packing.END] for x in encoded)) for p, s in enumerate(range(0, len(e), 32))
    )
    assert sorted((str(r.doc_id), r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert all(4 * r.length == len(r.ids) and r.ids_crc32 == crc32(r.ids) for r in found)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 32
    assert packing.pack(packing.tokenized_pieces(docs.limit(0), TOKENIZER, 32), 32).count() == 0
