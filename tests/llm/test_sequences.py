"""Sequences cut from the corpus rebuild it, whatever the texts."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from sigclass.llm import sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "it's  Straße\n\n x", "<|endoftext|>a <|endoftext", " 　 x   y \n\n  z ", "é \x00\x1c\xa0 b", "12ab 3½!?..", " ", "a" * 3000,
    "\U0001f600 你好\t\tI'LL we'll", "",
]


def test_ids_are_the_tokenizers():
    plain, fast = Tokenizer.from_file(TOKENIZER), sequences.ByteTokenizer(TOKENIZER)
    for text in [*ODD, " " * 2_000_000 + "x"]:
        assert fast.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [16, 2048])
def test_sequences_rebuild_the_documents(spark, size):
    rows = [(i if i % 5 else None, t, "x") for i, t in enumerate(ODD * 4 + [None])] + [(3, ODD[3], "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    found = sequences.cut_sequences(docs, TOKENIZER, size).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = sorted([*plain.encode(t or "", add_special_tokens=False).ids, sequences.END] for _, t, _ in rows)
    total = sum(map(len, expected))
    placed = defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4")
        assert r.length == len(ids) > 0 and r.ids_crc32 == crc32(r.ids)
        placed[r.sequence_id].append((r.offset, r.start, r.doc_tokens, ids.tolist()))
    assert sorted(placed) == list(range(len(placed)))
    lengths, documents = [], []
    for sequence in sorted(placed):
        end = 0
        for offset, start, doc_tokens, ids in sorted(placed[sequence]):
            assert offset == end
            end += len(ids)
            if start == 0:
                documents.append([])
            assert start == len(documents[-1])
            documents[-1] += ids
            assert len(documents[-1]) <= doc_tokens
        lengths.append(end)
    assert sorted(documents) == expected
    assert lengths[: total // size] == [size] * (total // size)
    assert all(n.bit_count() == 1 and n < size for n in lengths[total // size :])


def test_no_documents(spark):
    assert sequences.cut_sequences(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []
