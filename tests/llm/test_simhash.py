"""SimHash fingerprints, their links and components against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from sigclass.llm import simhash


def components(values: list[int], distance: int) -> dict[int, int]:
    """The smallest value reachable from each over pairs within ``distance`` bits."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def test_fingerprint_is_the_majority_of_shingle_bits():
    words = "The quick\tbrown fox\njumps over É the lazy dog".split()
    lowered = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words), 3) == signed(expected)
    assert simhash.fingerprint("One  two", 3) == signed(xxhash.xxh64_intdigest(b"one two", 42))
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(3)
    values = set()
    for centre in (rng.getrandbits(64) for _ in range(6)):
        near = {centre}
        for _ in range(120):  # many fingerprints that share segments
            near.add(rng.choice(sorted(near)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
        values |= near
    values = sorted({signed(v) for v in values} | {0, -1, 1, -(2**63)})
    points = spark.createDataFrame([(v,) for v in values], "bits long")
    for distance in (0, 1, 2, 3):
        links = simhash.fingerprint_links(points, distance)
        assert links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > distance).count() == 0
        found = {r.node: r.root for r in simhash.connected_components(links).collect()}
        assert {v: found.get(v, v) for v in values} == components(values, distance)


def test_variants_of_few_fingerprints_are_not_broadcast(spark, capsys):
    """64 rows come from each fingerprint, however small their table looks."""
    points = spark.range(1000).select(F.xxhash64("id").alias("bits"))
    simhash._shared_variants(points, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_odd_rows(spark):
    rows = [(5, "a b c d", 1), (3, "a b c d", 2), (3, "a b c d", 2), (None, "a b c d", 3), (9, None, 4), (8, "", 5), (None, "z", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    found = {(r.doc_id, r.fingerprint == "0" * 16): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, False): 3, (3, False): 3, (None, False): found[None, False], (9, True): 8, (8, True): 8}
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "z"), (3, "a b c d"), (8, "")]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0
