"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """node, root (the smallest node reachable) for every node with a link.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs the
    neighbours of every node under the smallest of them, first the larger
    neighbours and then the smaller ones, until only stars are left; the number
    of rounds grows with the logarithm of the longest path. A node with very many links
    only ever meets its minimum, which is combined before the shuffle and written, so
    that adaptive execution can split the joins on it.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = written(_hang_smaller(_hang_larger(edges)), "components")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = written(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "components")
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = written(edges.groupBy("a").agg(F.min("b").alias("m")), "components")
    moved = edges.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("m", "b")).distinct()
