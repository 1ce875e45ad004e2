"""Train/test splits.

The keyed split hashes a key, so it is the same on any cluster and after any
repartitioning, and keeps rows with equal keys together. Keyed by subject, it
keeps every beat of a person on one side. The seeded random split is the
one-pass form of ``DataFrame.randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigclass.config import SPLIT_SEED, TRAIN_FRACTION
from sigclass.functions.hashing import keyed_split


def with_keyed_split(df: DataFrame, key: str = "sample_id", seed: int = SPLIT_SEED, out: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of ``key``."""
    return df.withColumn(out, keyed_split(F.col(key), seed))


def with_random_split(
    df: DataFrame,
    fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    order: tuple[str, ...] = ("sample_id",),
    out: str = "split",
) -> DataFrame:
    """Add ``split`` by a seeded uniform draw per row, like ``randomSplit``.

    As ``randomSplit`` does, rows are first sorted within their partition so
    the draw does not depend on the order rows arrive in; it still depends on
    how rows are partitioned, which is why the keyed split is preferred.
    Every row lands in exactly one split, in one pass over the data.
    """
    draw = F.rand(seed)
    return (
        df.sortWithinPartitions(*order)
        .withColumn("_u", draw)
        .withColumn(out, F.when(F.col("_u") < F.lit(fraction), F.lit("train")).otherwise(F.lit("test")))
        .drop("_u")
    )


def split_frames(df: DataFrame, column: str = "split") -> tuple[DataFrame, DataFrame]:
    """The train and test rows of a split DataFrame."""
    return df.where(F.col(column) == "train"), df.where(F.col(column) == "test")
