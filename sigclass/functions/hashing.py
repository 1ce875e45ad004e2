"""Seeded, partitioning-independent split of rows by a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigclass.config import SPLIT_SEED, TRAIN_HASH_LIMIT


def key_hash32(key: Column, seed: int = SPLIT_SEED) -> Column:
    """The first 8 hex digits of md5('<seed>:' || key), as an unsigned 32-bit
    number. Keys are written in decimal, with a minus sign when negative."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_split(key: Column, seed: int = SPLIT_SEED, limit: int = TRAIN_HASH_LIMIT) -> Column:
    """'train' when the key's hash is below ``limit`` (0.75 * 2**32 by
    default), else 'test'. Rows with equal keys always share a split, and the
    result does not depend on partitioning or row order."""
    return F.when(key_hash32(key, seed) < F.lit(limit), F.lit("train")).otherwise(F.lit("test"))
