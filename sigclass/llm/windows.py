"""Rolling hashes over sequences, and runs of windows that share an anchor.

Finding every fixed-length window that occurs twice in a corpus would mean
shuffling one row per position. Windows are grouped first: of the short grams
inside a window, the one with the smallest hash is its *anchor*. Equal windows
have equal anchors, so windows whose anchor occurs nowhere else are unique
without being compared, and a run of windows around one anchor is compared as
a whole before its windows are.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0x00000000FFFFFFFF)

#: A random 64-bit value per byte, so that a hash does not depend on the order of character codes.
BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Rabin-Karp hashes of any stretches of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` values, by its start."""
        count = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:count]) * self._down[:count]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


class Runs(NamedTuple):
    """Runs of consecutive windows with one anchor: first start, number of
    windows, hash of the anchor, and hash of all that the run's windows cover."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def anchored_runs(values: np.ndarray, length: int, gram: int) -> Runs:
    """Cut all windows of ``length`` values into runs that share an anchor of
    ``gram`` values (the leftmost, where several tie)."""
    count = len(values) - length + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none)
    rolling = RollingHash(values)
    grams = rolling.windows(gram)
    order = (mix(grams) & HIGH) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_minimum(order, length - gram + 1) & LOW).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    end = np.append(start[1:], count)
    content = mix(rolling.stretches(start, end - 1 + length) + (end - start).astype(np.uint64))
    return Runs(start, end - start, grams[at[start]].view(np.int64), content.view(np.int64))


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]
