"""Document quality scores from a small convolutional network over bytes.

Learned filters slide over the UTF-8 bytes of a whole document. Their outputs
are max-pooled within overlapping chunks; the mean and the maximum over all
chunks are combined into one probability. The network is trained in numpy on a
bounded sample of labelled documents and applied by Spark to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes under a filter, filters, bytes from one position to the next.
WIDTH, FILTERS, STRIDE = 8, 24, 2
#: A chunk is two neighbouring blocks, so that chunks overlap by half.
BLOCK = 256
#: Bytes that pass through the network at a time.
SLICE = 1 << 19


@dataclass
class ByteNetwork:
    """filters: the weight of each byte value at each place under each filter
    (WIDTH x 256 x FILTERS); bias per filter; output weights and bias."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    def _blocks(self, data: np.ndarray, best: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The highest output of each filter in each block of ``data``, which has
        WIDTH more bytes than its blocks, and, if asked for, its place."""
        size = len(data) - WIDTH
        total = np.take(self.filters[0], data[:size:STRIDE], axis=0)
        for j in range(1, WIDTH):
            total += np.take(self.filters[j], data[j : j + size : STRIDE], axis=0)
        grouped = total.reshape(-1, BLOCK // STRIDE, FILTERS)
        if not best:
            return grouped.max(axis=1), None
        place = grouped.argmax(axis=1)
        return np.take_along_axis(grouped, place[:, None], axis=1)[:, 0], place

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality for each text."""
        held, found = [], []
        for text in texts:
            held.append(_padded(text))
            if sum(map(len, held)) >= SLICE:
                found.append(self._score(held))
                held = []
        if held:
            found.append(self._score(held))
        return np.concatenate(found) if found else np.zeros(0)

    def _score(self, documents: list[np.ndarray]) -> np.ndarray:
        data = np.concatenate([*documents, np.zeros(WIDTH, np.uint8)])
        slices = range(0, len(data) - WIDTH, SLICE)
        blocks = np.concatenate([self._blocks(data[i : i + SLICE + WIDTH])[0] for i in slices])
        features = _pool(np.maximum(blocks + self.bias, 0), np.array([len(d) // BLOCK for d in documents]))[0]
        return 1 / (1 + np.exp(-(features @ self.output + self.offset).astype(np.float64)))


def _padded(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return np.pad(data, (0, max(BLOCK, -(-len(data) // BLOCK) * BLOCK) - len(data)))


def _pool(blocks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document the mean and maximum over its chunks; also, per chunk, which
    block holds the maximum, and per document which chunk does."""
    ends = np.cumsum(sizes)
    last = np.zeros(len(blocks), bool)
    last[ends - 1] = True
    following = np.where(last, np.arange(len(blocks)), np.arange(len(blocks)) + 1)
    later = blocks[following] > blocks
    chunks = np.where(later, blocks[following], blocks)
    starts = ends - sizes
    mean = np.add.reduceat(chunks, starts, axis=0) / sizes[:, None]
    top = np.maximum.reduceat(chunks, starts, axis=0)
    source = np.where(later, following[:, None], np.arange(len(blocks))[:, None])
    return np.concatenate([mean, top], axis=1), source, chunks


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 5, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Train a network on texts labelled 1 (good) or 0, by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)
    labels = np.asarray(labels, np.float32)
    good = labels.mean() if len(labels) else 0.5
    if good in (0, 1) or not len(labels):
        net.output[:] = 0
        net.offset = float(np.log((good + 0.01) / (1.01 - good)))
        return net
    documents = [_padded(t) for t in texts]
    weights = [net.filters, net.bias, net.output, np.zeros(1, np.float32)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        shuffled = rng.permutation(len(documents))
        for chosen in np.split(shuffled, range(batch, len(shuffled), batch)):
            step += 1
            gradients = _gradients(net, [documents[i] for i in chosen], labels[chosen])
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
            net.offset = float(weights[3][0])
    return net


def _gradients(net: ByteNetwork, documents: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    data = np.concatenate([*documents, np.zeros(WIDTH, np.uint8)])
    sizes = np.array([len(d) // BLOCK for d in documents])
    blocks, place = net._blocks(data, best=True)
    active = np.maximum(blocks + net.bias, 0)
    features, source, chunks = _pool(active, sizes)
    error = (1 / (1 + np.exp(-(features @ net.output + net.offset))) - labels) / len(labels)
    back = error[:, None] * net.output
    owner = np.repeat(np.arange(len(sizes)), sizes)
    tops = chunks == features[owner, FILTERS:]
    shares = np.add.reduceat(tops, np.cumsum(sizes) - sizes, axis=0, dtype=np.float32)
    to_chunks = back[owner, :FILTERS] / sizes[owner, None] + tops * back[owner, FILTERS:] / shares[owner]
    to_blocks = np.zeros_like(blocks)
    each = np.broadcast_to(np.arange(FILTERS), source.shape)
    np.add.at(to_blocks, (source, each), to_chunks)
    to_blocks *= active > 0
    at = np.arange(len(blocks))[:, None] * BLOCK + place * STRIDE
    filters = np.stack([
        np.bincount((data[at + j].astype(np.int64) * FILTERS + each).ravel(), to_blocks.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        for j in range(WIDTH)
    ]).astype(np.float32)
    return [filters, to_blocks.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, longest: int) -> pd.DataFrame:
    """text, quality of at most ``rows`` labelled documents of at most ``longest``
    characters, spread over the corpus by a hash of their ids."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(2 * rows).toPandas()


def train(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 20_000) -> ByteNetwork:
    """A network trained on a sample of ``docs`` with a ``quality`` in ``labels``.

    The sample is bounded by ``rows`` and ``longest`` and is all that the driver
    holds. With no labelled document, or labels of one kind only, the network
    gives everything their share.
    """
    sample = labelled_sample(docs, labels, rows, longest)
    return fit(list(sample.text), sample.quality.to_numpy())


def score(text: Column, net: ByteNetwork) -> Column:
    """The probability of good quality of a whole text; NULL counts as empty."""

    @F.pandas_udf("double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.score(list(texts)))

    return of_batch(text)
