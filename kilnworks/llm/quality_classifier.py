"""A small byte-level convolutional network, in numpy, that scores text quality.

Learned filters slide over the bytes of the whole document. Within overlapping
chunks each filter keeps its strongest response; the document is described by
the mean and the maximum of these over its chunks, and a logistic layer turns
that into the probability of good quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import bounded_sample, per_text

WIDTH = 8
CHUNK = 128
BLOCK_CHUNKS = 512


@dataclass
class ByteConvNet:
    """``filters``: response of every filter to every byte at each of ``WIDTH`` places."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, n_filters: int, seed: int) -> ByteConvNet:
        draw = np.random.default_rng(seed).normal
        return cls(draw(0, 0.3, (WIDTH, 256, n_filters)).astype(np.float32),
                   np.zeros(n_filters, np.float32),
                   draw(0, 0.1, 2 * n_filters).astype(np.float32), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights, self.offset]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Filter responses of padded bytes, as (chunk, place in the chunk, filter)."""
        n = len(data) - WIDTH + 1
        total = self.filters[0][data[:n]]
        for place in range(1, WIDTH):
            total += self.filters[place][data[place:place + n]]
        return total.reshape(-1, CHUNK, total.shape[1])

    def score(self, text: bytes | None) -> float:
        """The probability that a text is good; null counts as empty."""
        data, step = padded(text or b""), BLOCK_CHUNKS * CHUNK
        peak, total, chunks = 0.0, 0.0, 0
        for at in range(0, len(data) - WIDTH + 1, step):
            top = np.tanh(self.responses(data[at:at + step + WIDTH - 1]).max(axis=1) + self.bias)
            peak = np.maximum(peak, top.max(axis=0)) if chunks else top.max(axis=0)
            total, chunks = total + top.sum(axis=0), chunks + len(top)
        z = np.concatenate([total / chunks, peak]) @ self.weights + self.offset[0]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def column(self, text: Column | str) -> Column:
        """The score of a text column."""
        return per_text(lambda text: (self.score(text),), "score double")(text)["score"]

    def gradients(self, text: bytes, label: int) -> list[np.ndarray]:
        """Of the log loss, for one text, in the order of ``parts``."""
        data = padded(text)
        found = self.responses(data)
        where = found.argmax(axis=1)
        top = np.tanh(np.take_along_axis(found, where[:, None], 1)[:, 0] + self.bias)
        features = np.concatenate([top.mean(axis=0), top.max(axis=0)])
        error = 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset[0], -30, 30))) - label
        n = top.shape[1]
        back = np.tile(error * self.weights[:n] / len(top), (len(top), 1))
        back[top.argmax(axis=0), np.arange(n)] += error * self.weights[n:]
        back *= 1 - top * top
        filters = np.zeros_like(self.filters)
        start = where + np.arange(len(top))[:, None] * CHUNK
        for place in range(WIDTH):
            np.add.at(filters[place], (data[start + place], np.arange(n)), back)
        return [filters, back.sum(axis=0), error * features, np.array([error])]


def padded(text: bytes) -> np.ndarray:
    """Bytes with spaces around them: whole chunks, each overlapping the next by a filter."""
    fill = -len(text) % CHUNK if text else CHUNK
    return np.frombuffer(b" " * (WIDTH - 1) + text + b" " * fill, np.uint8)


def train_classifier(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000,
                     n_filters: int = 16, epochs: int = 6, batch: int = 16,
                     rate: float = 0.01, seed: int = 5) -> ByteConvNet:
    """Fit the network to ``labels`` (``doc_id, quality``) of ``docs`` (``doc_id, text``).

    About ``sample_docs`` labelled documents are drawn by a hash of their id and
    trained on whole, on the driver, with Adam. Null labels are left out, null texts
    count as empty. Without labels the network stays as drawn.
    """
    chosen = bounded_sample(labels.select("doc_id", "quality").dropna(), sample_docs)
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect())
    examples = [(bytes(row["text"] or b""), row["quality"]) for row in rows]
    net, order = ByteConvNet.random(n_filters, seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    step, steps = 0, max(1, epochs * (len(examples) // batch + 1))
    for _ in range(epochs if examples else 0):
        for picks in np.array_split(order.permutation(len(examples)), len(examples) // batch + 1):
            step += 1
            sums = [sum(g) / max(1, len(picks)) for g in
                    zip(*(net.gradients(*examples[i]) for i in picks))] or None
            if sums is None:
                continue
            for part, grad, (first, second) in zip(net.parts(), sums, moments):
                first += 0.1 * (grad - first)
                second += 0.001 * (grad * grad - second)
                part -= (rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step))
                         / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return net
