"""Text quality from a convolutional network over raw bytes, in numpy.

Filters slide over overlapping chunks of the whole text.  Each filter's strongest
response anywhere is kept (max-pooling), and the responses are combined into one
probability.  Every byte comes with one more bit: whether the four bytes from it on
also stand shortly before it, which lets filters see repetition as well as spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm.annotate import annotate
from scorebook.llm.texts import row_slices, text_bytes

WIDTH, STRIDE, FILTERS = 16, 8, 16
LONGEST_ECHO = 32
_PAD = 512


@dataclass
class ByteNetwork:
    """Weights: filters (place in chunk, symbol, filter), their biases, and the output layer."""

    filters: np.ndarray
    biases: np.ndarray
    combine: np.ndarray
    offset: np.ndarray

    def responses(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Response of every filter to the chunk at each start."""
        found = np.broadcast_to(self.biases, (len(starts), FILTERS)).copy()
        for place in range(WIDTH):
            found += self.filters[place].take(symbols[starts + place], axis=0)
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; an empty text is one chunk of padding."""
        data, offsets = text_bytes(texts)
        scores = np.empty(len(texts), np.float64)
        for first, last in row_slices(offsets):
            part = offsets[first : last + 1]
            symbols, starts, chunks = chunked(data[part[0] : part[-1]], part - part[0])
            pooled = np.maximum.reduceat(self.responses(symbols, starts), chunks[:-1], axis=0)
            scores[first:last] = _sigmoid(np.maximum(pooled, 0) @ self.combine + self.offset[0])
        return scores


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chunked(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all rows, each row padded; where each chunk starts; each row's first chunk (one more at the end)."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - WIDTH) // STRIDE), 0) + 1
    room = (counts - 1) * STRIDE + WIDTH
    begins = np.cumsum(room) - room
    symbols = np.full(int(room.sum()), _PAD, np.int64)
    symbols[np.arange(len(data)) + np.repeat(begins - offsets[:-1], sizes)] = data + 256 * _echoes(data, offsets)
    chunks = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(chunks[-1]) * STRIDE + np.repeat(begins - chunks[:-1] * STRIDE, counts)
    return symbols, starts, chunks


def _echoes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """1 where the four bytes from here on also start at most LONGEST_ECHO bytes earlier in the same row."""
    found = np.zeros(len(data), bool)
    if len(data) > 4:
        sizes = np.diff(offsets)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        four = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 4)).view("<u4").ravel()
        before = np.minimum(place, LONGEST_ECHO).astype(np.uint8)[: len(four)]
        for lag in range(1, min(LONGEST_ECHO + 1, len(four))):
            found[lag : len(four)] |= (four[lag:] == four[:-lag]) & (before[lag:] >= lag)
        found &= place + 4 <= np.repeat(sizes, sizes)
    return found.astype(np.int64)


def train(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = 12, batch: int = 32, seed: int = 7
) -> ByteNetwork:
    """Fit the network by Adam; only a text's strongest chunk for a filter moves that filter.

    Without texts the network is left untrained and scores near one half.
    """
    random = np.random.default_rng(seed)
    net = ByteNetwork(
        random.normal(0, 0.1, (WIDTH, _PAD + 1, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.where(np.arange(FILTERS) % 2, 0.3, -0.3).astype(np.float32),
        np.zeros(1, np.float32),
    )
    rows = []
    for k in range(len(texts)):
        symbols, starts, _ = chunked(*text_bytes(texts[k : k + 1]))
        rows.append((symbols.astype(np.int16), starts))
    parameters = [net.filters, net.biases, net.combine, net.offset]
    moments = [(np.zeros_like(one), np.zeros_like(one)) for one in parameters]
    places, step = np.arange(WIDTH), 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        order = random.permutation(len(rows))
        for some in np.split(order, range(batch, len(order), batch)) if len(order) else []:
            slopes = [np.zeros_like(one) for one in parameters]
            for k in some:
                symbols, starts = rows[k]
                found = net.responses(symbols, starts)
                best = found.argmax(axis=0)
                pooled = np.maximum(found[best, np.arange(FILTERS)], 0)
                error = (_sigmoid(pooled @ net.combine + net.offset[0]) - labels[k]) * weights[k] / len(some)
                back = error * net.combine * (pooled > 0)
                slopes[0][places[:, None], symbols[starts[best] + places[:, None]], np.arange(FILTERS)] += back
                slopes[1] += back
                slopes[2] += error * pooled
                slopes[3] += error
            step += 1
            for value, slope, (mean, square) in zip(parameters, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return net


def score_quality(
    docs: DataFrame, network: ByteNetwork, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``doc`` (the row, or the columns in ``keep``) and ``score``, the probability that the text is good.

    Whole texts are scored, whatever their length; null counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return annotate(docs, text_column, "score double", lambda texts: [pa.array(shared.value.score(texts))], keep)
