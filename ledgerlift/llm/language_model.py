"""A small convolutional network over bytes, trained and applied with numpy.

Filters of several widths slide over windows of a fixed length; each filter's strongest
response in a window (max pooling) feeds a softmax over the languages. As the input is one byte
out of 256 at each place, a filter is a table of weights by byte and place, and its response
the sum of a few looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
STRIDE = WINDOW - max(WIDTHS) + 1
# Windows that go through the network together; the responses of one place then fit the cache.
TOGETHER = 1024


class LanguageModel(NamedTuple):
    """``tables``: weights by place and byte, per width; then the softmax layer's weights."""

    labels: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def windows(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fixed-length windows over the bytes of every text, and the text that each belongs to.

    They come ``TOGETHER`` at a time, so that a long text needs little more memory than its bytes.

    Windows of a text overlap by less than the widest filter, so that every place is covered
    once. The last one is filled up with zeros. An empty text has no window.
    """
    length = np.diff(at)
    count = np.where(length > 0, 1 + np.maximum(0, length - WINDOW + STRIDE - 1) // STRIDE, 0)
    owner = np.repeat(np.arange(len(length)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = at[:-1][owner] + number * STRIDE
    for i in range(0, len(owner), TOGETHER):
        own = owner[i:i + TOGETHER]
        index = start[i:i + TOGETHER, None] + np.arange(WINDOW)
        inside = index < at[1:][own][:, None]
        yield np.where(inside, data[np.minimum(index, len(data) - 1)], 0).astype(np.uint8), own


def _pooled(tables: list[np.ndarray], rows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's strongest response per window and, if asked for, the place it begins at."""
    columns = np.ascontiguousarray(rows.T)
    pooled, places = [], []
    for table in tables:
        width = len(table)
        best = np.full((len(rows), table.shape[2]), -np.inf, np.float32)
        place = np.zeros(best.shape, np.int32)
        for i in range(WINDOW - width + 1):
            response = table[0].take(columns[i], axis=0)
            for k in range(1, width):
                response += table[k].take(columns[i + k], axis=0)
            if where:
                place[response > best] = i
            np.maximum(best, response, out=best)
        pooled.append(best)
        places.append(place)
    return np.concatenate(pooled, axis=1), np.concatenate(places, axis=1) if where else None


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def probabilities(model: LanguageModel, rows: np.ndarray) -> np.ndarray:
    """Probability of each language, per window."""
    pooled, _ = _pooled(model.tables, rows)
    return _softmax(np.tanh(pooled) @ model.weights + model.bias)


def train(rows: np.ndarray, targets: np.ndarray, labels: list[str], epochs: int = 6, batch: int = 128,
          rate: float = 0.005, seed: int = 7) -> LanguageModel:
    """Fit the network to windows and their labels' numbers by Adam on the cross-entropy."""
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)
    values = [*tables, weights, np.zeros(len(labels), np.float32)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for i in range(0, len(order), batch):
            chosen = rows[order[i:i + batch]]
            pooled, places = _pooled(values[:-2], chosen, where=True)
            hidden = np.tanh(pooled)
            error = _softmax(hidden @ values[-2] + values[-1])
            error[np.arange(len(chosen)), targets[order[i:i + batch]]] -= 1
            error /= len(chosen)
            back = (error @ values[-2].T) * (1 - hidden ** 2)
            slopes = []
            for n, width in enumerate(WIDTHS):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                slope = np.zeros_like(values[n])
                for k in range(width):
                    at = np.take_along_axis(chosen, places[:, own] + k, axis=1)
                    np.add.at(slope[k], (at, np.arange(FILTERS)), back[:, own])
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for value, mean, square, slope in zip(values, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(labels, values[:-2], values[-2], values[-1])
