"""Gradient-boosted trees for a yes-or-no label, trained on histograms and applied with numpy.

Values are first replaced by the number of the bin they fall into. All trees are complete binary trees of the
same depth, kept as flat arrays: the children of inner node ``i`` are ``2 * i + 1`` and ``2 * i + 2``, so
all rows go down a tree together, one level at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
# Added to the curvature of every leaf, and how much of it each side of a split needs.
SMOOTHING, LEAST_CURVATURE = 1.0, 2.0


class BoostedTrees(NamedTuple):
    """``edges`` of the bins per column; ``columns`` and ``borders`` per tree and inner node; ``leaves`` per tree."""

    edges: np.ndarray
    columns: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray
    start: float


def binned(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values.T)], axis=1).astype(np.uint8)


def _best_split(bins: np.ndarray, node: np.ndarray, count: int, slope: np.ndarray,
                curvature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column and border that lower the loss most, per node of a level; border ``BINS`` splits nothing off."""
    best, column, border = np.zeros(count), np.zeros(count, np.int64), np.full(count, BINS)
    for c in range(bins.shape[1]):
        place = node * BINS + bins[:, c]
        left, left_curve = (np.cumsum(np.bincount(place, w, count * BINS).reshape(count, BINS), axis=1) for w in (slope, curvature))
        all_slope, all_curve = left[:, -1:], left_curve[:, -1:]
        right, right_curve = all_slope - left, all_curve - left_curve
        gain = (left ** 2 / (left_curve + SMOOTHING) + right ** 2 / (right_curve + SMOOTHING)
                - all_slope ** 2 / (all_curve + SMOOTHING))
        gain[(left_curve < LEAST_CURVATURE) | (right_curve < LEAST_CURVATURE)] = 0
        at = gain.argmax(axis=1)
        most = gain[np.arange(count), at]
        better = most > best + 1e-9
        best[better], column[better], border[better] = most[better], c, at[better]
    return column, border


def _descend(columns: np.ndarray, borders: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that every row ends up in, for one tree."""
    rows, node = np.arange(len(bins)), np.zeros(len(bins), np.int64)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (bins[rows, columns[node]] > borders[node])
    return node - (2 ** DEPTH - 1)


def fit(values: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Trees for rows of ``values`` with ``labels`` 0 or 1, by the logistic loss."""
    edges = np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T
    bins, inner = binned(edges, values), 2 ** DEPTH - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, rows = np.full(len(values), start), np.arange(len(values))
    columns, borders = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), BINS)
    leaves = np.zeros((TREES, 2 ** DEPTH))
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, curvature, node = chance - labels, chance * (1 - chance), np.zeros(len(values), np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            columns[t, first:first + count], borders[t, first:first + count] = _best_split(bins, node - first, count, slope, curvature)
            node = 2 * node + 1 + (bins[rows, columns[t, node]] > borders[t, node])
        leaf = node - inner
        sums = [np.bincount(leaf, w, 2 ** DEPTH) for w in (slope, curvature)]
        leaves[t] = -RATE * sums[0] / (sums[1] + SMOOTHING)
        score += leaves[t, leaf]
    return BoostedTrees(edges, columns, borders, leaves, start)


def chances(model: BoostedTrees, values: np.ndarray) -> np.ndarray:
    """The chance of label 1 for every row."""
    bins, score = binned(model.edges, values), np.full(len(values), model.start)
    for columns, borders, leaves in zip(model.columns, model.borders, model.leaves):
        score += leaves[_descend(columns, borders, bins)]
    return 1 / (1 + np.exp(-score))
