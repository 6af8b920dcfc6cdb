"""Small gradient-boosted trees in numpy, for scoring millions of rows at once.

A fitted model is a set of flat node arrays: every tree is a complete binary
tree of fixed depth, so a row's leaf is found with one vectorised comparison
for each level.  ``monotone`` holds -1, 0 or 1 for each feature: with 1 the
score never falls as the feature rises, with -1 it never rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` hold the inner nodes of each tree, level by
    level; ``value`` its leaves.  Rows go right where feature > threshold."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = self.value.shape[1].bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def constant(probability: float, depth: int = 1) -> BoostedTrees:
    """A model that gives every row the same probability."""
    p = min(max(probability, 1e-6), 1 - 1e-6)
    inner = 2**depth - 1
    return BoostedTrees(
        float(np.log(p / (1 - p))),
        np.zeros((0, inner), np.int64),
        np.zeros((0, inner)),
        np.zeros((0, inner + 1)),
    )


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 1.0,
    smallest_leaf: float = 2.0,
) -> BoostedTrees:
    """Fit log-loss trees to rows ``x`` and classes ``y`` (0 or 1).

    With fewer than two classes the result is a constant.
    """
    if not len(y) or y.min() == y.max():
        return constant(float(y.mean()) if len(y) else 1.0, depth)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
    start = constant(float(y.mean()), depth).base
    total = np.full(len(y), start)
    inner = 2**depth - 1
    features, thresholds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        # Bounds on the leaves below a node keep both sides of a split on a
        # constrained feature in order, however deep the tree grows.
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for parent in range(inner):
            rows = np.flatnonzero(node == parent)
            left, right = 2 * parent + 1, 2 * parent + 2
            low[[left, right]], high[[left, right]] = low[parent], high[parent]
            best = _best_split(
                binned[rows], grad[rows], hess[rows], edges, monotone,
                low[parent], high[parent], ridge, smallest_leaf,
            )
            if best is None:
                node[rows] = left
                continue
            j, cut, value_left, value_right = best
            feature[parent], threshold[parent] = j, edges[j][cut]
            node[rows] = np.where(binned[rows, j] > cut, right, left)
            if monotone[j]:
                middle = (value_left + value_right) / 2
                below, above = (left, right) if monotone[j] > 0 else (right, left)
                high[below], low[above] = middle, middle
        leaf = node - inner
        g = np.bincount(leaf, grad, inner + 1)
        h = np.bincount(leaf, hess, inner + 1)
        value = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        total += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return BoostedTrees(start, np.array(features), np.array(thresholds), np.array(values))


def _best_split(binned, grad, hess, edges, monotone, low, high, ridge, smallest_leaf):
    """The (feature, bin, left value, right value) of largest gain, or None."""
    best, most = None, 1e-9
    all_g, all_h = grad.sum(), hess.sum()
    middle = np.clip(all_g / (all_h + ridge), low, high)

    def gain(g, h, v):
        return g * v - (h + ridge) * v * v / 2

    for j, e in enumerate(edges):
        if not len(e) or not len(grad):
            continue
        g = np.cumsum(np.bincount(binned[:, j], grad, len(e) + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, j], hess, len(e) + 1))[:-1]
        left = np.clip(g / (h + ridge), low, high)
        right = np.clip((all_g - g) / (all_h - h + ridge), low, high)
        better = gain(g, h, left) + gain(all_g - g, all_h - h, right) - gain(all_g, all_h, middle)
        allowed = (h >= smallest_leaf) & (all_h - h >= smallest_leaf)
        allowed &= (right - left) * monotone[j] >= 0
        better = np.where(allowed, better, -np.inf)
        cut = int(np.argmax(better))
        if better[cut] > most:
            best, most = (j, cut, left[cut], right[cut]), better[cut]
    return best
