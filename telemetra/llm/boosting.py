"""Small gradient-boosted trees and isotonic calibration for a bounded training sample.

The fitted model is a few hundred numbers that travel to the workers, where it
scores the feature rows of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: (feature, limit, tree at or below, tree above), or the value of a leaf.
Tree = tuple | float


def _tree(x: np.ndarray, residual: np.ndarray, weight: np.ndarray, depth: int, least: int) -> Tree:
    """Regression tree of the logistic loss: best split by second-order gain."""
    value = float(residual.sum() / (weight.sum() + 1.0))
    if not depth or len(x) < 2 * least:
        return value
    best, choice = 1e-6, None
    parent = residual.sum() ** 2 / (weight.sum() + 1.0)
    for feature in range(x.shape[1]):
        limits = np.unique(np.quantile(x[:, feature], np.linspace(0, 1, 33)[:-1]))
        slot = np.searchsorted(limits, x[:, feature], side="left")
        g, h, n = (np.cumsum(np.bincount(slot, w, len(limits) + 1))[:-1] for w in (residual, weight, np.ones(len(x))))
        gain = g ** 2 / (h + 1) + (residual.sum() - g) ** 2 / (weight.sum() - h + 1) - parent
        gain[(n < least) | (len(x) - n < least)] = 0
        at = int(np.argmax(gain))
        if gain[at] > best:
            best, choice = gain[at], (feature, float(limits[at]))
    if choice is None:
        return value
    below = x[:, choice[0]] <= choice[1]
    return (*choice, _tree(x[below], residual[below], weight[below], depth - 1, least),
            _tree(x[~below], residual[~below], weight[~below], depth - 1, least))


def _values(tree: Tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, limit, low, high = tree
    return np.where(x[:, feature] <= limit, _values(low, x), _values(high, x))


@dataclass
class BoostedTrees:
    """P(label 1) as trees over dense features, calibrated by isotonic regression."""

    start: float = 0.0
    rate: float = 0.2
    trees: list[Tree] = field(default_factory=list)
    levels: tuple[np.ndarray, np.ndarray] | None = None

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.start + self.rate * sum((_values(t, x) for t in self.trees), np.zeros(len(x)))

    def fit(self, x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 3, least: int = 4) -> BoostedTrees:
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        if 0 < y.sum() < len(y):
            raw = self.raw(x)
            for _ in range(n_trees):
                p = 1 / (1 + np.exp(-raw))
                self.trees.append(_tree(x, y - p, p * (1 - p), depth, least))
                raw = raw + self.rate * _values(self.trees[-1], x)
        return self

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit rising levels to rows that the trees have not seen; needs both labels."""
        if not 0 < y.sum() < len(y):
            return self
        raw = self.raw(x)
        blocks: list[list[float]] = []  # weight, labels, raw sum
        for r in np.unique(raw):
            same = raw == r
            blocks.append([same.sum(), y[same].sum(), r * same.sum()])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
        weight, labels, total = np.array(blocks).T
        self.levels = total / weight, labels / weight
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; a small part comes from the trees alone, so equal levels keep their order."""
        raw = self.raw(x)
        plain = 1 / (1 + np.exp(-raw))
        return plain if self.levels is None else 0.95 * np.interp(raw, *self.levels) + 0.05 * plain
