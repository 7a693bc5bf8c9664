"""Gradient-boosted regression trees for two classes, on numpy arrays."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic loss, complete trees of a fixed depth over quantile bins."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> None:
        self.trees, self.depth, self.rate, self.penalty = trees, depth, rate, penalty
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit on rows x (float) with classes y (0 or 1)."""
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)])
        score = np.zeros(len(y))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            node = np.zeros(len(y), np.int64)
            features, limits = np.zeros((2, 2**self.depth - 1))
            for level in range(self.depth):
                self._split(binned, cuts, y - p, p * (1 - p), node, 2**level, features, limits)
                at = 2**level - 1 + node
                node = 2 * node + (x[np.arange(len(y)), features[at].astype(int)] > limits[at])
            leaves = 2**self.depth
            values = self.rate * np.bincount(node, y - p, leaves) / (
                np.bincount(node, p * (1 - p), leaves) + self.penalty)
            self.fitted.append((features.astype(np.int64), limits, values))
            score += values[node]
        return self

    def _split(self, binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, curvature: np.ndarray,
               node: np.ndarray, nodes: int, features: np.ndarray, limits: np.ndarray) -> None:
        """Choose the best cut of every node of a level."""
        best = np.full(nodes, -1.0)
        for feature, own in enumerate(cuts):
            if not len(own):
                continue
            place = node * BINS + binned[:, feature]
            g = np.bincount(place, gradient, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            h = np.bincount(place, curvature, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
            left = g**2 / (h + self.penalty)
            right = (g[:, -1:] - g)**2 / (h[:, -1:] - h + self.penalty)
            gain = (left + right)[:, :len(own)]
            cut = gain.argmax(axis=1)
            better = gain[np.arange(nodes), cut] > best
            best = np.where(better, gain[np.arange(nodes), cut], best)
            at = nodes - 1 + np.flatnonzero(better)
            features[at], limits[at] = feature, own[cut[better]]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for features, limits, values in self.fitted:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (x[rows, features[at]] > limits[at])
            total += values[node]
        return total
