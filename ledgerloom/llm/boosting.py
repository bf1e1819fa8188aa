"""Gradient-boosted decision trees on histograms, for binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Complete trees of equal depth, flattened: row t of each array is tree t in breadth-first order."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows walk down a tree at once."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - len(feature)] if len(x) else 0
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, penalty: float = 1.0, smallest: float = 5.0) -> BoostedTrees:
    """Fit trees to rows ``x`` and labels ``y`` (0 or 1).

    Features are cut into quantile bins once; each split then needs only the
    gradient sums per bin.  Without rows, or with one label only, the trees say
    how common label 1 is and nothing else.
    """
    share = np.clip((y.sum() + 0.5) / (len(y) + 1), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    n_features = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(n_features)], axis=1)
    column = np.arange(n_features) * BINS
    score, made = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * n_features * BINS + column + bins).ravel()
            g, h = (np.bincount(slot, np.repeat(v, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(axis=2) for v in (gradient, weight))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < smallest) | (all_h - h < smallest)] = 0
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            f, b = best // (BINS - 1), best % (BINS - 1)
            splits = gain[np.arange(width), f, b] > 1e-9
            feature[first : first + width] = f
            threshold[first : first + width] = np.where(splits, edges[b, f], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = rate * g / (h + penalty)
        score += leaf[node - inner]
        made.append((feature, threshold, leaf))
    return BoostedTrees(base, *(np.array(part) for part in zip(*made, strict=True)))
