"""Gradient-boosted regression trees for yes-or-no labels, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Tree:
    """A full binary tree by levels: node i's children are 2i+1 and 2i+2; rows with a bin above `cut` go to the latter."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(len(self.leaf).bit_length() - 1):
            at = 2 * at + 1 + (bins[rows, self.feature[at]] > self.cut[at])
        return at - len(self.feature)


@dataclass(frozen=True)
class Boosted:
    edges: list[np.ndarray]
    prior: float
    trees: list[Tree]

    def bin(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        if not len(x):
            return np.zeros(0)
        bins = self.bin(x)
        return self.prior + sum((t.leaf[t.leaves(bins)] for t in self.trees), np.zeros(len(x)))


def fit_boosted(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, *, trees: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0
) -> Boosted:
    """Fits trees one after another to the slopes of the logistic loss."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    mean = np.clip((weight * y).sum() / weight.sum(), 1e-3, 1 - 1e-3)
    model = Boosted(edges, float(np.log(mean / (1 - mean))), [])
    bins, total, n_features = model.bin(x), np.full(len(x), model.prior), x.shape[1]
    columns = np.arange(n_features) * BINS
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = weight * (y - p), weight * p * (1 - p)
        feature, cut, at = [], [], np.zeros(len(x), np.int64)
        for level in range(depth):
            nodes = 1 << level
            cells = (at[:, None] * n_features * BINS + columns + bins).ravel()
            g, h = (
                np.bincount(cells, np.repeat(v, n_features), nodes * n_features * BINS).reshape(nodes, n_features, BINS).cumsum(2)
                for v in (slope, curve)
            )
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (whole_g - g) ** 2 / (whole_h - h + penalty)
            best = gain.reshape(nodes, -1).argmax(1)
            f, c = best // BINS, best % BINS
            feature.append(f)
            cut.append(c)
            at = 2 * at + (bins[np.arange(len(x)), f[at]] > c[at])
        g, h = (np.bincount(at, v, 1 << depth) for v in (slope, curve))
        leaf = rate * g / (h + penalty)
        model.trees.append(Tree(np.concatenate(feature), np.concatenate(cut), leaf))
        total += leaf[at]
    return model
