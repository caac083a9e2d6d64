"""Gradient-boosted trees for two classes, kept as flat numpy arrays.

All trees are complete and of one depth, so a forest is three arrays (feature, threshold,
leaf value) and scoring walks all rows down a tree with array lookups.  A feature can be
constrained to only raise or only lower the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - inner]
        return out


def fit(x: np.ndarray, y: np.ndarray, rising: dict[int, int] | None = None, trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, least: int = 10, calm: float = 1.0) -> Forest:
    """Fit to labels 0 and 1.  ``rising`` maps a feature to 1 or -1: the only direction it may move the score.

    With one class or no rows the forest has no trees and scores that class's (smoothed) log-odds.
    """
    n, inner = len(y), 2**depth - 1
    start = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    if n == 0 or y.min() == y.max():
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], 1)
    forest, f = Forest(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start), np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-f))
        g, h = y - p, p * (1 - p)
        bounds = {0: (-np.inf, np.inf)}
        node = np.zeros(n, np.int64)
        for k in range(inner):
            low, high = bounds[k]
            own = np.flatnonzero(node == k)
            best, middle, sign = (0.0, None, None), 0.0, 0
            for j in range(x.shape[1]):
                b = binned[own, j]
                m = len(cuts[j]) + 1
                gs, hs, ns = (np.cumsum(np.bincount(b, w, m))[:-1] for w in (g[own], h[own], None))
                if not len(gs):
                    continue
                left = np.clip(gs / (hs + calm), low, high)
                right = np.clip((g[own].sum() - gs) / (h[own].sum() - hs + calm), low, high)
                gain = lambda v, gs, hs: 2 * v * gs - v * v * (hs + calm)
                whole = np.clip(g[own].sum() / (h[own].sum() + calm), low, high)
                won = (gain(left, gs, hs) + gain(right, g[own].sum() - gs, h[own].sum() - hs)
                       - gain(whole, g[own].sum(), h[own].sum()))
                way = (rising or {}).get(j, 0)
                won[(ns < least) | (len(own) - ns < least) | ((right - left) * way < 0)] = 0
                c = int(np.argmax(won))
                if won[c] > best[0] + 1e-9:
                    best, middle, sign = (won[c], j, c), (left[c] + right[c]) / 2, way
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            right_side = np.zeros(len(own), bool)
            if best[1] is not None:
                _, j, c = best
                forest.feature[t, k], forest.threshold[t, k] = j, cuts[j][c]
                right_side = binned[own, j] > c
                if sign:
                    bounds[2 * k + 1 + (sign < 0)], bounds[2 * k + 1 + (sign > 0)] = (low, middle), (middle, high)
            node[own] = 2 * k + 1 + right_side
        for leaf in range(inner + 1):
            own = node == inner + leaf
            forest.value[t, leaf] = rate * np.clip(g[own].sum() / (h[own].sum() + calm), *bounds[inner + leaf])
        f += forest.value[t, node - inner]
    return forest
