"""Gradient-boosted trees for a yes/no target, scored as flat numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``cut`` hold a row of inner nodes per tree, ``leaf`` a row of leaf
    values. A row goes right where its feature exceeds the cut.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        out = np.full(len(x), self.base)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += leaf[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: dict[int, int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smoothing: float = 5.0,
) -> Trees:
    """Boost trees on the logistic loss with histogram splits.

    ``monotone`` maps a feature to +1 or -1: the score then never falls or never rises
    with it, all else equal. A split that would break this is not taken, and each child
    keeps its values on its side of the midpoint, so later splits cannot break it either.
    Without both classes in ``y`` the result is constant.
    """
    rate_of_ones = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    inner, leaves = 2**depth - 1, 2**depth
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], 1)
    features, thresholds, values = [], [], []
    margin = np.full(len(y), base)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        node = np.zeros(len(y), np.int64)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            best = (1e-6, 0, np.inf, 0.0)
            g_all, h_all = grad[here].sum(), hess[here].sum()
            for f in range(x.shape[1]):
                if not len(cuts[f]) or not len(here):
                    continue
                g = np.cumsum(np.bincount(binned[here, f], grad[here], len(cuts[f]) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[here, f], hess[here], len(cuts[f]) + 1))[:-1]
                left = np.clip(g / (h + smoothing), low[at], high[at])
                right = np.clip((g_all - g) / (h_all - h + smoothing), low[at], high[at])
                gain = g**2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing)
                gain -= g_all**2 / (h_all + smoothing)
                gain[(right - left) * monotone.get(f, 0) < 0] = -np.inf
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], f, cuts[f][k], (left[k] + right[k]) / 2)
            _, feature[at], cut[at], middle = best
            for child in (2 * at + 1, 2 * at + 2):
                low[child], high[child] = low[at], high[at]
            way = monotone.get(int(feature[at]), 0) if np.isfinite(cut[at]) else 0
            if way:
                upper, lower = (2 * at + 2, 2 * at + 1) if way > 0 else (2 * at + 1, 2 * at + 2)
                low[upper], high[lower] = max(low[upper], middle), min(high[lower], middle)
            node[here] = 2 * at + 1 + (x[here, feature[at]] > cut[at])
        g = np.bincount(node - inner, grad, leaves)
        h = np.bincount(node - inner, hess, leaves)
        leaf = rate * np.clip(g / (h + smoothing), low[inner:], high[inner:])
        margin += leaf[node - inner]
        features.append(feature)
        thresholds.append(cut)
        values.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(values), base)
