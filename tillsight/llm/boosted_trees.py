"""Gradient-boosted trees for a yes/no label, in numpy, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth as flat arrays: inner node ``n`` has children ``2n+1``
    and ``2n+2``. A node that was not split sends every row left."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of a yes for each row of ``x``."""
        depth = self.leaf.shape[1].bit_length() - 1
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            score += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-score))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    direction: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smooth: float = 1.0,
) -> Trees:
    """Trees for labels ``y`` (0 or 1). Where ``direction`` is -1 (or 1) the chance never
    rises (falls) with that feature. With no rows, or one label only, the result is constant."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start, inner = float(np.log(mean / (1 - mean))), 2**depth - 1
    if len(np.unique(y)) < 2:
        trees = 0
    feature = np.zeros((trees, inner), np.int64)
    threshold, leaf = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not trees:
        return Trees(feature, threshold, leaf, start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)
    score = np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(x), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for n in range(inner):
            rows = np.flatnonzero(at == n)
            low, high = bounds[n]
            best = _best_split(binned[rows], slope[rows], curve[rows], cuts, direction, bounds[n], smooth)
            bounds[2 * n + 1] = bounds[2 * n + 2] = (low, high)
            at[rows] = 2 * n + 1
            if best:
                f, b, left, right = best
                feature[t, n], threshold[t, n] = f, cuts[f][b]
                at[rows[binned[rows, f] > b]] = 2 * n + 2
                if direction[f]:  # no leaf on one side may pass the middle
                    middle = (left + right) / 2
                    sides = ((low, middle), (middle, high))
                    bounds[2 * n + 1], bounds[2 * n + 2] = sides if direction[f] > 0 else sides[::-1]
        for n in range(inner, 2 * inner + 1):
            rows = at == n
            value = slope[rows].sum() / (curve[rows].sum() + smooth)
            leaf[t, n - inner] = rate * np.clip(value, *bounds[n])
        score += leaf[t, at - inner]
    return Trees(feature, threshold, leaf, start)


def _best_split(binned, slope, curve, cuts, direction, bounds, smooth):
    """Feature, bin and both sides' values of the best allowed split, or None."""
    best, gain_to_beat = None, 1e-6
    s_all, c_all = slope.sum(), curve.sum()
    for f, cut in enumerate(cuts):
        s = np.bincount(binned[:, f], slope, len(cut) + 1).cumsum()[:-1]
        c = np.bincount(binned[:, f], curve, len(cut) + 1).cumsum()[:-1]
        left = np.clip(s / (c + smooth), *bounds)
        right = np.clip((s_all - s) / (c_all - c + smooth), *bounds)
        gain = s**2 / (c + smooth) + (s_all - s) ** 2 / (c_all - c + smooth) - s_all**2 / (c_all + smooth)
        gain[(right - left) * direction[f] < 0] = 0
        if len(gain) and gain.max() > gain_to_beat:
            b = int(gain.argmax())
            best, gain_to_beat = (f, b, left[b], right[b]), gain[b]
    return best
