"""Gradient-boosted trees for small training sets, as plain arrays.

Every level of a tree asks one question of all rows (an oblivious tree), so a
tree is a few features and cuts and a leaf is found by their answers' bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    features: np.ndarray  # trees x depth
    cuts: np.ndarray
    leaves: np.ndarray  # trees x 2 ** depth
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        bits = 1 << np.arange(self.features.shape[1])
        total = np.full(len(x), self.base)
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            total += leaf[(x[:, feature] > cut) @ bits]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
                      penalty: float = 1.0, cuts: int = 12) -> BoostedTrees:
    """Minimises log loss; candidate cuts are quantiles of each feature."""
    points = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts + 1)[:-1]))]
    above = np.array([x[:, f] > c for f, c in points]).astype(np.int64)
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    total, chosen, values = np.full(len(y), base), [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        leaf, picks = np.zeros(len(y), np.int64), []
        for level in range(depth):
            n = 2 << level

            def gain(a: np.ndarray) -> float:
                at = leaf + (a << level)
                return float((np.bincount(at, slope, n) ** 2 / (np.bincount(at, bend, n) + penalty)).sum())

            picks.append(int(np.argmax([gain(a) for a in above])))
            leaf += above[picks[-1]] << level
        n = 1 << depth
        values.append(rate * np.bincount(leaf, slope, n) / (np.bincount(leaf, bend, n) + penalty))
        total += values[-1][leaf]
        chosen.append([points[k] for k in picks])
    return BoostedTrees(np.array([[f for f, _ in t] for t in chosen]), np.array([[c for _, c in t] for t in chosen]),
                        np.array(values), base)
