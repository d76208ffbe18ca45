"""Gradient-boosted decision trees for a yes-or-no label, on numpy arrays.

For small training tables and fast scoring of many rows inside a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: a feature and threshold per inner node, a value per leaf."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            while node.min(initial=len(features)) < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3,
              smoothing: float = 1.0) -> BoostedTrees:
    """Fit trees one after the other to the logistic loss; splits lie between quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    score, found = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        features, thresholds = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first) * BINS
            best = np.zeros(width)
            for feature, cut in enumerate(cuts):
                if not len(cut):
                    continue
                sums = [np.bincount(place + binned[:, feature], weights, width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for weights in (slope, curve)]
                (left, weight), (whole, mass) = sums, (s[:, -1:] for s in sums)
                gain = (left ** 2 / (weight + smoothing) + (whole - left) ** 2 / (mass - weight + smoothing)
                        - whole ** 2 / (mass + smoothing))[:, :len(cut)]
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best + 1e-9
                best[better] = gain[np.arange(width), at][better]
                features[first:first + width][better] = feature
                thresholds[first:first + width][better] = cut[at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        score += leaves[leaf]
        found.append((features, thresholds, leaves))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*found)))
