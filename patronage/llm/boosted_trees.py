"""Gradient-boosted decision trees for yes-or-no questions, on NumPy arrays."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of a fixed depth fitted one after another to the remaining error of the log-loss.

    A tree is stored as complete levels: the feature and threshold of each inner
    node, then the value of each leaf.
    """

    def __init__(self, features: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4,
                 rate: float = 0.3, least: float = 5.0):
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base, self.depth = float(np.log(share / (1 - share))), depth
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        binned = np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(cuts, features.T, strict=True)])
        odds = np.full(len(labels), self.base)
        self.trees = []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            tree, leaf = self._grow(binned, cuts, labels - chance, chance * (1 - chance), least)
            self.trees.append((*tree[:2], tree[2] * rate))
            odds += rate * tree[2][leaf]

    def _grow(self, binned: np.ndarray, cuts: list, slope: np.ndarray, curve: np.ndarray, least: float) -> tuple:
        place = np.zeros(binned.shape[1], dtype=np.int64)
        chosen, limits = [], []
        for level in range(self.depth):
            nodes = 1 << level
            best, feature, limit = np.full(nodes, 1e-9), np.zeros(nodes, np.int64), np.full(nodes, np.inf)
            split_bin = np.full(nodes, BINS)
            for k, bins in enumerate(binned):
                if not len(cuts[k]):
                    continue
                slot = place * BINS + bins
                slopes, curves = (np.cumsum(np.bincount(slot, weights=x, minlength=nodes * BINS).reshape(nodes, BINS), axis=1)
                                  for x in (slope, curve))
                total, weight = slopes[:, -1:], curves[:, -1:]
                gain = (slopes**2 / (curves + 1) + (total - slopes)**2 / (weight - curves + 1) - total**2 / (weight + 1))
                gain[(curves < least / 4) | (weight - curves < least / 4)] = 0
                gain = gain[:, :len(cuts[k])]
                at = gain.argmax(axis=1)
                value = gain[np.arange(nodes), at]
                better = value > best
                best[better], feature[better], split_bin[better] = value[better], k, at[better]
                limit[better] = cuts[k][at[better]]
            chosen.append(feature)
            limits.append(limit)
            place = 2 * place + (binned[feature[place], np.arange(len(place))] > split_bin[place])
        leaves = 1 << self.depth
        values = np.bincount(place, weights=slope, minlength=leaves) / (np.bincount(place, weights=curve, minlength=leaves) + 1)
        return (chosen, limits, values), place

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of "yes" for each row."""
        odds, rows = np.full(len(features), self.base), np.arange(len(features))
        for chosen, limits, values in self.trees:
            place = np.zeros(len(features), dtype=np.int64)
            for feature, limit in zip(chosen, limits, strict=True):
                place = 2 * place + (features[rows, feature[place]] > limit[place])
            odds += values[place]
        return odds
