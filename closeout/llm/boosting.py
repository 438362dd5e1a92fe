"""Gradient-boosted trees of depth two for small feature tables, with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The feature and threshold (left: at most it) with the largest gain."""
    best = (0.0, 0, np.inf)
    for feature in range(x.shape[1]):
        for cut in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= cut
            gain = sum(gradient[s].sum() ** 2 / (weight[s].sum() + 1) for s in (left, ~left))
            if gain > best[0] + 1e-12:
                best = (gain, feature, float(cut))
    return best[1:]


@dataclass(frozen=True)
class Trees:
    """Each tree is (root feature, cut, two child (feature, cut) pairs, four leaf values)."""

    base: float
    trees: tuple

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        total = np.full(len(x), self.base)
        for feature, cut, children, leaves in self.trees:
            side = (x[:, feature] > cut).astype(int)
            low = np.where(side == 0, x[:, children[0][0]] > children[0][1], x[:, children[1][0]] > children[1][1])
            total += np.array(leaves)[2 * side + low]
        return sigmoid(total)


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3) -> Trees:
    """Fit `rounds` trees, each to the gradient left by those before it."""
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    total, trees = np.full(len(x), base), []
    for _ in range(rounds):
        chance = sigmoid(total)
        gradient, weight = y - chance, chance * (1 - chance)
        feature, cut = best_split(x, gradient, weight)
        right = x[:, feature] > cut
        children = [best_split(x[s], gradient[s], weight[s]) if s.any() else (0, np.inf) for s in (~right, right)]
        leaf = 2 * right + np.where(right, x[:, children[1][0]] > children[1][1], x[:, children[0][0]] > children[0][1])
        value = rate * np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1)
        total += value[leaf]
        trees.append((feature, cut, children, value.tolist()))
    return Trees(base, tuple(trees))
