"""Gradient-boosted trees for yes-or-no questions on small whole-number features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Features are whole numbers from 0 to this.
TOP = 31
DEPTH, TREES, RATE, SHRINK = 4, 60, 0.3, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Per tree, the feature and highest left value of each inner node, and the score of each leaf."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    bias: float

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of features."""
        total, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            total += leaf[_leaf_of(x, rows, feature, cut)]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _leaf_of(x: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), int)
    for _ in range(DEPTH):
        node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
    return node - len(feature)


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree: each node takes the split that lowers the loss most, by sums per feature value."""
    n, width = x.shape
    feature, cut, node = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, TOP), np.zeros(n, int)
    for level in range(DEPTH):
        nodes, first = 2**level, 2**level - 1
        cell = (((node - first)[:, None] * width + np.arange(width)) * (TOP + 1) + x).ravel()
        size = nodes * width * (TOP + 1)
        g, h = (np.bincount(cell, np.repeat(v, width), size).reshape(nodes, width, TOP + 1).cumsum(axis=2) for v in (slope, curve))
        gain = g**2 / (h + SHRINK) + (g[:, :, -1:] - g) ** 2 / (h[:, :, -1:] - h + SHRINK)
        best = gain.reshape(nodes, -1).argmax(axis=1)
        feature[first : first + nodes], cut[first : first + nodes] = best // (TOP + 1), best % (TOP + 1)
        node = 2 * node + 1 + (x[np.arange(n), feature[node]] > cut[node])
    at = node - len(feature)
    return feature, cut, RATE * np.bincount(at, slope, 2**DEPTH) / (np.bincount(at, curve, 2**DEPTH) + SHRINK)


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Train on features ``x`` (whole numbers from 0 to ``TOP``) and answers ``y``. Without rows every chance is a half."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    total, trees = np.full(len(x), bias), []
    for _ in range(TREES if len(x) else 0):
        chance = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        tree = _grow(x, y - chance, chance * (1 - chance))
        total += tree[2][_leaf_of(x, np.arange(len(x)), tree[0], tree[1])]
        trees.append(tree)
    inner = 2**DEPTH - 1
    shapes = [np.zeros((0, inner), int), np.zeros((0, inner), int), np.zeros((0, inner + 1))]
    feature, cut, leaf = (np.stack(part) for part in zip(*trees, strict=True)) if trees else shapes
    return BoostedTrees(feature, cut, leaf, bias)
