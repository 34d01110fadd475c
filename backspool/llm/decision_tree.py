"""A binary decision tree classifier (CART) for small training sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Leaf:
    verdict: bool

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.verdict)


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows to ``low`` if ``feature`` is at most ``threshold``, otherwise to ``high``."""

    feature: int
    threshold: float
    low: Tree
    high: Tree

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.threshold
        preds = np.empty(len(features), bool)
        preds[is_low], preds[~is_low] = self.low.predict(
            features[is_low]
        ), self.high.predict(features[~is_low])
        return preds


Tree = Leaf | Split


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree by minimizing Gini impurity. Ties go to the first feature; tied or empty leaves predict False."""
    majority_leaf = Leaf(bool(2 * labels.sum() > len(labels)))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_leaf
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    cum_positives = np.cumsum(labels[order], axis=0)
    n_low = np.arange(1, len(labels))[:, None]
    n_high = len(labels) - n_low
    pos_low = cum_positives[:-1]
    pos_high = cum_positives[-1] - cum_positives[:-1]
    is_valid = (sorted_values[:-1] < sorted_values[1:]) & (
        np.minimum(n_low, n_high) >= min_samples_leaf
    )
    if not is_valid.any():
        return majority_leaf
    impurity = np.where(
        is_valid,
        pos_low * (n_low - pos_low) / n_low + pos_high * (n_high - pos_high) / n_high,
        np.inf,
    )
    feature, split_idx = divmod(int(impurity.T.argmin()), len(labels) - 1)
    threshold = float(sorted_values[split_idx : split_idx + 2, feature].mean())
    is_low = features[:, feature] <= threshold
    children = [
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else Split(feature, threshold, *children)
    )
