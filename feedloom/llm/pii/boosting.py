"""Gradient-boosted decision trees for binary classification with logistic loss."""

from dataclasses import dataclass

import numpy as np

from feedloom.llm.sparse import logistic

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Symmetric (oblivious) trees: all nodes at a level split on ``features[tree, level]`` with the same threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        targets: np.ndarray,
        trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.4,
        l2_reg: float = 1,
    ) -> "BoostedTrees":
        """Fit the ensemble with one Newton step per tree, choosing splits from gradient histograms."""
        bin_edges = [_compute_bin_edges(column) for column in rows.T]
        bins = np.stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth)),
            np.zeros((trees, 2**depth)),
        )
        margins = np.zeros(len(rows))
        for tree in range(trees):
            probs = logistic(margins)
            derivatives = (targets - probs, probs * (1 - probs))
            leaf_ids = np.zeros(len(rows), int)
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    leaf_ids * _BINS + bins, derivatives, 2**level, l2_reg
                )
                model.features[tree, level] = feature
                model.thresholds[tree, level] = (
                    bin_edges[feature][split_bin]
                    if split_bin < len(bin_edges[feature])
                    else np.inf
                )
                leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
            grad_sums, hess_sums = (
                np.bincount(leaf_ids, values, 2**depth) for values in derivatives
            )
            model.leaves[tree] = learning_rate * grad_sums / (hess_sums + l2_reg)
            margins += model.leaves[tree, leaf_ids]
        return model

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        bit_weights = 2 ** np.arange(self.features.shape[1])[::-1]
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            margins += leaves[(rows[:, features] > thresholds) @ bit_weights]
        return logistic(margins)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    return (
        values[:-1]
        if len(values) <= _BINS
        else np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS))
    )


def _find_best_split(
    bin_ids: np.ndarray,
    derivatives: tuple[np.ndarray, ...],
    num_leaves: int,
    l2_reg: float,
) -> tuple[int, int]:
    grad_sums, hess_sums = (
        np.stack([np.bincount(ids, values, num_leaves * _BINS) for ids in bin_ids])
        .reshape(-1, num_leaves, _BINS)
        .cumsum(2)
        for values in derivatives
    )
    left_gain = grad_sums**2 / (hess_sums + l2_reg)
    right_gain = (grad_sums[..., -1:] - grad_sums) ** 2 / (
        hess_sums[..., -1:] - hess_sums + l2_reg
    )
    return divmod(int((left_gain + right_gain).sum(1).argmax()), _BINS)
