"""Calibrated gradient-boosted trees, fitted on a bounded sample and applied as plain SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

N_FOLDS = 4

# Weight of the uncalibrated probability, blended in to preserve ranking within an isotonic step.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    n_bins: int = 32
    l2: float = 1.0


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree. The children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(values))
        node = np.zeros(len(values), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            node = (
                2 * node
                + 1
                + (values[row_indices, self.features[node]] > self.cuts[node])
            )
        return self.leaves[node - len(self.cuts)]

    def sql(self, feature_exprs: Sequence[str], node: int = 0) -> str:
        if node >= len(self.cuts):
            return f"{self.leaves[node - len(self.cuts)]}D"
        left = self.sql(feature_exprs, 2 * node + 1)
        if np.isinf(self.cuts[node]):
            return left
        right = self.sql(feature_exprs, 2 * node + 2)
        return f"IF({feature_exprs[self.features[node]]} > {self.cuts[node]}D, {right}, {left})"


@dataclass(frozen=True)
class BoostedClassifier:
    """A tree ensemble whose summed margin is mapped to a probability by calibration ``knots``."""

    trees: list[_Tree]
    knots: list[tuple[float, float]]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> BoostedClassifier:
        """Fit to a feature matrix and binary (0/1) labels, minimising the logistic loss.

        Isotonic calibration is fitted to out-of-fold margins, using the assignments in ``folds``.
        With no training rows every probability is 0; with a single class it is that class's label.
        """
        if len(set(labels)) < 2:
            return cls([], [(0.0, float(labels.any()))])
        margins = np.zeros(len(labels))
        for fold in np.unique(folds):
            is_holdout = folds == fold
            for tree in _fit_boosted_trees(
                values[~is_holdout], labels[~is_holdout], settings
            ):
                margins[is_holdout] += tree.predict(values[is_holdout])
        return cls(
            _fit_boosted_trees(values, labels, settings),
            isotonic_knots(margins, labels),
        )

    def with_probability(
        self, df: DataFrame, feature_exprs: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the calibrated probability, given a SQL expression for each feature in order."""
        margin = " + ".join(["0D", *(tree.sql(feature_exprs) for tree in self.trees)])
        branches = [
            f"WHEN {output_col} <= {self.knots[0][0]}D THEN {self.knots[0][1]}D"
        ] + [
            f"WHEN {output_col} <= {x1}D THEN {y0}D + ({output_col} - ({x0}D)) * {(y1 - y0) / (x1 - x0)}D"
            for (x0, y0), (x1, y1) in pairwise(self.knots)
        ]
        calibrated = f"CASE {' '.join(branches)} ELSE {self.knots[-1][1]}D END"
        probability = f"{1 - _TIE_BREAK}D * {calibrated} + {_TIE_BREAK}D / (1 + exp(-{output_col}))"
        # Using explode stops Catalyst from inlining the margin into every branch of a later filter.
        margin_df = df.withColumn(output_col, explode(array(expr(margin))))
        return margin_df.withColumn(output_col, expr(f"least({probability}, 1D)"))


def isotonic_knots(
    margins: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float]]:
    """Return the knots of an isotonic regression, using the pool adjacent violators algorithm."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for low, total, count in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        high = low
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((low, high, total, count))
    return [
        (float(margin), float(total / count))
        for low, high, total, count in pools
        for margin in sorted({low, high})
    ]


def _fit_boosted_trees(
    values: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> list[_Tree]:
    bin_edges = np.full((values.shape[1], settings.n_bins), np.inf)
    for feature, column in enumerate(values.T):
        uniques, counts = np.unique(column, return_counts=True)
        # Cap the counts so one dominant value, such as a zero density, cannot use up the bins.
        cum_counts = np.cumsum(np.minimum(counts, len(column) / settings.n_bins))
        split_indices = np.flatnonzero(
            np.diff((cum_counts * (settings.n_bins - 1)) // cum_counts[-1:])
        )
        split_indices = (
            np.arange(len(uniques) - 1)
            if len(uniques) <= settings.n_bins
            else split_indices
        )
        bin_edges[feature, : len(split_indices)] = (
            uniques[split_indices] + uniques[split_indices + 1]
        ) / 2
    bins = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, values.T)])
    margins, trees = np.zeros(len(labels)), []
    for _ in range(settings.n_trees):
        p = 1 / (1 + np.exp(-margins))
        trees.append(_grow_tree(bins, bin_edges, labels - p, p * (1 - p), settings))
        margins += trees[-1].predict(values)
    return trees


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> _Tree:
    """Grow a tree level by level from gradient histograms, as one Newton boosting step."""
    row_indices, node = np.arange(len(residuals)), np.zeros(len(residuals), np.int64)
    features, thresholds = [], []
    for level in range(settings.depth):
        hist_indices, hist_size = (
            node * settings.n_bins + bins,
            settings.n_bins << level,
        )
        left_sum, left_hess = (
            np.stack(
                [np.bincount(indices, weights, hist_size) for indices in hist_indices]
            )
            .reshape(len(bins), -1, settings.n_bins)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        right_sum = left_sum[..., -1:] - left_sum
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_sum**2 / (left_hess + settings.l2) + right_sum**2 / (
            right_hess + settings.l2
        )
        best_split = gain.swapaxes(0, 1).reshape(1 << level, -1).argmax(axis=1)
        feature, split_bin = np.divmod(best_split, settings.n_bins)
        features.append(feature)
        thresholds.append(bin_edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
    leaf_sum, leaf_hess = (
        np.bincount(node, weights, 1 << settings.depth)
        for weights in (residuals, hessians)
    )
    leaves = settings.learning_rate * leaf_sum / (leaf_hess + settings.l2)
    return _Tree(np.concatenate(features), np.concatenate(thresholds), leaves)
