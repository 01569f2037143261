"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """``ridge`` is the L2 leaf penalty, and ``min_curvature`` the minimum Hessian sum per child."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    ridge: float = 1.0
    min_curvature: float = 0.25


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array. Node k has children 2k + 1 and 2k + 2.

    A sample goes right if its value for the node's feature exceeds the node's threshold. A node
    that does not split has an infinite threshold. The log odds are ``base`` plus the leaf values.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = DEFAULT_BOOSTING,
    ) -> "BoostedTrees":
        """Fit by Newton boosting on the log loss. With no samples, the model always predicts 0.5."""
        n_internal = 2**settings.depth - 1
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((settings.trees, n_internal), np.intp),
            np.full((settings.trees, n_internal), np.inf),
            np.zeros((settings.trees, n_internal + 1)),
        )
        if not len(labels):
            return model
        edges = np.array(
            [_compute_bin_edges(values, settings.bins) for values in samples.T]
        )
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
        )
        margins = np.full(len(labels), model.base)
        sample_indices = np.arange(len(labels))
        for tree in range(settings.trees):
            probs = _sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for n_nodes in (2**level for level in range(settings.depth)):
                features, bins = _find_best_splits(
                    binned, nodes, n_nodes, residuals, hessians, settings
                )
                model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
                model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                    features, bins
                ]
                nodes = 2 * nodes + (
                    binned[features[nodes], sample_indices] > bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, v, n_internal + 1) for v in (residuals, hessians)
            )
            model.leaves[tree] = (
                settings.learning_rate * residual_sums / (hessian_sums + settings.ridge)
            )
            margins += model.leaves[tree, nodes]
        return model

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-by-level tree traversal."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next value. The last is inf."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + sorted_values[np.searchsorted(sorted_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histograms = np.empty((2, n_nodes, len(binned), settings.bins))
    offsets = nodes * settings.bins
    for feature, bins in enumerate(binned):
        flat_indices = offsets + bins
        for sums, values in zip(histograms, (residuals, hessians), strict=True):
            sums[:, feature] = np.bincount(
                flat_indices, values, n_nodes * settings.bins
            ).reshape(n_nodes, -1)
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.ridge)

    is_valid = np.minimum(left[1], right[1]) >= settings.min_curvature
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, settings.bins - 1)
