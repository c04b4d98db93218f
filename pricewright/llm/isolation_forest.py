"""An isolation forest (Liu, Ting and Zhou, 2008), small enough to serialize with every task."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row; node `i` has children `2i` and `2i + 1`.

    A node that isolates its points early has an infinite split threshold in `cuts`, and its path
    length is stored in its leftmost descendant leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree with random splits on a random sample of up to `tree_rows` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        features = np.zeros((n_trees, 1 << max_depth), np.int64)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros(features.shape)
        for tree in range(n_trees):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, node_points = stack.pop()
                depth = node.bit_length() - 1
                splittable_features = np.flatnonzero(
                    (node_points != node_points[:1]).any(axis=0)
                )
                if depth == max_depth or not len(splittable_features):
                    leaf = (node << (max_depth - depth)) - (1 << max_depth)
                    path_lengths[tree, leaf] = depth + _average_path_length(
                        len(node_points)
                    )
                    continue
                features[tree, node] = splittable_features[
                    rng.integers(len(splittable_features))
                ]
                values = node_points[:, features[tree, node]]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                right_mask = values > thresholds[tree, node]
                stack += [
                    (2 * node, node_points[~right_mask]),
                    (2 * node + 1, node_points[right_mask]),
                ]
        return cls(
            features, thresholds, path_lengths, _average_path_length(sample_size)
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for outliers."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        n_trees, n_leaves = self.path_lengths.shape
        row_indices = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    points[row_indices, features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node - n_leaves]
        return 2 ** (-total_path_length / n_trees / self.usual_length)


def _average_path_length(n_points: int) -> float:
    """Return the expected depth at which random splits isolate one of `n_points` points."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points
