"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass
from typing import Self

import numpy as np


def _expected_path_length(num_points: int) -> float:
    """Return the expected path length in a random tree over ``num_points`` points."""
    return 2 * sum(1 / rank for rank in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in heap layout, one per row.

    Node ``i`` has children ``2i`` and ``2i + 1``. A point goes right if its ``feature`` exceeds
    the node's ``cut``. Below an unsplit node all points go left, so every path ends on the last
    level, where its path length is stored.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray
    height: int
    usual_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int, tree_points: int, margin: float, seed: int
    ) -> Self:
        """Fit each tree on its own random sample of ``tree_points`` rows from ``points``.

        Split thresholds are drawn from the sample's range, extended by ``margin`` on both sides.
        Some fall outside the range, so the further out a new point lies, the sooner it is isolated.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(tree_points, len(points))
        height = max(sample_size - 1, 1).bit_length()
        feature = np.zeros((trees, 1 << height), np.intp)
        cut = np.full((trees, 1 << height), np.inf)
        path_length = np.zeros((trees, 2 << height))

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            if depth == height or len(samples) <= 1:
                path_length[tree, node << height - depth] = (
                    depth + _expected_path_length(len(samples))
                )
                return
            feature[tree, node] = rng.integers(samples.shape[1])
            values = samples[:, feature[tree, node]]
            cut[tree, node] = rng.uniform(values.min() - margin, values.max() + margin)
            build_subtree(tree, 2 * node, depth + 1, samples[values <= cut[tree, node]])
            build_subtree(
                tree, 2 * node + 1, depth + 1, samples[values > cut[tree, node]]
            )

        for tree in range(trees):
            build_subtree(
                tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return cls(
            feature,
            cut,
            path_length,
            height,
            max(_expected_path_length(sample_size), 1.0),
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score in (0, 1]. Higher is more anomalous."""
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for feature, cut, path_length in zip(
            self.feature, self.cut, self.path_length, strict=True
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(self.height):
                node = 2 * node + (points[rows, feature[node]] > cut[node])
            total_length += path_length[node]
        return 2.0 ** (-total_length / len(self.cut) / self.usual_length)
