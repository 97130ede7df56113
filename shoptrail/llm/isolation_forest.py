"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Thresholds are sampled from a node's range, extended by this fraction on each side. A point outside the training
# range can then be isolated immediately instead of following the same path as the most extreme training point.
SPLIT_MARGIN = 0.25


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored in heap order, one per row. An unsplit node routes every point to the left."""

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        trees: int = 200,
        points_per_tree: int = 256,
        seed: int = 0,
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of ``points``, which must have at least two rows."""
        if len(points) < 2:
            raise ValueError("an isolation forest needs at least two points")
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        max_depth = math.ceil(math.log2(sample_size))
        features = np.zeros((trees, 2**max_depth), int)
        thresholds = np.full((trees, 2**max_depth), np.inf)
        path_lengths = np.zeros((trees, 2**max_depth))

        def build_subtree(
            tree: int, node: int, depth: int, samples: np.ndarray
        ) -> None:
            if (
                depth == max_depth
                or len(samples) < 2
                or not len(
                    candidate_features := np.flatnonzero(np.ptp(samples, axis=0))
                )
            ):
                path_lengths[tree, (node << (max_depth - depth)) - 2**max_depth] = (
                    depth + average_path_length(len(samples))
                )
                return
            feature = features[tree, node] = rng.choice(candidate_features)
            values = samples[:, feature]
            thresholds[tree, node] = values.min() + np.ptp(values) * rng.uniform(
                -SPLIT_MARGIN, 1 + SPLIT_MARGIN
            )
            right_mask = values > thresholds[tree, node]
            build_subtree(tree, 2 * node, depth + 1, samples[~right_mask])
            build_subtree(tree, 2 * node + 1, depth + 1, samples[right_mask])

        for tree in range(trees):
            build_subtree(
                tree, 1, 0, points[rng.choice(len(points), sample_size, replace=False)]
            )
        return cls(features, thresholds, path_lengths, sample_size)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Shorter mean path lengths give higher scores."""
        num_leaves = self.path_lengths.shape[1]
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(points), int)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_path_length += path_lengths[nodes - num_leaves]
        return 2 ** (
            -total_path_length
            / len(self.features)
            / average_path_length(self.points_per_tree)
        )


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return float(num_points == 2)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
