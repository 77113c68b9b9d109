"""A kd-tree with vectorized batch queries."""

import numpy as np


class KdTree:
    """A kd-tree with 2**depth leaves, split at the median of each node's highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.leaves = depth, 2**depth
        # Nodes are numbered from 1, and the children of node n are 2n and 2n + 1.
        self.axes, self.cuts = np.zeros(self.leaves, int), np.zeros(self.leaves)
        lows = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        highs, points_by_node = -lows, {1: points}
        for node in range(1, self.leaves):
            subset = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(subset):
                self.axes[node] = subset.var(axis=0).argmax()
                self.cuts[node] = np.median(subset[:, self.axes[node]])
            axis, cut = self.axes[node], self.cuts[node]
            points_by_node[left], points_by_node[right] = (
                subset[subset[:, axis] <= cut],
                subset[subset[:, axis] > cut],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = min(cut, highs[node, axis])
            lows[right, axis] = max(cut, lows[node, axis])
        self.lows, self.highs = lows[self.leaves :], highs[self.leaves :]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.leaves

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point (row) to each leaf bounding box (column)."""
        sq_distances = np.zeros((len(points), self.leaves))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            sq_distances += (
                np.maximum(np.maximum(lows - values, values - highs), 0) ** 2
            )
        return sq_distances


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which leaves average at most ``leaf_size`` points."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()
