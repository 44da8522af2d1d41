"""Vectorized union-find, used within a task to reduce the edges it finds to one per node."""

import numpy as np


class DisjointSets:
    """Union-find over `range(size)`. `root` maps each element to the smallest element in its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of `left[i]` and `right[i]` for every `i`."""
        while (roots_differ := self.root[left] != self.root[right]).any():
            left = self.root[left[roots_differ]]
            right = self.root[right[roots_differ]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents
