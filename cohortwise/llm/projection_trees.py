"""A forest of random-projection trees (Dasgupta and Freund, 2008), stored as two arrays."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cohortwise.llm.arrays import offsets_to_segment_ids


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _grow_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split nodes level by level at the median projection on a line through two of their points."""
    normals = [np.empty((0, sample.shape[1]))]
    offsets = [np.empty(0)]
    for level in range(depth):
        child_bounds = np.arange(2 ** (level + 1) + 1) * len(sample) // 2 ** (level + 1)
        bounds = child_bounds[::2]
        midpoints = child_bounds[1::2]
        endpoints = rng.integers(bounds[:-1], bounds[1:], (2, 2**level))
        directions = sample[endpoints[0]] - sample[endpoints[1]]
        is_degenerate = np.linalg.norm(directions, axis=1) == 0
        directions[is_degenerate] = rng.normal(size=directions[is_degenerate].shape)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node_ids = offsets_to_segment_ids(bounds)
        projections = _row_dot_products(sample, directions[node_ids])
        order = np.lexsort((projections, node_ids))
        sample = sample[order]
        projections = projections[order]
        normals.append(directions)
        offsets.append((projections[midpoints - 1] + projections[midpoints]) / 2)
    return np.concatenate(normals), np.concatenate(offsets)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of splitting hyperplanes. Node i has children 2i + 1 and 2i + 2.

    Leaves are numbered consecutively across the forest, in tree order.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Build the deepest trees that keep at least ``leaf_size`` sample points per leaf."""
        depth = max(1, len(sample) // leaf_size).bit_length() - 1
        rng = np.random.default_rng(seed)
        normals, offsets = zip(*(_grow_tree(sample, depth, rng) for _ in range(trees)))
        return cls(np.stack(normals), np.stack(offsets))

    @property
    def trees(self) -> int:
        """The number of trees."""
        return self.normals.shape[0]

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.normals.shape[2]

    @property
    def leaves(self) -> int:
        """The total number of leaves across all trees."""
        return self.offsets.size + self.trees

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector (row) in each tree (column)."""
        num_splits = self.offsets.shape[1]
        leaves = np.empty((len(vectors), self.trees), np.int32)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(num_splits.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (_row_dot_products(vectors, normals[node]) > offsets[node])
                )
            leaves[:, tree] = tree * (num_splits + 1) + node - num_splits
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of squared distances from the query to the hyperplanes crossed
        to reach it.
        """
        num_splits = self.offsets.shape[1]
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_splits:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (num_splits + 1) + node - num_splits
