"""Random-projection trees for point sets that fit in a single task's memory."""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np


@dataclass
class Forest:
    """Balanced random-projection trees over distinct points, each mapped to one or more ids.

    Nodes at the same level of a tree share a random direction, and each splits its points at their
    median projection. Node 1 is the root, and node n has children 2n and 2n + 1. ``members`` holds
    each tree's point indices in leaf order.
    """

    ids: np.ndarray
    point_of_id: np.ndarray
    points: np.ndarray
    directions: np.ndarray
    cuts: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf_size: int,
        seed: list[int],
    ) -> "Forest":
        """Build a forest from vectors sorted by id, with at most ``leaf_size`` points per leaf."""
        points, point_of_id = np.unique(vectors, axis=0, return_inverse=True)
        n_points, dimensions = points.shape
        depth = ((n_points - 1) // max(leaf_size, 2)).bit_length()
        directions = np.random.default_rng(seed).standard_normal(
            (trees, depth, dimensions)
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((trees, 1 << depth))
        members = np.empty((trees, n_points), np.min_scalar_type(n_points))
        for tree in range(trees):
            order = np.arange(n_points)
            for level, projections in enumerate(directions[tree] @ points.T):
                bounds = np.arange((2 << level) + 1) * n_points // (2 << level)
                node = np.repeat(np.arange(1 << level), np.diff(bounds[::2]))
                order = order[np.lexsort((projections[order], node))]
                left_max = projections[order[bounds[1::2] - 1]]
                right_min = projections[order[bounds[1::2]]]
                splits[tree, 1 << level : 2 << level] = (left_max + right_min) / 2
            members[tree] = order
        return cls(ids, point_of_id.ravel(), points, directions, splits, members)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialize a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the arrays in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @property
    def depth(self) -> int:
        """The number of splits from the root to each leaf."""
        return self.directions.shape[1]

    def leaves(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Yield ``(cost, tree, leaf)`` by ascending cost, using one priority queue for all trees.

        A leaf's cost is the sum of squared margins of the splits that separate it from the query.
        """
        projections = (self.directions @ query).tolist()
        first_leaf = 1 << self.depth
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            splits = self._cut_lists[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - splits[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield cost, tree, node - first_leaf

    def search(
        self, query: np.ndarray, search_points: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids in the lowest-cost leaves and their float64 distances, nearest first."""
        candidates = []
        for _, tree, leaf in self.leaves(query):
            candidates.append(
                self.members[tree, self._borders[leaf] : self._borders[leaf + 1]]
            )
            search_points -= len(candidates[-1])
            if search_points <= 0:
                break
        is_candidate = np.zeros(len(self.points), bool)
        is_candidate[np.concatenate(candidates)] = True
        rows = np.flatnonzero(is_candidate[self.point_of_id])
        offsets = np.subtract(
            self.points[self.point_of_id[rows]], query, dtype=np.float64
        )
        distances = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        order = np.argsort(distances, kind="stable")
        return self.ids[rows[order]], distances[order]

    @cached_property
    def _cut_lists(self) -> list[list[float]]:
        return self.cuts.tolist()

    @cached_property
    def _borders(self) -> list[int]:
        n_leaves = 1 << self.depth
        return [leaf * len(self.points) // n_leaves for leaf in range(n_leaves + 1)]
