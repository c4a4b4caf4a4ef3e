"""A forest of random-projection trees over one shard of vectors (Dasgupta and Freund 2008).

Each tree level has one random direction, and each node splits its vectors at their median
projection. A query is therefore projected once per tree and level, however many leaves it visits.
"""

import heapq
import io
import math
from typing import NamedTuple

import numpy as np

from stationflow.llm.arrays import sizes_to_offsets, indices_within_rows, row_indices


class Forest(NamedTuple):
    """Projection trees over deduplicated ``vectors``, each mapped to a sorted list of ``ids``.

    ``directions`` is indexed by tree and level, and ``thresholds`` by tree and node, where node
    ``n`` has children ``2n`` and ``2n + 1``. ``members`` holds each tree's vector indices in leaf
    order.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> "Forest":
        """Build a forest over the distinct rows. Duplicate vectors share one entry per tree."""
        vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
        vector_indices, ids = np.unique([vector_indices, ids], axis=1)
        depth = max(math.ceil(math.log2(len(vectors) / leaf_size)), 0)
        directions = np.random.default_rng(seed).normal(
            size=(n_trees, depth, vectors.shape[1])
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = zip(
            *(split_at_medians(levels @ vectors.T) for levels in directions),
            strict=True
        )
        id_offsets = sizes_to_offsets(np.bincount(vector_indices))
        return cls(vectors, ids, id_offsets, directions, *map(np.array, splits))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "Forest":
        """Deserialize a forest written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        """Serialize all arrays into a single NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def candidates(
        self, query: np.ndarray, k: int, slack: float, radius: float = math.inf
    ) -> tuple[np.ndarray, float]:
        """Return candidate indices for the ``k`` nearest neighbors and the updated search radius.

        All trees share one priority queue. A branch's cost is the sum of the squared margins of the
        splits the query must cross to reach it. A vector within the radius is about
        ``radius / sqrt(dimensions)`` away along any direction, so the search stops once all margins
        exceed ``slack`` times that. The radius shrinks as closer vectors are found.
        """
        if slack == math.inf:
            return np.arange(len(self.vectors)), radius
        projections = (self.directions @ query).tolist()
        (n_trees, n_leaves), n_vectors = self.thresholds.shape, len(self.vectors)
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        is_visited = np.zeros(n_vectors, bool)
        top_k_distances = np.full(k, math.inf)

        def should_continue() -> bool:
            return bool(queue) and math.sqrt(queue[0][0] * len(query)) <= slack * radius

        def visit_next_leaf() -> np.ndarray:
            cost, tree, node = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            start, stop = (
                (node - n_leaves + end) * n_vectors // n_leaves for end in (0, 1)
            )
            return self.members[tree, start:stop]

        while should_continue():
            members = np.concatenate(
                [visit_next_leaf() for _ in range(n_trees) if should_continue()]
            )
            new_indices = np.unique(members[~is_visited[members]])
            is_visited[new_indices] = True
            distances = np.linalg.norm(self.vectors[new_indices] - query, axis=1)
            top_k_distances = np.sort(np.append(top_k_distances, distances))[:k]
            radius = min(radius, top_k_distances[-1])
        return np.flatnonzero(is_visited), radius

    def rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the ``k`` nearest ``rows``, breaking ties by id."""
        distances = np.linalg.norm(self.vectors[rows] - query, axis=1)
        if len(rows) > k:
            is_top_k = distances <= np.partition(distances, k - 1)[k - 1]
            rows = rows[is_top_k]
            distances = distances[is_top_k]
        starts = self.id_offsets[rows]
        offsets = sizes_to_offsets(np.minimum(self.id_offsets[rows + 1] - starts, k))
        ids = self.ids[starts[row_indices(offsets)] + indices_within_rows(offsets)]
        distances = distances[row_indices(offsets)]
        top_k = np.lexsort((ids, distances))[:k]
        return ids[top_k], distances[top_k]


def split_at_medians(projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute one tree's thresholds and members from the vectors' per-level projections."""
    n_vectors = projections.shape[1]
    thresholds = [np.zeros(1)]
    members = np.arange(n_vectors, dtype=np.int32)
    for level, projection in enumerate(projections):
        boundaries = np.arange(2 ** (level + 1) + 1) * n_vectors // 2 ** (level + 1)
        members = members[
            np.lexsort((projection[members], row_indices(boundaries[::2])))
        ]
        midpoints = boundaries[1::2]
        thresholds.append(
            (projection[members[midpoints - 1]] + projection[members[midpoints]]) / 2
        )
    return np.concatenate(thresholds), members
