"""Route vectors to *cells*, the leaves of the top levels shared by an index's projection trees.

Rows are partitioned by cell, so a query only needs to scan the cells within its search radius.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Along a random direction, a point at distance r in d dimensions lies about r / sqrt(d) away. A
# query probes both sides of every split within three times that distance, which misses about one
# neighbor in a thousand.
_DEVIATIONS = 3.0
_SEED = 1


def project(embeddings: pa.Array, depth: int) -> np.ndarray:
    """Project vectors onto each level's direction, using separate directions per dimensionality."""
    dims = embeddings.value_lengths().to_numpy()
    projections = np.zeros((len(embeddings), depth))
    for dim in np.unique(dims):
        directions = np.random.default_rng(_SEED).normal(size=(depth, dim))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        vectors = embeddings.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
        projections[dims == dim] = vectors @ directions.T
    return projections


class Router(NamedTuple):
    """Split ``thresholds`` by node. The root is 1, and ``n`` has children ``2n`` and ``2n+1``."""

    thresholds: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits on the path from the root to a cell."""
        return len(self.thresholds).bit_length() - 1

    def cells_near(
        self, embeddings: pa.Array, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted row indices and the cells that may hold points within each row's radius."""
        projections = project(embeddings, self.depth)
        max_margins = (
            _DEVIATIONS * radii / np.sqrt(embeddings.value_lengths().to_numpy())
        )
        rows = np.arange(len(embeddings))
        nodes = np.ones(len(embeddings), np.int64)
        for level in range(self.depth):
            margins = projections[rows, level] - self.thresholds[nodes]
            mask = np.column_stack(
                [margins <= max_margins[rows], margins > -max_margins[rows]]
            )
            selected, side = np.nonzero(mask)
            rows = rows[selected]
            nodes = 2 * nodes[selected] + side
        return rows, nodes

    def cells_of(self, embeddings: pa.Array) -> np.ndarray:
        """Return the cell that contains each vector."""
        return self.cells_near(embeddings, np.zeros(len(embeddings)))[1]

    def above(self, cell: int) -> np.ndarray:
        """Return a cell's ancestors, from its parent up to the root."""
        return cell >> np.arange(1, self.depth + 1)
