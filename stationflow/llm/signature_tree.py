"""Task-local Jaccard similarity join by dual traversal of signature trees (Mamoulis et al. 2003).

Each leaf represents a set, with one bit for each token it shares with another set. An internal node
holds the OR of its children's bitmaps and the range of their sizes. The bits two nodes share give
an upper bound on the overlap of any two sets below them. At the leaves, the bound is exact.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from stationflow.llm.arrays import row_indices, run_offsets
from stationflow.llm.words import Hashes

_FAN_OUT = 4
_BITMAP_WORDS_PER_STEP = 1 << 20


class Level(NamedTuple):
    """The nodes of one tree level. ``most_bits`` is the maximum popcount of a node's leaves."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> "Level":
        """Aggregate these nodes into their parent level."""
        starts = np.arange(0, len(self.smallest), _FAN_OUT)
        reductions = zip(
            (np.bitwise_or, np.minimum, np.maximum, np.maximum), self, strict=True
        )
        return Level(*(ufunc.reduceat(field, starts) for ufunc, field in reductions))


class Links(NamedTuple):
    """Pairs of similar sets as row indices, with the intersection size of each pair."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def find_similar_sets(
    sets: Hashes, is_left: np.ndarray, percent: int
) -> Iterator[Links]:
    """Yield batches of left-right set pairs with a Jaccard similarity of at least ``percent``.

    If all sets are on the left side, this is a self-join. All sets must be non-empty.
    """
    if not is_left.any():
        return
    # Similar sets tend to share their minimum hash, so sorting by it groups them under one node.
    order = np.lexsort((sets.sizes, sets.values[sets.offsets[:-1]]))
    lefts = order[is_left[order]]
    rights = order[~is_left[order]]
    leaves = _leaves(sets)
    left_tree = _build_tree(leaves, lefts)
    right_tree, rights = (
        (_build_tree(leaves, rights), rights) if len(rights) else (left_tree, lefts)
    )
    for left, right, overlap in _traverse_trees(left_tree, right_tree, percent):
        yield Links(lefts[left], rights[right], overlap)


def find_component_roots(n_rows: int, batches: Iterable[Links]) -> np.ndarray:
    """Return the lowest row index in each row's connected component."""
    roots = np.arange(n_rows)
    for left, right, _ in batches:
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _leaves(sets: Hashes) -> Level:
    _, token_indices, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[token_indices] > 1
    n_words = np.count_nonzero(counts > 1) // 64 + 1
    word, bit = np.divmod(np.cumsum(counts > 1)[token_indices[is_shared]], 64)
    flat_indices = row_indices(sets.offsets)[is_shared] * n_words + word
    starts = run_offsets(flat_indices)[:-1]
    bitmaps = np.zeros((len(sets.sizes), n_words), np.uint64)
    bitmaps.flat[flat_indices[starts]] = np.bitwise_or.reduceat(
        1 << bit.astype(np.uint64), starts
    )
    return Level(bitmaps, sets.sizes, sets.sizes, _count_bits(bitmaps))


def _build_tree(leaves: Level, rows: np.ndarray) -> list[Level]:
    """Build levels bottom-up from the selected leaves, to the height of a tree over all leaves."""
    levels = [Level(*(field[rows] for field in leaves))]
    while _FAN_OUT ** (len(levels) - 1) < len(leaves.smallest):
        levels.append(levels[-1].parents())
    return levels


def _traverse_trees(
    left_tree: list[Level], right_tree: list[Level], percent: int
) -> Iterator[Links]:
    """Traverse both trees depth-first in bounded batches of node pairs."""
    batch_size = max(_BITMAP_WORDS_PER_STEP // left_tree[0].bitmaps.shape[1], 1)
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    stack = [(len(left_tree), np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left, right = stack.pop()
        lefts = left_tree[height - 1]
        rights = right_tree[height - 1]
        left = (left[:, None] * _FAN_OUT + left_child).ravel()
        right = (right[:, None] * _FAN_OUT + right_child).ravel()
        is_valid_pair = (left < len(lefts.smallest)) & (right < len(rights.smallest))
        if left_tree is right_tree:
            is_valid_pair &= left <= right if height > 1 else left < right
        left = left[is_valid_pair]
        right = right[is_valid_pair]
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            candidates = _prune(lefts, rights, left[batch], right[batch], percent)
            if height == 1:
                yield candidates
            else:
                stack.append((height - 1, candidates.left, candidates.right))


def _prune(
    lefts: Level, rights: Level, left: np.ndarray, right: np.ndarray, percent: int
) -> Links:
    """Return the node pairs that may contain similar sets, with an upper bound on their overlap."""
    size_mask = 100 * lefts.largest[left] >= percent * rights.smallest[right]
    size_mask &= 100 * rights.largest[right] >= percent * lefts.smallest[left]
    left, right = left[size_mask], right[size_mask]
    overlap = np.minimum(lefts.most_bits[left], rights.most_bits[right])
    overlap = np.minimum(
        overlap, _count_bits(lefts.bitmaps[left] & rights.bitmaps[right])
    )
    min_union = lefts.smallest[left] + rights.smallest[right] - overlap
    is_candidate = 100 * overlap >= percent * min_union
    return Links(left[is_candidate], right[is_candidate], overlap[is_candidate])


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
