"""Vectorized traversal of fitted trees for a batch of rows within a task, one level at a time."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Small enough that a chunk's features stay in the CPU cache while all trees are evaluated.
_ROWS_PER_STEP = 2500


class NodeArrays(NamedTuple):
    """The nodes of multiple trees as flat arrays, with the roots first.

    A right child is stored directly after the ``left`` child, so descending a level takes one
    addition. A leaf is its own left child and has an infinite ``threshold``.
    """

    n_trees: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray


def build_node_arrays(nodes: pa.Table) -> NodeArrays:
    """Convert a node table to flat arrays. It must be sorted by ``tree``, then ``node``."""
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    roots = np.flatnonzero(columns["node"] == 0)
    splits = np.flatnonzero(columns["left"] >= 0)
    tree_offsets = splits - columns["node"][splits]
    children = np.column_stack(
        [tree_offsets + columns[side][splits] for side in ("left", "right")]
    )
    order = np.concatenate([roots, children.ravel()])

    is_split = columns["left"][order] >= 0
    left = np.where(
        is_split, len(roots) + 2 * splits.searchsorted(order), np.arange(len(order))
    )
    depth, level = 0, np.arange(len(roots))
    while len(level := level[is_split[level]]):
        depth = depth + 1
        level = np.concatenate([left[level], left[level] + 1])
    feature = np.where(is_split, columns["feature"][order], 0)
    threshold = np.where(is_split, columns["threshold"][order], np.inf)
    return NodeArrays(
        len(roots), depth, feature, threshold, left, columns["value"][order]
    )


def add_trees(
    nodes: NodeArrays, totals: pa.Array, features: Sequence[pa.Array], divisor: int = 1
) -> pa.Array:
    """Add each tree's leaf value to each row's total, in tree order, then divide by ``divisor``.

    Rows with a null or NaN input return null.
    """
    sums = totals.to_numpy(zero_copy_only=False).copy()
    matrix = _to_feature_matrix(features)
    for start in range(0, len(matrix), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        for leaf_values in _iter_leaf_values(nodes, matrix[chunk]):
            sums[chunk] += leaf_values
    return pa.array(sums / divisor, mask=np.isnan(sums) | np.isnan(matrix).any(axis=1))


def add_contributions(
    nodes: NodeArrays, totals: pa.Array, features: Sequence[pa.Array], divisor: int = 1
) -> pa.Array:
    """Add the change in node value at each split to the row's total for the split feature.

    The sums are divided by ``divisor``. Rows with null totals or a null or NaN feature return null.
    """
    matrix = _to_feature_matrix(features)
    is_valid = totals.is_valid().to_numpy(zero_copy_only=False) & ~np.isnan(matrix).any(
        axis=1
    )
    matrix = matrix[is_valid]
    sums = totals.filter(is_valid).flatten().to_numpy().reshape(matrix.shape).copy()
    for start in range(0, len(matrix), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        sums[chunk] += _contributions(nodes, matrix[chunk])
    offsets = pa.array(np.append(0, is_valid.cumsum()) * len(features), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, sums.ravel() / divisor, mask=pa.array(~is_valid)
    )


def aggregate_contributions(
    contributions: pa.Array, n_features: int, groups: Sequence[Sequence[int]]
) -> pa.Array:
    """Return each row's contribution ``sums`` per feature group, and its top feature.

    ``leader`` is the first feature with the largest absolute contribution, and ``share`` is its
    signed contribution. Both are null if that contribution is 0. Null rows return null.
    """
    is_valid = contributions.is_valid().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(is_valid), n_features))
    matrix[is_valid] = contributions.flatten().to_numpy().reshape(-1, n_features)
    zeros = np.zeros(len(matrix))
    row_indices = np.arange(len(matrix))
    sums = np.column_stack(
        [sum((matrix[:, index] for index in group), zeros) for group in groups]
    )
    offsets = pa.array(np.arange(len(matrix) + 1) * len(groups), pa.int32())
    top_feature = np.abs(matrix).argmax(axis=1)
    top_contribution = matrix[row_indices, top_feature]
    fields = {
        "sums": pa.ListArray.from_arrays(offsets, sums.ravel()),
        "leader": pa.array(top_feature, pa.int32(), mask=top_contribution == 0),
        "share": pa.array(top_contribution, mask=top_contribution == 0),
    }
    return pa.StructArray.from_arrays(
        [*fields.values()], [*fields], mask=pa.array(~is_valid)
    )


def compute_staged_sse(
    nodes: NodeArrays, residuals: pa.Array, features: Sequence[pa.Array]
) -> list:
    """Return the sum of squared residuals after subtracting each successive tree's predictions."""
    current_residuals = residuals.to_numpy()
    staged_sse = []
    for leaf_values in _iter_leaf_values(nodes, _to_feature_matrix(features)):
        current_residuals = current_residuals - leaf_values
        staged_sse.append(np.square(current_residuals).sum())
    return staged_sse


def _to_feature_matrix(features: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [values.to_numpy(zero_copy_only=False) for values in features]
    )


def _iter_leaf_values(nodes: NodeArrays, matrix: np.ndarray) -> Iterator[np.ndarray]:
    flat = matrix.ravel()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    for root in range(nodes.n_trees):
        node = np.full(len(matrix), root)
        for _ in range(nodes.depth):
            goes_right = flat.take(
                row_offsets + nodes.feature.take(node)
            ) > nodes.threshold.take(node)
            node = nodes.left.take(node) + goes_right
        yield nodes.value.take(node)


def _contributions(nodes: NodeArrays, matrix: np.ndarray) -> np.ndarray:
    flat = matrix.ravel()
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    sums = np.zeros(matrix.size)
    for root in range(nodes.n_trees):
        node = np.full(len(matrix), root)
        value = nodes.value[root]
        for _ in range(nodes.depth):
            feature_offsets = row_offsets + nodes.feature.take(node)
            node = nodes.left.take(node) + (
                flat.take(feature_offsets) > nodes.threshold.take(node)
            )
            value, parent_value = nodes.value.take(node), value
            np.add.at(sums, feature_offsets, value - parent_value)
    return sums.reshape(matrix.shape)
