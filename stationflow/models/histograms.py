"""Executor-side routines for :mod:`binned`: row packing, histogram building and split finding."""

import gc
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCKS = "bins binary, labels binary, draws binary"
SUMS = "tree long, node long, filled binary, counts binary, sums binary"
SPLITS = "tree long, node long, slot long, bin long, gain double, mean double, low double, high double"

# Lookup table from a 16-bit hash to a Poisson(1) bootstrap weight.
_CHANCES = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_TIMES_TAKEN = _CHANCES.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)

# Up to this depth, a bytewise comparison of every row at every node is faster than node lookups.
_SWEPT_LEVELS = 6

# GC freeze threshold: a task leaves far fewer objects than this, and a library import far more.
_MANY_OBJECTS = 20_000


class BinnedRows(NamedTuple):
    """A batch of rows: bin indices by feature, labels by target, and hashes for bootstrapping."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class PartialTree(NamedTuple):
    """A tree for target index ``label``, grown to ``depth``. Its last nodes form the frontier.

    Frontier nodes can still be split, and each has a row of candidate features in ``offered``.
    Bins above ``last_left`` go to node ``left + 1``, and leaves point to themselves.
    Bootstrapping is disabled when ``seed`` is None.
    """

    label: int
    seed: int | None
    depth: int
    offered: np.ndarray
    feature: np.ndarray
    last_left: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def bin_batch(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> BinnedRows:
    """Bin a batch whose columns are the features, the targets and the row hash, in that order."""
    *columns, hashes = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    bins = np.empty((len(edges), len(hashes)), np.uint8)
    for i, feature_edges in enumerate(edges):
        if not np.isfinite(columns[i]).all():
            raise ValueError(
                f"The feature {batch.schema.names[i]} is null or not finite"
            )
        bins[i] = feature_edges.searchsorted(columns[i])
    # Offset the hashes of duplicate rows so that the bootstrap samples them independently.
    order = hashes.argsort()
    duplicate_rank = np.empty_like(hashes)
    duplicate_rank[order] = np.arange(len(hashes)) - hashes[order].searchsorted(
        hashes[order]
    )
    return BinnedRows(bins, np.array(columns[len(edges) :]), hashes + duplicate_rank)


def pack(rows: BinnedRows) -> pa.RecordBatch:
    """Serialize binned rows into a single block."""
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in rows._asdict().items()}
    )


def unpack_blocks(
    blocks: Iterable[Sequence[bytes]], n_rows: int
) -> Iterable[BinnedRows]:
    """Deserialize blocks into batches of about ``n_rows`` rows."""
    pending = []
    for bins, labels, hashes in blocks:
        hashes = np.frombuffer(hashes, np.uint64)
        bins = np.frombuffer(bins, np.uint8).reshape(-1, len(hashes))
        pending.append((bins, np.frombuffer(labels).reshape(-1, len(hashes)), hashes))
        if sum(len(block_hashes) for *_, block_hashes in pending) >= n_rows:
            yield BinnedRows(*map(np.hstack, zip(*pending, strict=True)))
            pending = []
    if pending:
        yield BinnedRows(*map(np.hstack, zip(*pending, strict=True)))


def buffers(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterable[list[pa.Buffer]]:
    """Yield each row's binary values as zero-copy buffers."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield [value.as_buffer() for value in row]


def update_residuals(
    bins: np.ndarray, residuals: np.ndarray, trees: Iterable[PartialTree]
) -> np.ndarray:
    """Return the residuals after subtracting the trees' predictions."""
    for tree in trees:
        residuals = residuals - tree.value.take(_assign_nodes(tree, bins))
    return residuals


def compute_staged_sse(
    bins: np.ndarray, residuals: np.ndarray, trees: Iterable[PartialTree]
) -> np.ndarray:
    """Return the row count followed by the sum of squared residuals after each tree."""
    sums = [len(residuals)]
    for tree in trees:
        residuals = update_residuals(bins, residuals, [tree])
        sums.append(np.square(residuals).sum())
    return np.array(sums)


def build_histograms(
    trees: Sequence[PartialTree], parts: Iterable[BinnedRows], n_bins: int
) -> list[np.ndarray]:
    """Aggregate weighted counts and label sums by tree, frontier node, candidate feature and bin.

    Counts and sums are the real and imaginary parts of a complex number, so one add updates both.
    """
    tree_histograms = [
        np.zeros((*tree.offered.T.shape, n_bins), complex) for tree in trees
    ]
    for rows in parts:
        for tree, sums in zip(trees, tree_histograms, strict=True):
            _accumulate_rows(sums, tree, rows)
    return [_reshape_by_node(sums) for sums in tree_histograms]


def build_residual_histograms(
    tree: PartialTree,
    nodes: np.ndarray,
    prior_trees: Sequence[PartialTree],
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Like :func:`build_histograms`, for the residuals in ``nodes`` after applying ``prior_trees``.

    ``shape`` is ``(n_features, n_bins)``. Rows in other nodes are skipped.
    """
    _freeze_gc()
    sums = np.zeros((shape[0], len(nodes), shape[1]), complex)
    is_selected = np.bincount(nodes, minlength=len(tree.left)) > 0
    node_offsets = (is_selected.cumsum() - 1) * shape[1]
    for bins, residuals in parts:
        if not tree.depth:
            _accumulate_feature_pairs(
                sums[:, 0],
                bins,
                1 + 1j * update_residuals(bins, residuals, prior_trees),
            )
            continue
        node_ids = _assign_nodes(tree, bins)
        row_idx = np.flatnonzero(is_selected.take(node_ids))
        bins = bins.take(row_idx, axis=1)
        offsets = node_offsets.take(node_ids.take(row_idx))
        increments = 1 + 1j * update_residuals(
            bins, residuals.take(row_idx), prior_trees
        )
        for feature_sums, feature_bins in zip(sums, bins, strict=True):
            np.add.at(feature_sums.ravel(), offsets + feature_bins, increments)
    return _reshape_by_node(sums)


def pack_histograms(tree: int, node: int, sums: np.ndarray) -> pa.RecordBatch:
    """Serialize histograms from ``node`` on as ``SUMS``, omitting empty bins (common at depth)."""
    counts, label_sums = sums.swapaxes(0, 1)
    is_nonempty = counts > 0
    sparse_arrays = (
        np.packbits(is_nonempty),
        counts[is_nonempty].astype(np.uint32),
        label_sums[is_nonempty],
    )
    values = [[tree], [node], *([array.tobytes()] for array in sparse_arrays)]
    return pa.record_batch(values, ["tree", "node", "filled", "counts", "sums"])


def compute_bootstrap_weights(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Return each row's bootstrap weight for ``seed``, independent of partitioning."""
    mixed = (hashes ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return _TIMES_TAKEN.take((mixed >> np.uint64(48)).view(np.int64))


def find_best_splits(parts: pa.Table, n_nodes: int, shape: tuple[int, int]) -> pa.Table:
    """Merge a node group's partial ``SUMS`` and return ``SPLITS``. ``shape`` is (features, bins)."""
    sums = np.zeros((2, n_nodes * shape[0] * shape[1]))
    for bitmap, counts, label_sums in buffers(
        [parts.select(["filled", "counts", "sums"])]
    ):
        bin_idx = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        sums[0, bin_idx] += np.frombuffer(counts, np.uint32)
        sums[1, bin_idx] += np.frombuffer(label_sums)
    node_histograms = sums.reshape(2, n_nodes, *shape).swapaxes(0, 1)
    return choose_splits(
        node_histograms, parts["tree"][0].as_py(), parts["node"][0].as_py()
    )


def choose_splits(sums: np.ndarray, tree: int = 0, first_node: int = 0) -> pa.Table:
    """Return each node's best split as a ``SPLITS`` table, given fully merged histograms.

    ``low`` and ``high`` are the label means up to and above ``bin``. Zero ``gain`` means no split.
    """
    n_left, sum_left = sums.cumsum(3)[..., :-1].swapaxes(0, 1)
    n_right, sum_right = sums[..., ::-1].cumsum(3)[..., -2::-1].swapaxes(0, 1)
    n_rows = np.maximum(n_left + n_right, 1)
    mean_left = sum_left / np.maximum(n_left, 1)
    mean_right = sum_right / np.maximum(n_right, 1)
    gain = n_left * n_right / n_rows * (mean_right - mean_left) ** 2
    nodes = np.arange(len(sums))
    best = nodes, *np.divmod(gain.reshape(len(sums), -1).argmax(1), gain.shape[2])
    is_rounding_error = np.isclose(
        mean_left[best], mean_right[best], rtol=1e-11, atol=0
    )
    return pa.table(
        {
            "tree": np.full(len(sums), tree),
            "node": nodes + first_node,
            "slot": best[1],
            "bin": best[2],
            "gain": np.where(is_rounding_error, 0, gain[best]),
            "mean": (sum_left[best] + sum_right[best]) / n_rows[best],
            "low": mean_left[best],
            "high": mean_right[best],
        }
    )


def _freeze_gc() -> None:
    """Exempt imported objects from PySpark's per-task GC, which can cost as much as a pass."""
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()


def _accumulate_rows(sums: np.ndarray, tree: PartialTree, rows: BinnedRows) -> None:
    n_candidates, n_frontier, n_bins = sums.shape
    labels = rows.labels[tree.label]
    weights = ~np.isnan(labels)
    if tree.seed is not None:
        weights = weights * compute_bootstrap_weights(rows.draws, tree.seed)
    row_idx = np.flatnonzero(weights > 0)
    node_idx = _assign_nodes(tree, rows.bins, row_idx) - (len(tree.left) - n_frontier)
    row_idx = row_idx[node_idx >= 0]
    node_idx = node_idx[node_idx >= 0]
    increments = (1 + 1j * labels.take(row_idx)) * weights.take(row_idx)
    offsets = node_idx * n_bins
    for slot, features in enumerate(tree.offered.T):
        if n_candidates < len(rows.bins):
            bins = rows.bins.take((features * len(labels)).take(node_idx) + row_idx)
        else:
            bins = rows.bins[slot].take(row_idx)
        np.add.at(sums[slot].ravel(), offsets + bins, increments)


def _accumulate_feature_pairs(
    sums: np.ndarray, bins: np.ndarray, increments: np.ndarray
) -> None:
    """Update one node's histograms two features at a time, as marginals of a joint histogram."""
    n_bins = sums.shape[1]
    for slot in range(1, len(bins), 2):
        joint = np.zeros((n_bins, n_bins), complex)
        np.add.at(
            joint.ravel(),
            bins[slot - 1].astype(np.uint16) * n_bins + bins[slot],
            increments,
        )
        sums[slot - 1 : slot + 1] += joint.sum(1), joint.sum(0)
    if len(bins) % 2:
        np.add.at(sums[-1], bins[-1], increments)


def _reshape_by_node(sums: np.ndarray) -> np.ndarray:
    return sums.view(float).reshape(*sums.shape, 2).transpose(1, 3, 0, 2)


def _assign_nodes(
    tree: PartialTree, bins: np.ndarray, row_idx: np.ndarray | None = None
) -> np.ndarray:
    n_rows = bins.shape[1]
    node_ids = np.broadcast_to(_descend_levels(tree, bins, 0, _SWEPT_LEVELS), n_rows)
    node_ids = (node_ids if row_idx is None else node_ids[row_idx]).astype(int)
    if tree.depth > _SWEPT_LEVELS:
        row_offsets = np.arange(n_rows) if row_idx is None else row_idx
        feature_offsets = tree.feature * n_rows
        for _ in range(tree.depth - _SWEPT_LEVELS):
            goes_right = bins.take(
                feature_offsets.take(node_ids) + row_offsets
            ) > tree.last_left.take(node_ids)
            node_ids = tree.left.take(node_ids) + goes_right
    return node_ids


def _descend_levels(
    tree: PartialTree, bins: np.ndarray, node: int, n_levels: int
) -> np.ndarray:
    """Return the node each row reaches after descending up to ``n_levels`` from ``node``."""
    left = int(tree.left[node])
    if not n_levels or left == node:
        return np.uint8(node)
    left_ids = _descend_levels(tree, bins, left, n_levels - 1)
    right_ids = _descend_levels(tree, bins, left + 1, n_levels - 1)
    node_ids = (bins[tree.feature[node]] > tree.last_left[node]).view(np.uint8)
    node_ids *= left_ids ^ right_ids
    node_ids ^= left_ids
    return node_ids
