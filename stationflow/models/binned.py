"""Histogram-based random forests and gradient-boosted trees for tables too large for MLlib.

MLlib shuffles and caches several hundred bytes per row and target. This module stores one byte per
feature per row, shared across a forest's targets. The algorithm is the same: each tree level takes
one pass over the data, in which tasks aggregate labels by node, feature and bin, and each node
picks the split that most reduces squared error. Only histograms are transferred during a pass.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.models import histograms
from stationflow.models.histograms import PartialTree
from stationflow.models.tree_model import NODE_SCHEMA, Ensemble
from stationflow.operators.reshape import union_all
from stationflow.sources.storage import cached

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

# Up to this row count, MLlib's data copies across all concurrent fits stay within a few GB.
MAX_MLLIB_ROWS = 1_000_000

# MLlib copies the data for each block of boosting rounds, so rows * rounds is capped too.
_MAX_MLLIB_ROW_ROUNDS = 10_000_000

# Sample size for bin edges, matching MLlib. The trees themselves are trained on every row.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# Each task processes about 120 MB of rows, in batches that fit in the CPU cache.
_ROWS_PER_TASK, _ROWS_PER_STEP = 2_000_000, 50_000

# A task holds at most about 150 MB of histograms and reads enough rows to amortize sending them.
_BINS_PER_TASK, _ROWS_PER_BIN = 10_000_000, 32

# Histograms are merged in groups of nodes. A single group from few partitions skips the shuffle.
_NODES_PER_GROUP, _FEW_SHARES = 32, 64

# Below this row count, task startup costs more than processing one level of one tree.
_MIN_ROWS_PER_TASK = 400_000

# Each pass reapplies the latest rounds to the residuals until enough accumulate for a new cache.
# Caches build on the previous one, but periodically restart from the base RDD to truncate lineage.
_ROUNDS_PER_CACHE, _CACHES_PER_LINEAGE = 8, 16

_NO_SPLIT = np.iinfo(np.uint8).max
_FLOAT_MAX = float(np.finfo(float).max)


@dataclass(frozen=True)
class _BinnedTable:
    """Blocks of binned rows, with the bin edges of each feature."""

    blocks: DataFrame
    edges: list[np.ndarray]
    n_rows: int

    @property
    def n_bins(self) -> int:
        """The maximum number of bins across features."""
        return max(2, *(len(feature_edges) + 1 for feature_edges in self.edges))


def should_use_binned_fit(train: DataFrame, max_bins: int, n_rounds: int = 1) -> bool:
    """Check if the data is too large for MLlib (on any cluster) and bin indices fit in a byte."""
    max_rows = min(MAX_MLLIB_ROWS, _MAX_MLLIB_ROW_ROUNDS // max(n_rounds, 1))
    return max_bins <= _NO_SPLIT + 1 and train.count() > max_rows


def fit_forests(
    train: DataFrame,
    targets: Sequence[str],
    features: Sequence[str],
    *,
    n_trees: int,
    n_offered: int,
    max_depth: int,
    max_bins: int,
    seed: int,
) -> dict[str, Ensemble]:
    """Fit one forest per target, bootstrapping each tree from all rows labeled for that target.

    Each node considers its own random subset of ``n_offered`` candidate features.
    """
    seeds = np.random.default_rng(seed % 2**64).integers(2**63, size=n_trees).tolist()
    tree_specs = [
        (label, tree_seed) for label in range(len(targets)) for tree_seed in seeds
    ]
    roots = [_init_tree(label, tree_seed) for label, tree_seed in tree_specs]
    rngs = [np.random.default_rng(tree_seed) for _, tree_seed in tree_specs]
    table = _build_binned_table(train, targets, features, max_bins)
    with cached(table.blocks) as blocks:
        blocks.count()
        trees = _grow_trees(table, roots, rngs, n_offered, max_depth)
    return {
        target: Ensemble(
            _to_node_table([t for t in trees if t.label == label], table),
            is_averaged=True,
        )
        for label, target in enumerate(targets)
    }


class Booster:
    """Gradient boosting of a residual on all rows and features, with leaves scaled by ``rate``.

    Training and validation data are binned once and cached on the executors until :meth:`close`.
    They are stored as RDDs because query planning would dominate over thousands of passes.
    """

    def __init__(
        self,
        train: DataFrame,
        validation: DataFrame | None,
        residual_col: str,
        features: Sequence[str],
        *,
        rate: float,
        max_depth: int,
        max_bins: int,
    ) -> None:
        self._table = _build_binned_table(train, [residual_col], features, max_bins)
        self._rate = rate
        self._max_depth = max_depth
        self._latest = []
        self._train = _Residuals(self._table)
        self._validation = None
        if validation is not None:
            df = validation.select(*map(_clamp_to_finite, features), residual_col)
            blocks = _pack_binned_blocks(
                _select_numeric_columns(df, [residual_col], features), self._table.edges
            )
            self._validation = _Residuals(
                _BinnedTable(blocks, self._table.edges, df.count())
            )

    def fit(self, n_rounds: int) -> tuple[Ensemble, list[float]]:
        """Fit ``n_rounds`` more trees and return them with the validation RMSE after each."""
        trees = [self._next_tree() for _ in range(n_rounds)]
        rmse = []
        if validation := self._validation:
            sums = validation.parts.map(
                lambda batch: histograms.compute_staged_sse(*batch, trees)
            ).sum()
            rmse = np.sqrt(sums[1:] / sums[0]).tolist()
            validation.release(keep=1)
            validation.take_off(trees)
        return Ensemble(_to_node_table(trees, self._table)), rmse

    def close(self) -> None:
        """Unpersist the training and validation data."""
        for residuals in filter(None, (self._train, self._validation)):
            residuals.release()

    def _next_tree(self) -> PartialTree:
        if len(self._latest) >= _ROUNDS_PER_CACHE:
            self._train.take_off(self._latest)
            self._latest = []
        tree = _grow_round(
            self._table, self._train.parts, self._latest, self._max_depth
        )
        self._train.release(keep=1)
        # Match MLlib, which computes gains on the gradient (twice the residual).
        self._latest.append(
            tree._replace(value=tree.value * self._rate, gain=tree.gain * 4)
        )
        return self._latest[-1]


class _Residuals:
    """Tracks a table's bins and current residuals in ``parts``, a lazily cached RDD."""

    def __init__(self, table: _BinnedTable) -> None:
        self._first = _partition_residuals(table)
        self._trees = []
        self._caches = []
        self._n_caches = 0
        self.take_off([])

    def take_off(self, trees: Sequence[PartialTree]) -> None:
        """Subtract the new trees' predictions from the residuals and persist the result."""
        self._trees += trees
        if self._n_caches % _CACHES_PER_LINEAGE:
            self.parts = _subtract_predictions(self.parts, trees)
        else:
            self.parts = _subtract_predictions(self._first, self._trees)
        self._caches.append(self.parts.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._n_caches += 1

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` cached RDDs."""
        while len(self._caches) > keep:
            self._caches.pop(0).unpersist()


def _build_binned_table(
    train: DataFrame, targets: Sequence[str], features: Sequence[str], max_bins: int
) -> _BinnedTable:
    df = _select_numeric_columns(train, targets, features)
    n_rows = train.count()
    edges = _compute_bin_edges(df, features, n_rows, max_bins)
    return _BinnedTable(_pack_binned_blocks(df, edges), edges, n_rows)


def _select_numeric_columns(
    df: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> DataFrame:
    numeric_cols = [F.col(name).cast("double") for name in (*features, *targets)]
    return df.select(*numeric_cols, F.xxhash64("*").alias("draw"))


def _clamp_to_finite(feature: str) -> Column:
    """Clamp a feature to finite values without changing split outcomes. Nulls and NaNs go left."""
    without_nan = F.nanvl(F.col(feature).cast("double"), F.lit(-_FLOAT_MAX))
    return F.least(
        F.greatest(without_nan, F.lit(-_FLOAT_MAX)), F.lit(_FLOAT_MAX)
    ).alias(feature)


def _pack_binned_blocks(df: DataFrame, edges: Sequence[np.ndarray]) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            histograms.pack(histograms.bin_batch(batch, edges))
            for batch in batches
            if len(batch)
        )

    return df.mapInArrow(pack_batches, histograms.BLOCKS)


def _compute_bin_edges(
    df: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
) -> list[np.ndarray]:
    """Compute approximate quantile bin edges at the midpoints between sampled values.

    Duplicate rows are sampled together, so the sample grows until it has enough distinct rows.
    """
    sample_size = max(_BIN_EDGE_SAMPLE_ROWS, n_bins**2)
    modulus = max(n_rows // sample_size, 1)
    while True:
        sampled_df = df.filter(F.col("draw") % modulus == 0)
        sample = sampled_df.groupBy(*features, "draw").agg(F.count("*")).toArrow()
        if modulus == 1 or 4 * len(sample) >= sample_size:
            break
        modulus = max(modulus // 4, 1)
    edges = []
    quantiles = np.arange(1, n_bins) / n_bins
    for name in features:
        values, inverse = np.unique(sample[name].to_numpy(), return_inverse=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > n_bins:
            cum_counts = np.bincount(inverse, sample.columns[-1].to_numpy()).cumsum()
            split_idx = np.unique(
                cum_counts[:-2].searchsorted(cum_counts[-1] * quantiles)
            )
        edges.append((values[split_idx] + values[split_idx + 1]) / 2)
    return edges


def _partition_residuals(table: _BinnedTable) -> RDD:
    """Return an evenly partitioned RDD of (bins, residuals) batches, without missing residuals."""
    parallelism = table.blocks.sparkSession.sparkContext.defaultParallelism
    batch_size = 2 * _ROWS_PER_STEP
    min_partitions = min(parallelism, table.n_rows // _MIN_ROWS_PER_TASK)
    n_partitions = max(round(table.n_rows / _ROWS_PER_TASK), min_partitions, 2)

    def unpack_residuals(blocks: Iterable[Sequence[bytes]]) -> Iterator[tuple]:
        for bins, (residuals,), _ in histograms.unpack_blocks(blocks, batch_size):
            is_valid = ~np.isnan(residuals)
            yield bins.compress(is_valid, axis=1), residuals[is_valid]

    return table.blocks.repartition(n_partitions).rdd.mapPartitions(unpack_residuals)


def _subtract_predictions(rdd: RDD, trees: Sequence[PartialTree]) -> RDD:
    broadcast_trees = rdd.context.broadcast([tuple(tree) for tree in trees])

    def update_batch(batch: tuple) -> tuple:
        return batch[0], histograms.update_residuals(
            *batch, map(PartialTree._make, broadcast_trees.value)
        )

    return rdd.map(update_batch)


def _grow_round(
    table: _BinnedTable, rdd: RDD, prior_trees: Sequence[PartialTree], max_depth: int
) -> PartialTree:
    """Grow one tree, one level per pass, on the residuals after applying ``prior_trees``.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is the
    difference from the parent.
    """
    shape = len(table.edges), table.n_bins

    def aggregate_histograms(tree: PartialTree, nodes: np.ndarray) -> np.ndarray:
        partials = rdd.mapPartitions(
            lambda batches: [
                histograms.build_residual_histograms(
                    tree, nodes, prior_trees, batches, shape
                )
            ]
        )
        if len(nodes) * rdd.getNumPartitions() <= _NODES_PER_GROUP * _FEW_SHARES:
            return sum(partials.collect())
        return partials.treeReduce(np.add)

    tree = _init_tree(0, None)
    sums = aggregate_histograms(tree, np.arange(1))
    while True:
        splits = histograms.choose_splits(sums)
        all_features = np.tile(np.arange(shape[0]), (len(sums), 1))
        tree = _apply_splits(tree._replace(offered=all_features), splits, max_depth)
        if tree.depth >= max_depth or not len(tree.offered):
            return tree
        parents = np.flatnonzero(splits["gain"].to_numpy() > 0)
        slots, split_bins = (
            splits[name].to_numpy()[parents] for name in ("slot", "bin")
        )
        pair_idx = np.arange(len(parents))
        cum_counts = sums[parents, 0, slots].cumsum(1)
        smaller_idx = 2 * pair_idx + (
            2 * cum_counts[pair_idx, split_bins] > cum_counts[:, -1]
        )
        sums = sums[parents.repeat(2)]
        sums[smaller_idx] = aggregate_histograms(
            tree, len(tree.left) - len(sums) + smaller_idx
        )
        sums[smaller_idx ^ 1] -= sums[smaller_idx]
        # Subtraction can leave rounding errors in empty bins.
        sums[:, 1] *= sums[:, 0] > 0


def _init_tree(label: int, seed: int | None) -> PartialTree:
    zero = np.zeros(1, int)
    no_split = np.full(1, _NO_SPLIT, np.uint8)
    return PartialTree(
        label, seed, 0, np.empty((1, 0)), zero, no_split, zero, np.zeros(1), np.zeros(1)
    )


def _grow_trees(
    table: _BinnedTable,
    roots: Sequence[PartialTree],
    rngs: Sequence[np.random.Generator],
    n_offered: int,
    max_depth: int,
) -> list[PartialTree]:
    """Grow all trees together, one level per pass."""
    trees = list(roots)
    for _ in range(max(max_depth, 1)):
        active_trees = {}
        for tree_id, tree in enumerate(trees):
            if n_frontier := len(tree.offered):
                feature_order = (
                    rngs[tree_id].random((n_frontier, len(table.edges))).argsort()
                )
                active_trees[tree_id] = tree._replace(
                    offered=np.sort(feature_order[:, :n_offered])
                )
        if not active_trees:
            break
        splits = _find_best_splits(table, active_trees)
        offset = 0
        for tree_id, tree in active_trees.items():
            trees[tree_id] = _apply_splits(
                tree, splits.slice(offset, len(tree.offered)), max_depth
            )
            offset += len(tree.offered)
    return trees


def _find_best_splits(table: _BinnedTable, trees: dict[int, PartialTree]) -> pa.Table:
    """Return the best split for each frontier node, ordered by tree and node.

    Each row partition emits its own histograms, so larger histograms use fewer row partitions
    and the work is parallelized across trees instead.
    """
    tree_items = list(trees.items())
    parallelism = table.blocks.sparkSession.sparkContext.defaultParallelism
    n_bins = table.n_bins
    frontier_sizes = {tree_id: len(tree.offered) for tree_id, tree in tree_items}
    shape = tree_items[0][1].offered.shape[1], n_bins
    max_hist_size = max(frontier_sizes.values()) * math.prod(shape)
    rows_per_partition = max(_ROWS_PER_TASK, _ROWS_PER_BIN * max_hist_size)
    # Use at least two partitions: Spark runs a union of single-partition inputs as one task.
    n_partitions = max(
        math.ceil(table.n_rows / rows_per_partition),
        math.ceil(parallelism / len(trees)),
        2,
    )
    n_tree_groups = math.ceil(
        max(2 * parallelism / n_partitions, len(trees) * max_hist_size / _BINS_PER_TASK)
    )
    n_tree_groups = min(n_tree_groups, len(trees))
    batch_size = max(_ROWS_PER_STEP, 4 * n_bins * max(frontier_sizes.values()))

    def build_partial_histograms(
        tree_group: list[tuple[int, PartialTree]],
    ) -> DataFrame:
        tree_ids, group_trees = zip(*tree_group, strict=True)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            binned_batches = histograms.unpack_blocks(
                histograms.buffers(batches), batch_size
            )
            tree_histograms = histograms.build_histograms(
                group_trees, binned_batches, n_bins
            )
            for tree_id, sums in zip(tree_ids, tree_histograms, strict=True):
                for node in range(0, len(sums), _NODES_PER_GROUP):
                    yield histograms.pack_histograms(
                        tree_id, node, sums[node : node + _NODES_PER_GROUP]
                    )

        return table.blocks.coalesce(n_partitions).mapInArrow(
            aggregate_partition, histograms.SUMS
        )

    def find_group_splits(partials: pa.Table) -> pa.Table:
        n_remaining = (
            frontier_sizes[partials["tree"][0].as_py()] - partials["node"][0].as_py()
        )
        return histograms.find_best_splits(
            partials, min(n_remaining, _NODES_PER_GROUP), shape
        )

    partials_df = union_all(
        build_partial_histograms(tree_items[i::n_tree_groups])
        for i in range(n_tree_groups)
    )
    n_node_groups = sum(
        math.ceil(len(tree.offered) / _NODES_PER_GROUP) for tree in trees.values()
    )
    if n_node_groups == 1 and n_partitions <= _FEW_SHARES:
        return find_group_splits(partials_df.toArrow())
    splits = (
        partials_df.groupBy("tree", "node")
        .applyInArrow(find_group_splits, histograms.SPLITS)
        .toArrow()
    )
    return splits.sort_by([("tree", "ascending"), ("node", "ascending")])


def _apply_splits(tree: PartialTree, splits: pa.Table, max_depth: int) -> PartialTree:
    """Return the tree with two children added to each frontier node that has positive gain."""
    best = {name: splits[name].to_numpy() for name in splits.column_names}
    split_idx = np.flatnonzero((best["gain"] > 0) & (tree.depth < max_depth))
    frontier_start = len(tree.left) - len(splits)
    n_children = 2 * len(split_idx)
    parents = frontier_start + split_idx
    children = len(tree.left) + np.arange(n_children)
    child_means = np.column_stack([best["low"], best["high"]])[split_idx].ravel()
    new_tree = tree._replace(
        depth=tree.depth + 1,
        offered=np.empty((n_children, 0)),
        feature=np.pad(tree.feature, (0, n_children)),
        last_left=np.pad(tree.last_left, (0, n_children), constant_values=_NO_SPLIT),
        left=np.append(tree.left, children),
        value=np.concatenate([tree.value[:frontier_start], best["mean"], child_means]),
        gain=np.pad(tree.gain, (0, n_children)),
    )
    new_tree.feature[parents] = tree.offered[split_idx, best["slot"][split_idx]]
    new_tree.last_left[parents], new_tree.gain[parents] = (
        best["bin"][split_idx],
        best["gain"][split_idx],
    )
    new_tree.left[parents] = children[::2]
    return new_tree


def _to_node_table(trees: Sequence[PartialTree], table: _BinnedTable) -> pa.Table:
    """Convert trees to a ``NODE_SCHEMA`` table, replacing bin indices with thresholds."""
    thresholds = np.array(
        [np.pad(edges, (0, _NO_SPLIT + 1 - len(edges))) for edges in table.edges]
    )
    node_tables = []
    for tree_id, tree in enumerate(trees):
        node_ids, is_split = np.arange(len(tree.left)), tree.gain > 0
        index_cols = (
            np.where(is_split, idx, -1)
            for idx in (tree.left, tree.left + 1, tree.feature)
        )
        value_cols = thresholds[tree.feature, tree.last_left], tree.value, tree.gain
        node_tables.append(
            pa.table(
                [np.full(len(node_ids), tree_id), node_ids, *index_cols, *value_cols],
                NODE_SCHEMA.names,
            )
        )
    return pa.concat_tables(node_tables).cast(NODE_SCHEMA).combine_chunks()
