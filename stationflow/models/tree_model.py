"""Tree ensembles stored as flat node tables, which are fast to load, score and extend.

MLlib fits the trees, but its models are JVM object graphs that take far longer to deserialize and
ship to executors than to apply, and they cannot be truncated or extended. The models here are
broadcast as a few flat arrays and score one Arrow batch at a time, matching MLlib exactly.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.models import traversal
from stationflow.sources.storage import materialize

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(traversal)

# About 110 MB of arrays per Python worker. Two full forests use a third of this limit.
MAX_BROADCAST_NODES = 4_000_000

# A row goes ``left`` if its ``feature`` is at most ``threshold``. A leaf has both children set to
# -1 and contributes its ``value``. ``gain`` is the split's reduction in squared error.
NODE_SCHEMA = pa.schema(
    dict.fromkeys(["tree", "node", "left", "right", "feature"], pa.int32())
    | dict.fromkeys(["threshold", "value", "gain"], pa.float64())
)


@dataclass(frozen=True)
class Ensemble:
    """The trees for one target. Predicts ``start`` plus the leaf sum, or the mean if averaged."""

    nodes: pa.Table
    start: float = 0.0
    is_averaged: bool = False

    @classmethod
    def of(
        cls, nodes: DataFrame, start: float = 0.0, is_averaged: bool = False
    ) -> "Ensemble":
        """Collect nodes to the driver. Size is bounded by tree count and depth, not data volume."""
        table = nodes.select(NODE_SCHEMA.names).toArrow().cast(NODE_SCHEMA)
        sorted_nodes = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        return cls(sorted_nodes, start, is_averaged)

    @property
    def n_trees(self) -> int:
        """The number of trees, which for a boosted model is the number of boosting rounds."""
        return self.nodes["tree"][-1].as_py() + 1 if len(self.nodes) else 0

    @property
    def baseline(self) -> float:
        """The prediction before any split, approximately the mean of the training target."""
        root_values = self.nodes.filter(pc.equal(self.nodes["node"], 0))["value"]
        total = self.start + math.fsum(root_values.to_pylist())
        return total / self.n_trees if self.is_averaged else total

    def first(self, count: int) -> "Ensemble":
        """Return a copy truncated to the first ``count`` trees."""
        return replace(
            self, nodes=self.nodes.filter(pc.less(self.nodes["tree"], count))
        )

    def followed_by(self, other: "Ensemble") -> "Ensemble":
        """Return a copy with the trees of ``other`` appended."""
        tree_ids = pc.add(other.nodes["tree"], pa.scalar(self.n_trees, pa.int32()))
        new_nodes = other.nodes.set_column(0, "tree", tree_ids)
        return replace(self, nodes=pa.concat_tables([self.nodes, new_nodes]))

    def broadcast(
        self, spark: SparkSession, shard: int = 0, n_shards: int = 1
    ) -> Broadcast:
        """Shard the trees evenly and broadcast one shard's :class:`traversal.NodeArrays` fields."""
        start_tree, stop_tree = (
            self.n_trees * bound // n_shards for bound in (shard, shard + 1)
        )
        start, stop = (
            self.nodes["tree"].to_numpy().searchsorted([start_tree, stop_tree])
        )
        return spark.sparkContext.broadcast(
            tuple(traversal.build_node_arrays(self.nodes[start:stop]))
        )


@dataclass(frozen=True)
class TreeModel:
    """One ensemble per target, with the feature names in feature index order.

    A row with a null or NaN feature gets a null prediction, unless the model was fitted with a
    sentinel for missing values (``unknown``).
    """

    features: Sequence[str]
    ensembles: Mapping[str, Ensemble]
    unknown: float | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<target>_predicted`` to a batch or streaming DataFrame, without a shuffle.

        A model too large to broadcast is applied one shard of trees at a time. For batch input,
        running totals are materialized between shards so that no task holds more than one shard.
        """
        outputs = {
            f"{target}_predicted": ensemble
            for target, ensemble in self.ensembles.items()
        }
        df = df.withColumns(
            {name: F.lit(ensemble.start) for name, ensemble in outputs.items()}
        )
        return self._accumulate(df, outputs, traversal.add_trees, "double")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``<target>_contributions``, each feature's contribution to the prediction.

        Each split attributes the change in mean from parent to chosen child to its feature. The
        contributions plus the ensemble's ``baseline`` therefore sum to the prediction, and they are
        null where the prediction is null. Scales the same way as :meth:`transform`.
        """
        outputs = {
            f"{target}_contributions": ensemble
            for target, ensemble in self.ensembles.items()
        }
        zeros = F.array_repeat(F.lit(0.0), len(self.features))
        df = df.withColumns(dict.fromkeys(outputs, zeros))
        return self._accumulate(
            df, outputs, traversal.add_contributions, "array<double>"
        )

    def importances(self) -> list[tuple[str, str, float]]:
        """Return (target, feature, importance) tuples, with importance as a share of total gain."""
        importances = []
        for target, ensemble in self.ensembles.items():
            sums = (
                ensemble.nodes.group_by("feature")
                .aggregate([("gain", "sum")])
                .to_pydict()
            )
            gains = dict(zip(sums["feature"], sums["gain_sum"], strict=True))
            total_gain = sum(gains.values()) or 1.0
            for index, name in enumerate(self.features):
                importances.append((target, name, gains.get(index, 0) / total_gain))
        return importances

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of all ensembles as one DataFrame with a ``target`` column."""
        tables = [
            ensemble.nodes.append_column(
                "target", pa.repeat(target, len(ensemble.nodes))
            )
            for target, ensemble in self.ensembles.items()
        ]
        return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())

    def _accumulate(
        self,
        df: DataFrame,
        outputs: Mapping[str, Ensemble],
        add_fn: Callable,
        return_type: str,
    ) -> DataFrame:
        """Accumulate each ensemble into its output column with ``add_fn``, in bounded-size shards.

        On the last shard, a forest's total is divided by its tree count to give the mean.
        """
        spark = df.sparkSession
        feature_sql = (
            "double(`{}`)"
            if self.unknown is None
            else f"coalesce(`{{}}`, {self.unknown}D)"
        )

        def add_shard(output_col: str, shard: int) -> Column:
            ensemble = outputs[output_col]
            broadcast_trees = ensemble.broadcast(spark, shard, n_shards)
            divisor = (
                ensemble.n_trees
                if ensemble.is_averaged and shard == n_shards - 1
                else 1
            )

            @F.arrow_udf(return_type)
            def add_trees(acc: pa.Array, *features: pa.Array) -> pa.Array:
                return add_fn(
                    traversal.NodeArrays(*broadcast_trees.value), acc, features, divisor
                )

            return add_trees(
                output_col,
                *(F.expr(feature_sql.format(name)) for name in self.features),
            )

        n_shards = math.ceil(
            sum(len(ensemble.nodes) for ensemble in outputs.values())
            / MAX_BROADCAST_NODES
        )
        for shard in range(n_shards):
            if shard and not df.isStreaming:
                df = materialize(df, "partly-scored")
            df = df.withColumns({name: add_shard(name, shard) for name in outputs})
        return df


def read_mllib_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the nodes of a saved MLlib forest or boosted model into the ``NODE_SCHEMA`` columns.

    Categorical splits use ``left_categories`` instead of a threshold.
    """
    is_categorical = "split.numCategories >= 0"
    return (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID AS tree",
            "id AS node",
            "leftChild AS left",
            "rightChild AS right",
            "split.featureIndex AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "prediction AS value",
            "if(leftChild < 0, 0D, gain * impurityStats[0]) AS gain",
            f"if({is_categorical}, split.leftCategoriesOrThreshold, NULL) AS left_categories",
        )
    )


def compute_staged_rmse(
    df: DataFrame, residual_col: str, features: Sequence[str], new_trees: Ensemble
) -> list[float]:
    """Compute the RMSE left in ``residual_col`` after each of ``new_trees``, in a single pass."""
    broadcast_trees = new_trees.broadcast(df.sparkSession)

    def compute_batch_sse(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for residuals, *columns in (batch.columns for batch in batches):
            sums = traversal.compute_staged_sse(
                traversal.NodeArrays(*broadcast_trees.value), residuals, columns
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"tree": i, "squares": sse, "n_rows": len(residuals)}
                    for i, sse in enumerate(sums)
                ]
            )

    numeric_df = df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in (residual_col, *features))
    )
    sse_df = numeric_df.mapInArrow(
        compute_batch_sse, "tree long, squares double, n_rows long"
    )
    rmse_df = sse_df.groupBy("tree").agg(F.expr("sqrt(sum(squares) / sum(n_rows))"))
    return [rmse for _, rmse in sorted(rmse_df.collect())]
