"""Fit random forests with MLlib, and save, load and apply any model.

A model adds ``<target>_predicted`` to any DataFrame that contains its features. It is saved as a
node table (:mod:`tree_model`) along with the feature names and order, so scoring never depends on
the input column order. The directory of a forest fitted by MLlib is also a valid MLlib pipeline.
Large tables are fitted by :mod:`binned` instead.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.models import binned
from stationflow.models.tree_model import (
    NODE_SCHEMA,
    Ensemble,
    TreeModel,
    read_mllib_nodes,
)
from stationflow.operators.features import MODEL_FEATURES
from stationflow.operators.reshape import unpivot_groups, union_all
from stationflow.schemas import KEY, TARGETS
from stationflow.sources import storage
from stationflow.sources.tables import Workspace

MAX_CONCURRENT_FITS = 8

# Every task shuffles full histograms, which dominates its runtime below this row count.
_MIN_ROWS_PER_TASK = 6000

# Small tables are fitted in a few tasks; large tables use about one file's worth of rows per task.
_FEW_TASKS, _SEVERAL_TASKS = 4, 8
_ROWS_PER_LARGE_TASK = 250_000

# Replaces null features. It is lower than any reading, so a single split can isolate it.
_MISSING_VALUE_SENTINEL = -1e9


class NoTrainingRowsError(ValueError):
    """Raised when there are no rows to train or validate a model on."""


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Rows are bootstrapped and splits minimize squared error."""

    trees: int = 100
    max_depth: int = 12
    features_per_split: str = "all"
    max_bins: int = 32
    seed: int = 42

    @property
    def bins_per_level(self) -> int:
        """The maximum number of histogram bins a task sends per feature and tree level."""
        return 2**self.max_depth // 2 * self.max_bins

    def n_offered(self, n_features: int) -> int:
        """Resolve ``features_per_split`` to a candidate feature count using MLlib's rules."""
        strategy = self.features_per_split.lower()
        subset_sizes = {
            "all": n_features,
            "auto": n_features / (3 if self.trees > 1 else 1),
            "onethird": n_features / 3,
            "sqrt": math.sqrt(n_features),
            "log2": max(math.log2(n_features), 1),
        }
        count = subset_sizes.get(strategy) or (
            int(strategy) if strategy.isdigit() else float(strategy) * n_features
        )
        return min(math.ceil(count), n_features)


# The production configuration, and a lighter one for experiments.
FULL_FOREST = Forest()
LIGHTWEIGHT_FOREST = Forest(trees=12, max_depth=8, features_per_split="onethird")


def fit_forest(
    train: DataFrame,
    config: Forest = FULL_FOREST,
    targets: Sequence[str] = TARGETS,
    features: Sequence[str] = MODEL_FEATURES,
) -> PipelineModel | TreeModel:
    """Fit one forest per target, using all rows where that target is not null."""
    if binned.should_use_binned_fit(train, config.max_bins):
        return _fit_large_forest(train, config, targets, features)
    assembler = build_feature_assembler(features)

    def fit_target(target: str):
        return RandomForestRegressor(
            labelCol=target,
            predictionCol=f"{target}_predicted",
            numTrees=config.trees,
            maxDepth=config.max_depth,
            featureSubsetStrategy=config.features_per_split,
            maxBins=config.max_bins,
            seed=config.seed,
        ).fit(assembled_df.filter(F.isnotnull(target)))

    prepared_df = prepare_training_data(
        train, assembler, targets, bins_per_task=config.bins_per_level
    )
    with storage.cached(prepared_df) as assembled_df:
        return PipelineModel(
            [assembler, *run_concurrently(train.sparkSession, fit_target, targets)]
        )


def fit_forest_with_nulls(
    train: DataFrame, config: Forest, features: Sequence[str]
) -> PipelineModel | TreeModel:
    """Fit a forest that imputes null features with a sentinel during training and prediction."""
    fill_exprs = {
        f"{name}_filled": f"coalesce({name}, {_MISSING_VALUE_SENTINEL}D)"
        for name in features
    }
    columns = ", ".join(f"{expr} AS {name}" for name, expr in fill_exprs.items())
    imputer = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
    forest = fit_forest(imputer.transform(train), config, features=list(fill_exprs))
    if isinstance(forest, TreeModel):
        return TreeModel(list(features), forest.ensembles, _MISSING_VALUE_SENTINEL)
    return PipelineModel([imputer, *forest.stages])


def build_feature_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles the unscaled features into a vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def prepare_training_data(
    df: DataFrame,
    assembler: VectorAssembler,
    targets: Sequence[str],
    min_rows_per_task: int = _MIN_ROWS_PER_TASK,
    bins_per_task: int = 0,
) -> DataFrame:
    """Return the feature vector and targets. Each target needs at least one non-null value.

    MLlib samples bootstraps and bin edges per partition. Partitioning and sort order are therefore
    derived only from the data, making fits reproducible across file layouts and clusters. Beyond
    the first few tasks, each should process more rows than it sends histogram bins.
    """
    n_rows = _min_labeled_count(df, targets)
    min_tasks = max(min(_FEW_TASKS, n_rows // min_rows_per_task), 1)
    max_tasks = max(_SEVERAL_TASKS, n_rows // _ROWS_PER_LARGE_TASK)
    n_tasks = max(
        min(n_rows // max(min_rows_per_task, bins_per_task), max_tasks), min_tasks
    )
    row_hash = F.xxhash64(*assembler.getInputCols()).alias("draw")
    assembled_df = assembler.transform(df).select(row_hash, "features", *targets)
    partitioned_df = assembled_df.repartition(n_tasks, "draw")
    # Rows with similar targets reach the same nodes, improving cache locality for large histograms.
    sort_cols = [*targets, "draw"] if bins_per_task else ["draw", *targets]
    return partitioned_df.sortWithinPartitions(sort_cols).drop("draw")


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run independent fits in a thread pool to overlap planning with cluster execution."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def predict(model: PipelineModel | TreeModel, df: DataFrame) -> DataFrame:
    """Add the model's unclipped predictions to a batch or streaming DataFrame."""
    return model.transform(df).drop("features")


def unpivot_predictions(
    scored_df: DataFrame,
    keep: Sequence[str | Column] = KEY,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Unpivot to one row per input row and ``target``, with ``actual`` and ``predicted`` values."""
    return unpivot_groups(
        scored_df,
        "target",
        targets,
        keep,
        actual=F.col,
        predicted=lambda target: F.col(f"{target}_predicted"),
    )


def build_null_predictions(df: DataFrame) -> DataFrame:
    """Return the actuals with null predictions, in the schema of :func:`unpivot_predictions`."""
    null_predictions = {
        f"{target}_predicted": F.lit(None).cast("double") for target in TARGETS
    }
    return unpivot_predictions(df.withColumns(null_predictions))


def save_model(
    workspace: Workspace, name: str, model: PipelineModel | TreeModel, **metadata
) -> None:
    """Save a model and its training metadata, overwriting any previous version."""
    if isinstance(model, TreeModel):
        nodes_df = model.node_table(workspace.spark).coalesce(1)
    else:
        model, nodes_df = _save_forest(
            workspace.spark, model, workspace.path("models", name)
        )
    workspace.write(_node_table_name(name), nodes_df)
    ensemble_params = {
        target: [ensemble.start, ensemble.is_averaged]
        for target, ensemble in model.ensembles.items()
    }
    model_params = {
        "features": list(model.features),
        "ensembles": ensemble_params,
        "unknown": model.unknown,
    }
    workspace.describe(_node_table_name(name), **model_params, **metadata)


def load_model(
    workspace: Workspace, name: str, table_version: str | None = None
) -> TreeModel:
    """Load a saved model, optionally checking that it was trained on ``table_version``.

    Raises an error naming the model if it is missing, partially written or stale.
    """
    metadata = load_model_metadata(workspace, name)
    if table_version and metadata.get("edition") != table_version:
        raise storage.MissingInputError(
            f"The model '{name}' in {workspace.root} was fitted on other features; train it again"
        )
    nodes_df = workspace.read(_node_table_name(name))
    ensemble_params = metadata["ensembles"]

    def load_ensemble(target: str) -> tuple[str, Ensemble]:
        return target, Ensemble.of(
            nodes_df.filter(F.col("target") == target), *ensemble_params[target]
        )

    ensembles = dict(run_concurrently(workspace.spark, load_ensemble, ensemble_params))
    return TreeModel(metadata["features"], ensembles, metadata["unknown"])


def load_model_metadata(workspace: Workspace, name: str) -> dict:
    """Load a saved model's metadata. Raises an error naming the model if it is missing."""
    return workspace.description(_node_table_name(name), f"the model '{name}'")


def _fit_large_forest(
    train: DataFrame, config: Forest, targets: Sequence[str], features: Sequence[str]
) -> TreeModel:
    _min_labeled_count(train, targets)
    forests = binned.fit_forests(
        train,
        targets,
        features,
        n_trees=config.trees,
        n_offered=config.n_offered(len(features)),
        max_depth=config.max_depth,
        max_bins=config.max_bins,
        seed=config.seed,
    )
    return TreeModel(list(features), forests)


def _min_labeled_count(df: DataFrame, targets: Sequence[str]) -> int:
    """Return the smallest non-null count across targets, raising an error if it is zero."""
    n_rows = min(df.agg(*map(F.count, targets)).first())
    if not n_rows:
        raise NoTrainingRowsError(
            f"There are no rows to learn {', '.join(targets)} from"
        )
    return n_rows


def _node_table_name(name: str) -> str:
    return f"models/{name}/nodes"


def _save_forest(
    spark: SparkSession, model: PipelineModel, path: str
) -> tuple[TreeModel, DataFrame]:
    """Save the pipeline and return a metadata-only model and a DataFrame of the saved nodes."""
    model.write().overwrite().save(path)
    has_imputer = isinstance(model.stages[0], SQLTransformer)
    assembler, *forests = model.stages[has_imputer:]
    features = assembler.getInputCols()
    model_stub = TreeModel(
        (
            [name.removesuffix("_filled") for name in features]
            if has_imputer
            else features
        ),
        {
            forest.getLabelCol(): Ensemble(NODE_SCHEMA.empty_table(), is_averaged=True)
            for forest in forests
        },
        _MISSING_VALUE_SENTINEL if has_imputer else None,
    )
    nodes_df = union_all(
        read_mllib_nodes(spark, f"{path}/stages/*_{forest.uid}").withColumn(
            "target", F.lit(target)
        )
        for target, forest in zip(model_stub.ensembles, forests, strict=True)
    )
    return model_stub, nodes_df.select(*NODE_SCHEMA.names, "target")
