"""Jobs that build feature tables and training datasets from the ground and satellite archives."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow.operators import anomalies, datasets, fusion
from stationflow.operators.datasets import DEFAULT_PREPARATION_CONFIG, Recipe
from stationflow.operators.features import add_features
from stationflow.operators.splits import (
    SPLITS,
    label_splits,
    filter_splits,
    summarize_splits,
)
from stationflow.schemas import IRRADIANCE, PER_STATION, POOLED
from stationflow.sources import inputs
from stationflow.sources.observed import materialize_with_metrics
from stationflow.sources.storage import scratch_scope
from stationflow.sources.tables import Workspace

# Use a separate table per pooling mode so that their features cannot be mixed up.
FEATURE_TABLES = {POOLED: "features", PER_STATION: "features_per_station"}


def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
) -> DataFrame:
    """Build and write the pooled, fused table with cyclic, lag and rolling features.

    Lags are row-based, not time-based. The first N rows of each station are dropped, where N is
    the maximum lag.
    """
    return store_from_archives(Workspace.at(spark, output_dir), data_dir, recipe).drop(
        "split"
    )


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lag and rolling features without imputation.

    Gaps produce nulls, and no future data leaks into the features.
    """
    return datasets.build_raw_history(*inputs.readings(spark, data_dir)).drop(
        *IRRADIANCE
    )


def training_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
) -> DataFrame:
    """Repair and fuse the sources, add features and split by date, with all stations pooled."""
    return prepare(
        Workspace.at(spark, output_dir), *inputs.readings(spark, data_dir), recipe
    )


def training_dataset_per_station(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
) -> DataFrame:
    """Build the training set for a dispersed network, processing each station independently."""
    workspace = Workspace.at(spark, output_dir)
    return prepare(workspace, *inputs.readings(spark, data_dir), recipe, PER_STATION)


def split_summary(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_PREPARATION_CONFIG
) -> DataFrame:
    """Return size, share, date range and shape for the pooled train, validation and test splits."""
    archives = inputs.readings(spark, data_dir)
    return summarize_splits(datasets.build_training_set(*archives, POOLED, recipe))


def preparation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the last preparation run's per-sensor imputation and anomalous timestamp counts.

    If no ``output_dir`` is given, the pooled sources are aligned first to collect these metrics.
    """
    workspace = Workspace.at(spark, output_dir)
    if not output_dir:
        with scratch_scope():
            _align_and_report(
                workspace,
                *inputs.readings(spark, data_dir),
                DEFAULT_PREPARATION_CONFIG,
                POOLED,
            )
    anomaly_count = workspace.read("reports/anomalies").scalar()
    return workspace.read("reports/imputation").withColumn(
        "anomalous_times", anomaly_count
    )


@scratch_scope()
def prepare(
    workspace: Workspace,
    ground: DataFrame,
    satellite: DataFrame,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
    pool: Sequence[str] = POOLED,
) -> DataFrame:
    """Write the feature table and its splits, report per-step metrics, and return the splits."""
    aligned = _align_and_report(workspace, ground, satellite, recipe, pool)
    features = add_features(fusion.fill_remaining_gaps(aligned, pool), recipe.history)
    dataset = filter_splits(store_features(workspace, features, recipe, pool), *SPLITS)
    workspace.report_figures("splits", summarize_splits(dataset))
    return dataset


@scratch_scope()
def store_from_archives(
    workspace: Workspace,
    data_dir: str,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
    pool: Sequence[str] = POOLED,
    last_split: str | None = None,
) -> DataFrame:
    """Build features from ``data_dir`` and write them with :func:`store_features`, without reports.

    If only the current job uses the table, set ``last_split`` to the last split that job reads to
    skip later data.
    """
    archives = inputs.readings(workspace.spark, data_dir)
    features = datasets.build_feature_table(*archives, pool, recipe, last_split)
    return store_features(workspace, features, recipe, pool)


def store_features(
    workspace: Workspace,
    features: DataFrame,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
    pool: Sequence[str] = POOLED,
) -> DataFrame:
    """Write the full feature table, including rows after the cutoff, partitioned by split.

    The ``split=train``, ``split=validation`` and ``split=test`` partitions hold features and
    targets, keyed by station and timestamp. ``split=after_cutoff`` holds the remaining rows. One
    write produces both the feature table and the splits, so the largest table is not stored twice.
    Each write gets a new version ID (``edition``), which models trained on the table record.
    """
    table_name = FEATURE_TABLES[tuple(pool)]
    stored = workspace.write(
        table_name, label_splits(features, recipe.split), partition_by=["split"]
    )
    metadata = {"recipe": recipe.to_json(), "schema": stored.schema.toDDL()}
    workspace.describe(table_name, edition=uuid.uuid4().hex, **metadata)
    return stored


def edition(workspace: Workspace) -> str:
    """Return the unique version ID of the stored pooled feature table."""
    return _description(workspace, POOLED)["edition"]


def load_preparation_config(
    workspace: Workspace, pool: Sequence[str] = POOLED
) -> Recipe:
    """Load the configuration used to build the stored feature table."""
    return Recipe.from_json(_description(workspace, pool)["recipe"])


def load_features(workspace: Workspace, pool: Sequence[str] = POOLED) -> DataFrame:
    """Load the feature table, raising an error with its name if it is missing or incomplete."""
    schema = StructType.fromDDL(_description(workspace, pool)["schema"])
    return workspace.read(FEATURE_TABLES[tuple(pool)], schema)


def load_or_build_features(
    workspace: Workspace,
    output_dir: str | None,
    data_dir: str,
    last_split: str | None = None,
) -> DataFrame:
    """Load the pooled feature table from ``output_dir`` if given; otherwise build it."""
    if output_dir:
        return load_features(workspace)
    return store_from_archives(workspace, data_dir, last_split=last_split)


def load_splits(workspace: Workspace, pool: Sequence[str] = POOLED) -> DataFrame:
    """Return the rows from :func:`load_features` that precede the cutoff."""
    return filter_splits(load_features(workspace, pool), *SPLITS)


def rebuild_splits(
    workspace: Workspace,
    data_dir: str,
    pool: Sequence[str] = POOLED,
    recipe: Recipe = DEFAULT_PREPARATION_CONFIG,
    last_split: str | None = None,
) -> DataFrame:
    """Rebuild, write and return the splits from ``data_dir``, up to ``last_split`` if given."""
    return filter_splits(
        store_from_archives(workspace, data_dir, recipe, pool, last_split), *SPLITS
    )


def _align_and_report(
    workspace: Workspace,
    ground: DataFrame,
    satellite: DataFrame,
    recipe: Recipe,
    pool: Sequence[str],
) -> DataFrame:
    """Align the sources and report anomaly and imputation counts observed during the two writes."""
    summaries = anomalies.build_timeline(satellite, pool, recipe.anomaly)
    anomaly_count = anomalies.anomalous_times(pool)
    timeline, anomaly_metrics = materialize_with_metrics(
        summaries, "timeline", [anomaly_count]
    )
    workspace.report_figures("anomalies", anomaly_metrics)
    joined = fusion.align_with_timeline(ground, timeline, pool)
    aligned, imputation_metrics = materialize_with_metrics(
        joined, "aligned", fusion.imputation_counts()
    )
    workspace.report_figures(
        "imputation", fusion.unpivot_imputation_counts(imputation_metrics)
    )
    return aligned


def _description(workspace: Workspace, pool: Sequence[str]) -> dict[str, str]:
    table_name = FEATURE_TABLES[tuple(pool)]
    return workspace.description(table_name, f"the table '{table_name}'")
