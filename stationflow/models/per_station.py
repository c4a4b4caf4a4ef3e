"""Fit a separate forest for each station and target in a single job.

Each tree samples from all of its station's training rows. The data is hourly, so task memory is
bounded by the date range: about 13 MB for five years. The models are a DataFrame with one row per
tree: save it like any other table, and filter by ``station`` and ``target`` to load one forest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stationflow.models import small_trees
from stationflow.operators.features import MODEL_FEATURES
from stationflow.schemas import KEY, TARGETS

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_trees)

_TREES_SCHEMA = """
    station string, target string, n_train long, feature_names array<string>,
    features array<long>, thresholds array<double>, values array<double>
"""
_PREDICTIONS_SCHEMA = """
    station string, ts timestamp_ntz, target string, n_train long, actual double, predicted double
"""


@dataclass(frozen=True)
class StationForestConfig:
    """Hyperparameters shared by all per-station forests."""

    trees: int = 12
    depth: int = 6
    seed: int = 42


DEFAULT_STATION_FOREST_CONFIG = StationForestConfig()


def fit_per_station(
    train: DataFrame,
    config: StationForestConfig = DEFAULT_STATION_FOREST_CONFIG,
    targets: Sequence[str] = TARGETS,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Fit each station's forests on that station's rows only, and return one row per tree."""
    features, n_trees, depth, seed = (
        list(features),
        config.trees,
        config.depth,
        config.seed,
    )

    def fit_station(key: tuple, station_pdf: pd.DataFrame) -> pd.DataFrame:
        station_pdf = station_pdf.sort_values("ts")
        x = station_pdf[features].to_numpy()
        return pd.DataFrame(
            (key[0], target, len(station_pdf), features, *tree)
            for target in targets
            for tree in small_trees.grow_trees(
                x, station_pdf[target].to_numpy(), n_trees, depth, seed
            )
        )

    return (
        train.selectExpr(*KEY, *targets, *features)
        .groupBy("station")
        .applyInPandas(fit_station, _TREES_SCHEMA)
    )


def predict_per_station(trees_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return ``n_train``, ``actual`` and ``predicted`` per row and target for trained stations."""

    def predict_station(
        station_pdf: pd.DataFrame, trees_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        predictions = []
        for (target, n_train), forest in trees_pdf.groupby(["target", "n_train"]):
            x = station_pdf[list(forest["feature_names"].iloc[0])].to_numpy()
            tree_rows = forest[list(small_trees.Tree._fields)].itertuples(index=False)
            predicted = sum(
                small_trees.Tree(*tree).predict(x) for tree in tree_rows
            ) / len(forest)
            predictions.append(
                station_pdf[list(KEY)].assign(
                    target=target,
                    n_train=n_train,
                    actual=station_pdf.get(target),
                    predicted=predicted,
                )
            )
        return pd.concat(predictions) if predictions else pd.DataFrame()

    cogrouped = df.groupBy("station").cogroup(trees_df.groupBy("station"))
    return cogrouped.applyInPandas(predict_station, _PREDICTIONS_SCHEMA)
