"""Forecasting jobs. Unlike these, the main models estimate irradiance from same-hour weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.models.ensembles import (
    LIGHTWEIGHT_FOREST,
    unpivot_predictions,
    fit_forest_with_nulls,
    fit_forest,
    predict,
)
from stationflow.models.rollout import roll_out
from stationflow.operators.datasets import build_raw_history
from stationflow.operators.features import CYCLIC_FEATURES, HISTORY, add_cyclic_features
from stationflow.operators.splits import filter_splits
from stationflow.plans.preparation import rebuild_splits, store_features
from stationflow.schemas import IRRADIANCE, PER_STATION
from stationflow.sources import inputs
from stationflow.sources.tables import Workspace


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast raw irradiance for each validation hour using only calendar and history features.

    Gaps are not interpolated, since that would leak future data. Rows with null features are
    included in both training and prediction.
    """
    history = build_raw_history(*inputs.readings(spark, data_dir))
    dataset = store_features(Workspace.at(spark), add_cyclic_features(history))
    feature_cols = [*HISTORY.names, *CYCLIC_FEATURES]
    model = fit_forest_with_nulls(
        filter_splits(dataset, "train"), LIGHTWEIGHT_FOREST, feature_cols
    )
    return unpivot_predictions(
        predict(model, filter_splits(dataset, "validation"))
    ).filter(F.isnotnull("actual"))


def recursive_forecast(
    spark: SparkSession, data_dir: str, origin_hour: int = 6, horizons: int = 6
) -> DataFrame:
    """Forecast recursively from each validation morning, using predictions as irradiance lags."""
    dataset = rebuild_splits(Workspace.at(spark), data_dir, PER_STATION)
    model = fit_forest(
        filter_splits(dataset, "train"), LIGHTWEIGHT_FOREST, targets=IRRADIANCE
    )
    forecasts = roll_out(
        model, filter_splits(dataset, "validation"), origin_hour, horizons
    )
    return unpivot_predictions(forecasts, keep=["station", "origin_ts", "horizon"])
