"""Jobs for a network whose stations differ in latitude, sampling grid and clock offset."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.models import ensembles
from stationflow.models.evaluation import evaluate
from stationflow.operators import clock_changes, worldwide
from stationflow.operators.anomalies import SunElevationRule
from stationflow.operators.features import HISTORY, History, add_features
from stationflow.operators.records import choose_partition_span
from stationflow.operators.splits import (
    SPLIT_DATES,
    SPLITS,
    SplitDates,
    feature_columns,
    label_splits,
    filter_splits,
    filter_through_split,
)
from stationflow.plans.lifecycle import MEDIUM_FOREST
from stationflow.schemas import KEY
from stationflow.sources import inputs
from stationflow.sources.storage import MissingInputError, scratch_scope
from stationflow.sources.tables import Workspace

WORLDWIDE_FEATURES = "features_worldwide"
MODEL = "worldwide_forest"


def fuse_sources_worldwide(
    spark: SparkSession,
    data_dir: str,
    sun: SunElevationRule = SunElevationRule(),
    tolerance_minutes: int = 30,
    set_clocks: bool = False,
) -> DataFrame:
    """Fuse each station with its satellite site, using solar elevation and a nearest-time join.

    Wind direction is treated as circular and cloud type as categorical. Physically impossible
    values are nulled, and irradiance gaps at night are filled with zero. With ``set_clocks``,
    ground timestamps are first aligned to the satellite clock, as in ``undo_clock_changes``.
    """
    ground, satellite = inputs.readings(spark, data_dir)
    if set_clocks:
        periods = clock_changes.detect_clock_periods(ground, satellite)
        stable_periods = periods.filter(
            F.col("n_dates") >= clock_changes.MIN_PERIOD_DATES
        )
        ground = clock_changes.correct_clock_changes(ground, stable_periods)
    return worldwide.fuse(ground, satellite, sun, timedelta(minutes=tolerance_minutes))


def training_dataset_worldwide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sun: SunElevationRule = SunElevationRule(),
    tolerance_minutes: int = 30,
    set_clocks: bool = False,
    history: History = HISTORY,
    split: SplitDates = SPLIT_DATES,
    last_split: str | None = None,
) -> DataFrame:
    """Add features to the output of ``fuse_sources_worldwide``, split it by date and write it.

    The table is partitioned by split and has the same columns as the other training sets. If
    ``last_split`` is given, later rows are excluded, but are still used for gap filling.
    """
    workspace = Workspace.at(spark, output_dir)
    with scratch_scope():
        fused = fuse_sources_worldwide(
            spark, data_dir, sun, tolerance_minutes, set_clocks
        )
        span = choose_partition_span(inputs.ground_readings(spark, data_dir))
        labelled = label_splits(
            add_features(filter_through_split(fused, last_split, split), history, span),
            split,
        )
        return filter_splits(
            workspace.write(WORLDWIDE_FEATURES, labelled, ["split"]), *SPLITS
        )


def train_worldwide_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ensembles.Forest = MEDIUM_FOREST,
) -> DataFrame:
    """Train and save a random forest on the worldwide training set, and score the held-out rows.

    Uses the train split that ``training_dataset_worldwide`` wrote to ``output_dir``. The dataset
    is built here only if no ``output_dir`` is given. The reloaded model's predictions for the
    validation and test splits are written and returned, and their error metrics are reported.
    """
    workspace = Workspace.at(spark, output_dir)
    if not output_dir:
        training_dataset_worldwide(spark, data_dir, workspace.root, last_split="test")
    if not workspace.has(WORLDWIDE_FEATURES):
        raise MissingInputError(
            f"{workspace.root} has no finished table '{WORLDWIDE_FEATURES}'"
        )
    dataset = workspace.read(WORLDWIDE_FEATURES)
    train = filter_splits(dataset, "train")
    held_out = filter_splits(dataset, "validation", "test")
    model = ensembles.fit_forest(train, forest, features=feature_columns(dataset))
    ensembles.save_model(workspace, MODEL, model, settings=str(forest))
    scored = ensembles.predict(ensembles.load_model(workspace, MODEL), held_out)
    predictions = workspace.write(
        f"predictions/{MODEL}", ensembles.unpivot_predictions(scored, [*KEY, "split"])
    )
    workspace.report_figures(
        f"errors/{MODEL}", evaluate(predictions, train, by=["split"])
    )
    return predictions
