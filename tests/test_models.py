"""Test random forests, per-station models and recursive forecasts on a small clear-sky network."""

from collections import Counter
from dataclasses import astuple
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stationflow.models import ensembles, small_trees
from stationflow.models.per_station import (
    DEFAULT_STATION_FOREST_CONFIG,
    fit_per_station,
    predict_per_station,
)
from stationflow.models.rollout import roll_out
from stationflow.operators.features import MODEL_FEATURES
from stationflow.operators.splits import filter_splits
from stationflow.plans import preparation_sql
from stationflow.schemas import IRRADIANCE
from stationflow.sources.storage import MissingInputError, materialize
from tests.builders import at, make_dataframe, make_complete_network, write_tables
from tests.comparison import assert_same_rows, run_sql

SMALL_FOREST = ensembles.Forest(trees=5, max_depth=6)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    tables = make_complete_network("ABC", datetime(2022, 12, 1), 35 * 24)
    data_dir = write_tables(tmp_path_factory.mktemp("sunny"), **tables)
    path = f"{data_dir}/dataset.parquet"
    pq.write_table(
        run_sql(preparation_sql.TRAINING_DATASET_PER_STATION, data_dir), path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def train(dataset):
    return filter_splits(dataset, "train")


@pytest.fixture(scope="module")
def validation(dataset):
    return filter_splits(dataset, "validation")


@pytest.fixture(scope="module")
def forest(train):
    return ensembles.fit_forest(train, SMALL_FOREST, targets=IRRADIANCE)


def test_reloaded_model_requires_only_feature_columns_in_any_order(
    forest, validation, workspace
):
    ensembles.save_model(workspace, "forest", forest)
    reloaded_model = ensembles.load_model(workspace, "forest")
    features_df = validation.select("station", "ts", *reversed(MODEL_FEATURES))
    columns = ["station", "ts", "ghi_predicted", "dni_predicted"]
    assert sorted(
        ensembles.predict(reloaded_model, features_df).select(columns).collect()
    ) == sorted(ensembles.predict(forest, validation).select(columns).collect())


def test_loading_missing_model_raises(workspace):
    with pytest.raises(MissingInputError, match="the model 'forest'"):
        ensembles.load_model(workspace, "forest")


def test_fit_forest_raises_on_empty_training_set(train):
    with pytest.raises(ensembles.NoTrainingRowsError):
        ensembles.fit_forest(train.limit(0), SMALL_FOREST)


def test_roll_out_matches_reference_recursive_forecast(forest, validation):
    df = validation.filter(
        "NOT (station = 'A' AND ts = TIMESTAMP_NTZ '2023-01-02 09:00:00')"
    )
    rows_by_key = {(row.station, row.ts): row.asDict() for row in df.collect()}
    expected = {}
    for station, origin in (key for key in rows_by_key if key[1].hour == 6):
        window_rows = [
            rows_by_key.get((station, origin + timedelta(hours=n)))
            for n in range(-2, 7)
        ]
        if None in window_rows:
            continue
        history = {name: [row[name] for row in window_rows[:3]] for name in IRRADIANCE}
        for horizon, row in enumerate(map(dict, window_rows[3:]), start=1):
            for name, values in history.items():
                row[f"{name}_lag1"], row[f"{name}_mean3"] = values[-1], np.mean(
                    values[-3:]
                )
                row[f"{name}_std3"] = np.std(values[-3:], ddof=1)
            vector = Vectors.dense([row[name] for name in MODEL_FEATURES])
            for name, regressor in zip(IRRADIANCE, forest.stages[1:], strict=True):
                history[name].append(regressor.predict(vector))
            expected[station, origin, horizon] = pytest.approx(
                (row["ghi"], history["ghi"][-1])
            )

    forecasts = {
        row[:3]: (row.ghi, row.ghi_predicted) for row in roll_out(forest, df).collect()
    }
    assert len(expected) == 11 * 6 and forecasts == expected


def test_small_trees_fit_step_function_and_handle_single_row():
    x = np.arange(64.0)[:, None]
    y = np.where(x[:, 0] < 32, -5.0, 7.0)
    for tree in small_trees.grow_trees(x, y, count=3, depth=3, seed=0):
        assert tree.predict(np.array([[-1e9], [20], [40], [1e9]])).tolist() == [
            -5,
            -5,
            7,
            7,
        ]
    (tree,) = small_trees.grow_trees(x[:1], y[:1], count=1, depth=3, seed=0)
    assert set(tree.predict(x)) == {-5}


def test_station_model_is_independent_of_other_stations(train, validation):
    def predict_station_a(train_df):
        return predict_per_station(fit_per_station(train_df), validation).filter(
            "station = 'A'"
        )

    corrupted_df = train.withColumn(
        "ghi", F.expr("if(station = 'A', ghi, -1e6)")
    ).repartition(5)
    assert_same_rows(predict_station_a(corrupted_df), predict_station_a(train))


def test_each_tree_samples_from_all_rows_of_long_series(spark):
    x = np.random.default_rng(0).normal(size=(40_000, 1))
    rows = [
        ("LONG", at(n), value, value**3) for n, value in enumerate(x[:, 0].tolist())
    ]
    rows += [("SHORT", *row[1:]) for row in rows[:50]]
    df = make_dataframe(
        spark, rows, "station string, ts timestamp_ntz, x double, y double"
    )
    trees = fit_per_station(df, targets=["y"], features=["x"]).collect()
    assert Counter(tree.station for tree in trees) == {"LONG": 12, "SHORT": 12}
    reference_trees = small_trees.grow_trees(
        x, x[:, 0] ** 3, *astuple(DEFAULT_STATION_FOREST_CONFIG)
    )
    fitted_values = [tree.values for tree in trees if tree.station == "LONG"]
    np.testing.assert_allclose(fitted_values, [tree.values for tree in reference_trees])


@pytest.mark.parametrize(("max_depth", "n_tasks"), [(8, 8), (12, 6), (16, 4)])
def test_deeper_forests_train_on_all_rows_in_fewer_partitions(
    spark, max_depth, n_tasks
):
    df = spark.range(0, 400_000, 1, 40).selectExpr("double(id) AS x", "double(id) AS y")
    bins = ensembles.Forest(max_depth=max_depth).bins_per_level
    assembler = ensembles.build_feature_assembler(["x"])
    train_df = ensembles.prepare_training_data(df, assembler, ["y"], bins_per_task=bins)
    assert (train_df.rdd.getNumPartitions(), train_df.count()) == (n_tasks, 400_000)


def test_forest_is_independent_of_row_order_and_partitioning(forest, train, validation):
    shuffled_df = train.orderBy(F.desc("ts")).repartition(7)
    refit_forest = ensembles.fit_forest(shuffled_df, SMALL_FOREST, targets=IRRADIANCE)
    assert_same_rows(
        ensembles.predict(refit_forest, validation),
        ensembles.predict(forest, validation),
    )
