"""Test that a job's scratch feature table contains all rows of the splits it reads and no later rows."""

from datetime import datetime

import pytest

from stationflow.operators import datasets
from stationflow.operators.splits import SPLITS, label_splits
from stationflow.plans import preparation_sql
from stationflow.schemas import PER_STATION
from stationflow.sources import inputs
from tests.builders import make_complete_network, write_tables
from tests.comparison import assert_same_rows, run_sql


def test_readings_after_last_split_are_used_for_interpolation(spark, tmp_path):
    tables = make_complete_network(["A"], datetime(2022, 12, 29), 120)
    for hour, row in enumerate(tables["ground_readings"]):
        row["precip"] = None if 60 < hour < 100 else hour
    data_dir = write_tables(tmp_path, **tables)
    source_dfs = inputs.readings(spark, data_dir)
    features_df = datasets.build_feature_table(
        *source_dfs, PER_STATION, last_split="train"
    )
    train_sql = (
        f"FROM ({preparation_sql.TRAINING_DATASET_PER_STATION}) WHERE split = 'train'"
    )
    assert_same_rows(label_splits(features_df), run_sql(train_sql, data_dir))
