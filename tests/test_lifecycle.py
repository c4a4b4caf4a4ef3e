"""Test retraining, prediction intervals, drift and the extended time series against pandas."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest

from stationflow.models.ensembles import Forest, load_model, predict
from stationflow.operators import drift
from stationflow.schemas import GROUND_READINGS
from tests.builders import at, make_dataframe, write_tables

STUMPS = Forest(trees=2, max_depth=1)
SMALL_FOREST = Forest(trees=4, max_depth=6)


def test_drift_is_null_without_training_rows(spark):
    df = make_dataframe(spark, [("test", 2.0)], "split string, v double")
    assert drift.measure_drift(df, ["v"]).collect() == [
        ("test", "v", 1, 2, None, 2, 2, None)
    ]
