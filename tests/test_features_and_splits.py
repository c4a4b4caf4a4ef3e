"""Tests for lag features, rolling statistics, time-based splits and persisted training set outputs."""

import random
from datetime import date, datetime, timedelta

import pytest

from stationflow.operators import splits
from stationflow.operators.features import (
    MODEL_FEATURES,
    History,
    add_clock_history,
    add_cyclic_features,
    add_row_history,
)
from stationflow.plans import preparation
from stationflow.sources.storage import MissingInputError
from tests.builders import at, make_dataframe, make_complete_network, write_tables
from tests.comparison import assert_same_rows

SCHEMA = "station string, ts timestamp_ntz, v double"
HISTORY = History({"v": (1, 5)}, rolling=["v"])


def collect_column(df, name):
    return [row[name] for row in df.orderBy("station", "ts").collect()]


def make_sparse_rows():
    rng = random.Random(3)
    half_hours = {station: sorted(rng.sample(range(160), 70)) for station in "AB"}
    return [
        (s, at(h / 2), rng.choice([None, *range(9)]))
        for s in half_hours
        for h in half_hours[s]
    ]


def test_rolling_statistics_cover_the_three_previous_rows(spark):
    series_df = make_dataframe(spark, [("A", at(n), 2**n) for n in range(5)], SCHEMA)
    features_df = add_row_history(series_df, HISTORY)
    assert collect_column(features_df, "v_mean3") == pytest.approx(
        [None, None, None, 7 / 3, 14 / 3]
    )
    assert collect_column(features_df, "v_std3") == pytest.approx(
        [None, None, None, 1.527525, 3.05505]
    )


def test_rolling_stddev_of_constant_values_is_exactly_zero(spark):
    series_df = make_dataframe(spark, [("A", at(n), 1008.1) for n in range(4)], SCHEMA)
    assert collect_column(add_row_history(series_df, HISTORY), "v_std3")[-1] == 0


@pytest.mark.parametrize("span_hours", [1, 4, 1000])
def test_row_lags_cross_any_number_of_spans(spark, span_hours):
    rows = make_sparse_rows()
    series_df = make_dataframe(spark, rows, SCHEMA)
    span = timedelta(hours=span_hours)
    features_df = add_row_history(series_df, HISTORY, complete_only=True, span=span)
    assert collect_column(features_df, "v_lag5") == [
        a[2] for a, b in zip(rows, rows[5:]) if a[0] == b[0]
    ]


@pytest.mark.parametrize("span_hours", [1, 4, 1000])
def test_time_based_lags_require_exact_timestamp_match(spark, span_hours):
    rows = make_sparse_rows()
    values_by_key = {(station, ts): v for station, ts, v in rows}
    features_df = add_clock_history(
        make_dataframe(spark, rows, SCHEMA), HISTORY, timedelta(hours=span_hours)
    )
    expected = [
        values_by_key.get((station, ts - timedelta(hours=5)))
        for station, ts in values_by_key
    ]
    assert collect_column(features_df, "v_lag5") == expected


@pytest.mark.parametrize("add_history", [add_row_history, add_clock_history])
def test_features_do_not_leak_current_or_future_values(spark, add_history):
    def build_features_through_hour_10(later_value):
        rows = [("A", at(n), n if n < 10 else later_value) for n in range(20)]
        return (
            add_history(make_dataframe(spark, rows, SCHEMA), HISTORY)
            .drop("v")
            .orderBy("ts")
            .limit(11)
        )

    assert_same_rows(
        build_features_through_hour_10(0), build_features_through_hour_10(999)
    )


def test_rejects_negative_lag():
    with pytest.raises(ValueError, match="at least 1"):
        History({"v": (-1,)})


def test_cyclic_features_use_one_based_day_of_year(spark):
    row = add_cyclic_features(
        make_dataframe(spark, [("A", datetime(2024, 1, 1, 6), 0)], SCHEMA)
    ).first()
    assert row[3:] == pytest.approx((1, 0, 0.01720158, 0.99985204))


def test_boundary_timestamps_belong_to_later_split(spark):
    timestamps = [
        datetime(2022, 12, 31, 23),
        *(datetime(year, 1, 1) for year in (2023, 2024, 2025)),
    ]
    df = make_dataframe(spark, [("A", ts, 0) for ts in timestamps], SCHEMA)
    assert collect_column(splits.split_by_time(df), "split") == [
        "train",
        "validation",
        "test",
    ]


def test_split_dates_must_be_in_order():
    with pytest.raises(ValueError, match="follow each other"):
        splits.SplitDates(validation_from=date(2030, 1, 1))


def test_preparation_writes_and_overwrites_tables_and_reports(
    spark, tmp_path, workspace
):
    old_data_dir = write_tables(
        tmp_path / "old", **make_complete_network(["OLD"], datetime(2020, 1, 1), 30)
    )
    assert (
        preparation.training_dataset(spark, old_data_dir, workspace.root).count() == 6
    )

    tables = make_complete_network("AB", datetime(2024, 12, 30), 60)
    tables["satellite_readings"][12]["ghi"] = 0.0
    tables["ground_readings"][3]["humidity"] = None
    dataset_df = preparation.training_dataset(
        spark, write_tables(tmp_path, **tables), workspace.root
    )

    split_counts_df = preparation.load_features(workspace).groupBy("split").count()
    assert dict(split_counts_df.collect()) == {"test": 48, "after_cutoff": 24}
    features_df, targets_df = splits.features_and_targets(dataset_df, "test")
    assert (
        features_df.columns == ["station", "ts", *MODEL_FEATURES]
        and len(MODEL_FEATURES) == 35
    )
    assert (
        targets_df.columns == ["station", "ts", "ghi", "dni"]
        and targets_df.count() == 48
    )

    assert workspace.read("reports/anomalies").collect() == [(1,)]
    assert ("humidity", 1, 1, 0) in workspace.read("reports/imputation").collect()
    assert {
        row.split: row[1:6] for row in workspace.read("reports/splits").collect()
    } == {
        "train": (0, 0, 0, None, None),
        "validation": (0, 0, 0, None, None),
        "test": (48, 2, 100, datetime(2024, 12, 31), datetime(2024, 12, 31, 23)),
    }


def test_missing_input_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="the table 'ground_readings'"):
        preparation.training_dataset(spark, str(tmp_path))
