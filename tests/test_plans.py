"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from stationflow.operators.features import HISTORY, add_clock_history, add_row_history
from stationflow.operators.interpolation import interpolate_series
from stationflow.operators.reshape import average_by_key
from stationflow.plans import agreement, cleaning, coverage, preparation
from stationflow.schemas import GROUND_READINGS
from stationflow.sources import inputs
from tests.builders import make_dataframe, make_complete_network

WEATHER_HISTORY = HISTORY.only(["air_temp"])


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that captures the executed plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        cleaning.interpolate_ground_gaps,
        cleaning.join_nearest_readings,
        cleaning.fill_angles_and_codes,
        cleaning.screen_by_sun_position,
        preparation.clock_lag_features,
        coverage.sensor_outages,
        agreement.clock_offset_check,
    ],
)
def test_plans_avoid_python_udfs_and_unscalable_operators(spark, sample_dir, job):
    plan = executed_plan(job(spark, sample_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|unboundedfollow", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = executed_plan(coverage.missing_hours(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<station:string,ts:timestamp_ntz>" in plan


def test_anomaly_threshold_is_pushed_down_to_scan(spark, sample_dir):
    assert "LessThan(ghi,10.0)" in executed_plan(
        cleaning.detect_anomalies(spark, sample_dir)
    )


def test_preparation_scans_each_source_once(spark, sample_dir, workspace, monkeypatch):
    plans = written_plans(monkeypatch)
    preparation.training_dataset(spark, sample_dir, workspace.root)
    (satellite_plan,) = (plan for plan in plans if "satellite_readings" in plan)
    (ground_plan,) = (plan for plan in plans if "ground_readings" in plan)
    assert satellite_plan.count("FileScan") == 1 and "Join" not in satellite_plan
    assert ground_plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in ground_plan
    assert "CollectMetrics" in satellite_plan and "CollectMetrics" in ground_plan
    report_plans = [
        plans[plans.index(plan) + 1] for plan in (satellite_plan, ground_plan)
    ]
    assert "anomalous_times" in report_plans[0] and "nulls_left" in report_plans[1]
    assert "FileScan" not in "".join(report_plans)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: interpolate_series(df, ["air_temp"]),
        lambda df: add_row_history(df, WEATHER_HISTORY),
    ],
    ids=["interpolation", "row lags"],
)
def test_cross_span_operators_scan_input_once(spark, sample_dir, operator):
    hourly_df = average_by_key(
        inputs.ground_readings(spark, sample_dir), ["air_temp", "latitude"]
    )
    assert executed_plan(operator(hourly_df)).count("FileScan") == 1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: interpolate_series(df, ["air_temp"]),
        lambda df: add_row_history(df, WEATHER_HISTORY),
        lambda df: add_clock_history(df, WEATHER_HISTORY),
    ],
    ids=["interpolation", "row lags", "clock lags"],
)
def test_long_series_is_spread_across_partitions(uncoalesced, operator):
    rows = make_complete_network(["BUSY"], datetime(2018, 1, 1), 50_000)[
        "ground_readings"
    ][::10]
    series_df = make_dataframe(uncoalesced, rows, GROUND_READINGS).select(
        "station", "ts", "air_temp"
    )
    partition_ids = (
        operator(series_df).withColumn("task", F.spark_partition_id()).toPandas().task
    )
    assert (
        len(partition_ids) == len(rows)
        and partition_ids.value_counts().max() < len(rows) / 3
    )
