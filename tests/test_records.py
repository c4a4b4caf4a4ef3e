"""Test that only long series are split into time spans, with identical results. Stations are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationflow.functions.clock import BUCKET_DURATION
from stationflow.operators import records
from stationflow.operators.reshape import repartition_by_span
from stationflow.plans import worldwide_sql
from stationflow.plans.worldwide import (
    fuse_sources_worldwide,
    training_dataset_worldwide,
)
from tests.builders import at, make_complete_network, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.test_shuffles import make_series


def test_mixed_long_and_short_series_match_reference_sql(spark, tmp_path, monkeypatch):
    start = datetime(2022, 6, 1)
    long = make_complete_network(["LONG"], start, 9000)
    short = make_complete_network(["SHORT"], start, 100)
    for row in long["ground_readings"][1000:7000]:
        row.update(precip=None, wind_dir=None)
    for row in long["satellite_readings"][2000:5000]:
        row.update(ghi=0.0, cloud_type=None)
    strides = {"ground_readings": 5, "satellite_readings": 7}
    data_dir = write_tables(
        tmp_path, **{t: long[t][::n] + short[t] for t, n in strides.items()}
    )
    monkeypatch.setattr(records, "ROWS_PER_TASK", 1000)
    expected = run_sql(worldwide_sql.TRAINING_DATASET_WORLDWIDE, data_dir)
    assert_same_rows(training_dataset_worldwide(spark, data_dir), expected)


def test_only_long_series_are_spread_across_partitions(uncoalesced, monkeypatch):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 100)
    lengths = {"LONG": 101, "SHORT": 100, None: 5}
    rows = [
        (station, at(1000 * n))
        for station, length in lengths.items()
        for n in range(length)
    ]

    def get_partition_ids(df, span):
        return repartition_by_span(df, span).select(
            "station", F.spark_partition_id().alias("task")
        )

    partitions_pdf = records.apply_per_station(
        get_partition_ids, make_series(uncoalesced, rows)
    ).toPandas()
    partition_ids = partitions_pdf.groupby("station", dropna=False).task
    assert partition_ids.size().to_dict() == {"LONG": 101, "SHORT": 100}
    assert partition_ids.nunique()["SHORT"] == 1 and partition_ids.nunique()["LONG"] > 4


def test_partition_span_depends_on_distinct_timestamps_not_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 100)
    assert (
        records.choose_partition_span(
            make_series(spark, [("A", at(n % 10)) for n in range(300)])
        )
        is None
    )
    assert (
        records.choose_partition_span(
            make_series(spark, [("A", at(n)) for n in range(300)])
        )
        == BUCKET_DURATION
    )
