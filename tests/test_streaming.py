"""Test that streaming jobs produce the same tables regardless of arrival order or interruptions."""

import random
from datetime import datetime, timedelta

import pytest
from stationflow.plans import streams, streams_sql
from stationflow.streaming import features, readings
from stationflow.streaming.replay import run_available_now, read_parquet_stream
from stationflow.streaming.sinks import (
    MIN_BUCKETS,
    estimate_bucket_count,
    create_checkpointed_writer,
    is_new_batch,
)
from tests.builders import at, make_dataframe, make_reading, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.test_plans import written_plans
from tests.test_shuffles import shuffle_keys


def test_checkpoint_behind_table_progress_raises(spark, workspace):
    table = workspace.monthly("hours")
    table.replace(make_dataframe(spark, [], "ts timestamp_ntz"), progress=5)
    assert not is_new_batch(table, 5) and is_new_batch(table, 6)
    with pytest.raises(RuntimeError, match="checkpoint is at batch 0"):
        is_new_batch(table, 0)


def test_late_anomaly_merges_two_episodes(spark, tmp_path):
    batch_by_hour = {8: 0, 10: 1, 9: 2, 11.5: 0}
    rows = [
        make_reading("A", at(hour), ghi=batch, loaded_at=at(batch))
        for hour, batch in batch_by_hour.items()
    ]
    data_dir = write_tables(tmp_path, satellite_readings=rows)
    episodes = sorted(streams.stream_anomaly_episodes(spark, data_dir).collect())
    assert episodes == [("A", at(8), at(10), 3, 0), ("A", at(11.5), at(11.5), 1, 0)]


def test_late_reading_rewrites_only_months_within_lag_window(
    spark, tmp_path, workspace
):
    rows_per_month = {1: 30, 2: 1, 3: 23, 4: 2, 6: 20, 7: 3, 9: 1, 10: 30}
    timestamps = [
        datetime(2021, month, 5) + timedelta(hours=hour)
        for month, count in rows_per_month.items()
        for hour in range(count)
    ]
    rows = [
        make_reading("A", ts, air_temp=n, loaded_at=at(0))
        for n, ts in enumerate(timestamps)
    ]
    rows.append(make_reading("A", datetime(2021, 4, 30), air_temp=-1, loaded_at=at(9)))
    data_dir = write_tables(tmp_path, ground_readings=rows)

    result_df = streams.stream_lag_features(spark, data_dir, workspace.root)
    assert_same_rows(result_df, run_sql(streams_sql.STREAM_LAG_FEATURES, data_dir))
    superseded_dirs = workspace.monthly(features.WEATHER_FEATURES).superseded_folders()
    assert [path[-7:-5] for path in superseded_dirs] == ["04", "06", "07", "09"]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("stream_impute", readings.IMPUTED_HOURS),
        ("stream_lag_features", features.WEATHER_FEATURES),
    ],
)
def test_one_late_row_rewrites_one_bucket_of_its_month(
    spark, tmp_path, workspace, job, name
):
    stations = [f"S{number}" for number in range(128)]
    rows = [
        make_reading(s, at(n), air_temp=n, loaded_at=at(0))
        for s in stations
        for n in range(5)
    ]
    late_row = make_reading("S7", at(2), air_temp=9, loaded_at=at(9))
    data_dir = write_tables(tmp_path, ground_readings=[*rows, late_row])
    result_df = getattr(streams, job)(spark, data_dir, workspace.root)
    assert_same_rows(result_df, run_sql(getattr(streams_sql, job.upper()), data_dir))
    (superseded_dir,) = workspace.monthly(name).superseded_folders()
    assert spark.read.parquet(superseded_dir).count() < len(rows) / 4


def test_backlog_is_processed_in_bounded_micro_batches(spark, workspace):
    backlog_df = workspace.write("inbox", spark.range(0, 30, 1, 3))
    batch_sizes = []
    stream_df = read_parquet_stream(
        workspace, "inbox", backlog_df.schema, bytes_per_batch=1
    )
    writer = create_checkpointed_writer(stream_df, workspace, "sizes")
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [10, 10, 10]


@pytest.mark.parametrize(("n_days", "expected"), [(2000, MIN_BUCKETS), (28, 10)])
def test_bucket_count_is_limited_by_monthly_row_count(spark, n_days, expected):
    ts_expr = f"TIMESTAMP_NTZ '2018-01-01' + id % {n_days} * INTERVAL 1 DAY AS ts"
    df = spark.range(1_000_000).selectExpr("string(id % 5000) AS station", ts_expr)
    assert estimate_bucket_count(df) == expected


def test_daily_report_bucket_count_is_limited_by_aggregated_row_count(spark):
    ts_expr = "TIMESTAMP_NTZ '2018-01-01' + id DIV 5000 * INTERVAL 1 HOUR AS ts"
    df = spark.range(1_000_000).selectExpr("string(id % 5000) AS station", ts_expr)
    assert (
        estimate_bucket_count(df, df["ts"].cast("date"))
        == MIN_BUCKETS
        < estimate_bucket_count(df)
    )


def test_stream_impute_shuffles_once_per_batch_by_partition_key(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_reading("A", at(n // 2), air_temp=n, loaded_at=at(n)) for n in range(3)
    ]
    plans = written_plans(monkeypatch)
    imputed_df = streams.stream_impute(
        spark, write_tables(tmp_path, ground_readings=rows)
    )
    assert sorted(row.air_temp for row in imputed_df.collect()) == [0.5, 2]
    assert shuffle_keys(*plans) == [{"part"}] * 3
