"""Test the as-of join against a brute-force reference implementation."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationflow.operators.nearest import Direction, join_nearest
from tests.builders import START, at, make_dataframe

ROWS_SCHEMA = "station string, ts timestamp_ntz"
READINGS_SCHEMA = f"{ROWS_SCHEMA}, ghi double, sky string"
HOUR = timedelta(hours=1)


def reference_nearest(row, readings, col_idx, tolerance, direction):
    station, ts = row
    signs = {Direction.EARLIER: [-1], Direction.LATER: [1], Direction.EITHER: [-1, 1]}[
        direction
    ]
    matches = [
        (abs(reading[1] - ts), reading[1], reading[col_idx])
        for reading in readings
        if None not in (station, ts, reading[1], reading[col_idx])
        and reading[0] == station
        if any(timedelta(0) <= sign * (reading[1] - ts) <= tolerance for sign in signs)
    ]
    _, matched_ts, value = min(matches, default=[None] * 3)
    return value, matched_ts


@pytest.mark.parametrize("direction", Direction)
@pytest.mark.parametrize("minutes", [0, 30, 600])
def test_join_nearest_matches_brute_force_search(spark, minutes, direction):
    rng = random.Random(minutes)
    tolerance = timedelta(minutes=minutes)
    timestamps = [None, *(START + timedelta(minutes=10 * n) for n in range(-300, 300))]
    keys = [(station, ts) for station in ("A", "a", None) for ts in timestamps]
    rows = [*rng.choices(keys, k=300), ("A", None), ("LONE", START)]
    readings = [
        (
            *key,
            rng.choice([None, rng.random()]),
            rng.choice([None, None, "clear", "fog"]),
        )
        for key in {*rng.sample(keys, 500), ("A", None)}
    ]
    input_dfs = make_dataframe(spark, rows, ROWS_SCHEMA), make_dataframe(
        spark, readings, READINGS_SCHEMA
    )
    joined_df = join_nearest(
        *input_dfs, ["ghi", "sky"], tolerance, direction, bucket=HOUR
    )
    expected = [
        sum(
            (
                reference_nearest(row, readings, col_idx, tolerance, direction)
                for col_idx in (2, 3)
            ),
            row,
        )
        for row in rows
    ]
    assert Counter(joined_df.collect()) == Counter(expected)


@pytest.mark.parametrize("bucket", [None, HOUR])
def test_join_nearest_with_unique_left_keys_matches_brute_force_search(spark, bucket):
    rng = random.Random(7)
    tolerance = timedelta(minutes=30)
    keys = [
        (station, START + timedelta(minutes=10 * n))
        for station in "AB"
        for n in range(300)
    ]
    rows = rng.sample(keys, 300)
    readings = [
        *((*key, rng.random(), None) for key in rng.sample(keys, 150)),
        *((*key, None, rng.choice(["clear", "fog"])) for key in rng.sample(keys, 150)),
    ]
    input_dfs = make_dataframe(spark, rows, ROWS_SCHEMA), make_dataframe(
        spark, readings, READINGS_SCHEMA
    )
    joined_df = join_nearest(
        *input_dfs, ["ghi", "sky"], tolerance, bucket=bucket, rows_repeat=False
    )
    expected = [
        sum(
            (
                reference_nearest(row, readings, n, tolerance, Direction.EITHER)
                for n in (2, 3)
            ),
            row,
        )
        for row in rows
    ]
    assert Counter(joined_df.collect()) == Counter(expected)


def test_ties_prefer_earlier_reading_and_tolerance_is_inclusive(spark):
    out_of_tolerance_ts = at(6) + timedelta(microseconds=1)
    readings = [
        ("A", at(-1), 1, None),
        ("A", at(1), 2, "fog"),
        ("A", out_of_tolerance_ts, 3, "fog"),
    ]
    df = make_dataframe(spark, [("A", at(0)), ("A", at(5))], ROWS_SCHEMA).selectExpr(
        "*", "0 tick", "0 ghi"
    )
    joined_df = join_nearest(
        df, make_dataframe(spark, readings, READINGS_SCHEMA), ["ghi", "sky"], HOUR
    )
    assert sorted(joined_df.collect()) == [
        ("A", at(0), 0, 1, at(-1), "fog", at(1)),
        ("A", at(5), 0, None, None, None, None),
    ]


def test_hot_key_is_spread_across_partitions(uncoalesced):
    ts_expr = "TIMESTAMP_NTZ '2018-01-01' + id * INTERVAL 3 HOURS AS ts"
    df = uncoalesced.range(20_000).selectExpr("'BUSY' AS station", ts_expr)
    joined_df = join_nearest(df, df.withColumn("ghi", F.lit(1)), ["ghi"], HOUR)
    partition_sizes = dict(
        joined_df.groupBy(F.spark_partition_id()).sum("ghi").collect()
    ).values()
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000
