"""Test that lookup joins match a regular join whether or not the table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from stationflow.operators import lookup
from stationflow.operators.lookup import Lookup
from tests.comparison import assert_same_rows
from tests.test_plans import executed_plan


@pytest.fixture(scope="module")
def tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    station_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 ELSE nullif(id % 101, 7) END AS station"
    skewed_df = session.range(0, 4000, numPartitions=8).selectExpr(station_expr, "id")
    return skewed_df, session.range(90).selectExpr("id AS station", "-id AS height")


def max_partition_rows(df) -> int:
    return (
        df.select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_rows", [10, 1000])
def test_joins_hot_keys_without_partition_skew(tables, how, max_broadcast_rows):
    skewed_df, heights_df = tables
    joined_df = Lookup(heights_df, max_broadcast_rows=max_broadcast_rows).attach(
        skewed_df, how
    )
    assert_same_rows(joined_df, skewed_df.join(heights_df, "station", how))
    assert max_partition_rows(joined_df) < 1000


def test_lookup_accepts_precomputed_key_counts(tables):
    skewed_df, _ = tables
    stats_df = skewed_df.groupBy("station").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    joined_df = Lookup(stats_df, max_broadcast_rows=10, counted_in="n").attach(
        skewed_df
    )
    assert_same_rows(joined_df, skewed_df.join(stats_df.drop("n"), "station"))
    assert max_partition_rows(joined_df) < 1000


def test_lookup_over_text_size_limit_is_not_fully_broadcast(tables, monkeypatch):
    skewed_df, heights_df = tables
    monkeypatch.setattr(lookup, "MAX_BROADCAST_TEXT_BYTES", 1000)
    remarks_df = heights_df.withColumn("remark", F.lit("x" * 100))
    joined_df = Lookup(remarks_df).attach(skewed_df, "left")
    assert_same_rows(joined_df, skewed_df.join(remarks_df, "station", "left"))
    assert "SortMergeJoin" in executed_plan(joined_df)
    assert max_partition_rows(joined_df) < 1000
