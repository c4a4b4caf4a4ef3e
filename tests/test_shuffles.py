"""Test how often the jobs shuffle, sort and materialize their data."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from stationflow.operators import datasets, interpolation
from stationflow.operators.features import History, add_features
from stationflow.operators.splits import label_splits, filter_splits
from stationflow.schemas import POOLED
from tests.builders import at, make_dataframe
from tests.comparison import assert_same_rows
from tests.test_plans import executed_plan, written_plans


def shuffle_keys(*plans: str) -> list[set[str]]:
    """Return the hash partitioning columns of each shuffle, excluding reused exchanges."""
    lines = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "ReusedExchange" not in line
    ]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", "\n".join(lines))
    return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]


def shuffles_by_station_and_ts(*plans: str) -> bool:
    return any({"station", "ts"} <= keys for keys in shuffle_keys(*plans))


def make_series(spark, rows, *columns: str) -> DataFrame:
    schema = ", ".join(
        ["station string, ts timestamp_ntz", *(f"{name} double" for name in columns)]
    )
    return make_dataframe(spark, rows, schema)


def test_pooled_interpolation_uses_station_order_without_sort_aggregate(
    uncoalesced, monkeypatch
):
    plans = written_plans(monkeypatch)
    rows = [
        (f"S{n:02}", at(hour), n + 100 * hour)
        for n in range(40, 0, -1)
        for hour in (0, 2)
    ]
    panel_df = make_series(uncoalesced, [*rows, ("S07", at(1), None)], "v")
    filled_df = interpolation.interpolate_pooled(panel_df, ["v"], POOLED)
    assert [row.v for row in filled_df.collect() if row.ts == at(1)] == [(40 + 201) / 2]
    assert "SortAggregate" not in "".join(plans)


@pytest.mark.parametrize("split", ["train", "validation"])
def test_repartitions_by_station_before_computing_features(spark, split):
    months = [
        datetime(year, month, 1)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    start_offsets = {"OLD": 0, "RECENT": 10, "NEW": 14}
    rows = [
        (station, ts, ts.month**2)
        for station, start in start_offsets.items()
        for ts in months[start:]
    ]
    fused_df = make_series(spark, rows, "v")
    recipe = datasets.Recipe(history=History({"v": [4]}, ["v"]))
    partitioned_df = datasets.build_split_by_station(fused_df, split, recipe)
    expected_df = filter_splits(
        label_splits(add_features(fused_df, recipe.history)), split
    )
    assert_same_rows(partitioned_df.select(expected_df.columns), expected_df)
    plan = executed_plan(partitioned_df.groupBy("station").sum("v_lag4"))
    assert plan.index("Window") < plan.index("Exchange")
