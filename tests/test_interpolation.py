"""Test gap interpolation on hand-computed cases and against a Python reference on random data."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.operators.interpolation import (
    EdgeFillMode,
    estimate_leave_one_out,
    interpolate_pooled,
    interpolate_series,
)
from stationflow.schemas import POOLED
from tests.builders import at, make_dataframe

SCHEMA = "station string, ts timestamp_ntz, v double"

panels = st.dictionaries(
    keys=st.tuples(st.sampled_from("ABCD"), st.integers(-40, 40)),
    values=st.none() | st.integers(-50, 50).map(float),
    min_size=40,
    max_size=120,
)
spans = st.sampled_from([1, 7, 2000]).map(lambda hours: timedelta(hours=hours))
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def table(spark, panel):
    return make_dataframe(
        spark, [(station, at(hour), v) for (station, hour), v in panel.items()], SCHEMA
    )


def values(df, column="v"):
    return [row[column] for row in df.orderBy("station", "ts").collect()]


def reference_interpolation(panel, pool_key):
    points = sorted(
        (h, station, v) for (station, h), v in panel.items() if v is not None
    )
    filled = []
    for (station, hour), value in sorted(panel.items()):
        pool_points = [
            point for point in points if pool_key(point[1]) == pool_key(station)
        ]
        anchors = [p for p in pool_points if p[0] <= hour][-1:] + [
            p for p in pool_points if p[0] > hour
        ][:1]
        if value is None and anchors:
            (t0, _, v0), (t1, _, v1) = anchors[0], anchors[-1]
            value = v0 if t0 == t1 else v0 + (v1 - v0) * (hour - t0) / (t1 - t0)
        filled.append(value)
    return filled


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        (EdgeFillMode.NONE, [None, 10, 20, 50, None]),
        (EdgeFillMode.FORWARD, [None, 10, 20, 50, 50]),
        (EdgeFillMode.BOTH, [10, 10, 20, 50, 50]),
    ],
)
def test_interpolation_is_time_weighted_and_respects_edge_fill_mode(
    spark, edges, expected
):
    panel = {("A", 0): None, ("A", 1): 10, ("A", 2): None, ("A", 5): 50, ("A", 6): None}
    assert values(interpolate_series(table(spark, panel), ["v"], edges)) == expected


def test_interpolates_across_multi_year_gap(spark):
    panel = {("A", 0): 0, ("A", 10_000): None, ("A", 30_000): None, ("A", 40_000): 8}
    assert values(interpolate_series(table(spark, panel), ["v"])) == [0, 2, 6, 8]


def test_pooled_interpolation_fills_null_from_last_station_at_same_timestamp(spark):
    series_df = table(spark, {("A", 0): None, ("B", 0): 9, ("C", 0): 6})
    assert values(interpolate_pooled(series_df, ["v"], POOLED)) == [6, 9, 6]
    assert values(interpolate_series(series_df, ["v"])) == [None, 9, 6]


def test_leave_one_out_estimates_exclude_current_row(spark):
    series_df = table(spark, {("A", 0): 0, ("A", 1): 99, ("A", 2): None, ("A", 4): 8})
    estimates = values(estimate_leave_one_out(series_df, ["v"]), "v_estimate")
    assert estimates == pytest.approx([None, 2, 99 - 91 / 3, None])


@few_examples
@given(panel=panels, span=spans)
def test_series_interpolation_matches_reference_for_any_span(spark, panel, span):
    filled_df = interpolate_series(table(spark, panel), ["v"], span=span)
    assert values(filled_df) == pytest.approx(
        reference_interpolation(panel, lambda station: station)
    )


@few_examples
@given(panel=panels, span=spans)
def test_pooled_interpolation_matches_reference_for_any_span(spark, panel, span):
    series_df = table(spark, panel).selectExpr("*", "station < 'C' AS is_north")
    filled_df = interpolate_pooled(series_df, ["v"], ["is_north"], span=span)
    assert values(filled_df) == pytest.approx(
        reference_interpolation(panel, lambda station: station < "C")
    )


def test_interpolation_is_idempotent(spark):
    panel = {("A", hour): None if hour % 3 else hour**2 for hour in range(1, 20)}
    first_pass_df = interpolate_series(table(spark, panel), ["v"]).drop("n_filled")
    second_pass_df = interpolate_series(first_pass_df, ["v"])
    assert values(second_pass_df) == values(first_pass_df)
    assert set(values(second_pass_df, "n_filled")) == {0}
