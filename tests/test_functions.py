"""Tests for column expressions using hand-computed cases. The malformed fields are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stationflow.functions import clock, fields, geo, metrics, names
from tests.builders import at, make_dataframe


def evaluate_cases(spark, function, cases, data_type="string"):
    """Map each case (a single argument or a tuple of arguments) to the column function's result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    columns = [f"c{n}" for n in range(len(rows[0]))]
    df = make_dataframe(
        spark, rows, ", ".join(f"{name} {data_type}" for name in columns)
    )
    results = df.select(function(*map(F.col, columns))).collect()
    return {case: result for case, (result,) in zip(cases, results, strict=True)}


def test_to_number_parses_only_finite_decimals(spark):
    valid = {"12": 12.0, "-9999": -9999.0, "+.5": 0.5, "7.": 7.0, "1E-2": 0.01}
    invalid = dict.fromkeys(
        ["12,5", "1f", "0x1p3", "Infinity", "1e999", ".", "1\r", "NaN", None]
    )
    assert evaluate_cases(spark, fields.to_number, valid | invalid) == valid | invalid


def test_is_junk_flags_values_that_are_neither_missing_nor_numeric(spark):
    expected = {
        "ERR": True,
        "Null": True,
        "null": False,
        "": False,
        None: False,
        "-9999": False,
    }
    assert evaluate_cases(spark, fields.is_junk, expected) == expected


def test_extracts_hour_from_hhmm(spark):
    expected = {"0": 0, "100": 1, "0930": 9, "2300": 23, "0100 UTC": 1}
    expected |= dict.fromkeys(["2400", "--:--", "NA", "", None])
    assert evaluate_cases(spark, fields.hour_of_hhmm, expected) == expected


def test_ground_timestamp_requires_valid_iso_date(spark):
    expected = {
        ("2022-03-13", "0230"): datetime(2022, 3, 13, 2),
        ("2024-02-29", "0"): datetime(2024, 2, 29),
        ("2023-02-29", "0"): None,
        ("2023-2-01", "0"): None,
        ("2023-02-01", "2400"): None,
    }
    assert evaluate_cases(spark, fields.time_from_date_and_hhmm, expected) == expected


def test_satellite_timestamp_preserves_minutes(spark):
    expected = {
        ("2022", "3", "13", "02", "30"): datetime(2022, 3, 13, 2, 30),
        ("2022", "2", "30", "0", "0"): None,
        ("2022", "3", "13", "24", "0"): None,
        ("22", "3", "13", "0", "0"): None,
        ("2022", "3", "13", "1", None): None,
    }
    assert evaluate_cases(spark, fields.time_from_parts, expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            names.station_code,
            {"x_A1_H.csv": "A1", "x_A1.csv": "A1.csv", "x__": "", "x": None},
        ),
        (names.file_stem, {"a.rev2.csv": "a", "plain": "plain"}),
        (names.is_csv, {"a.csv": True, "a.CSV": False, "a.csv.bak": False}),
        (names.parent_folder, {"a/b/c.csv": "a/b", "a/c.csv": "a", "c.csv": None}),
        (names.top_folder, {"a/b/c.csv": "a", "c.csv": None}),
    ],
)
def test_parses_file_path_components(spark, function, expected):
    assert evaluate_cases(spark, function, expected) == expected


def test_ticks_ignore_daylight_saving(spark):
    ticks = evaluate_cases(spark, clock.ticks, [at(1), at(2), at(3)], "timestamp_ntz")
    assert ticks[at(2)] - ticks[at(1)] == ticks[at(3)] - ticks[at(2)] == 3_600_000_000


def test_date_range_includes_the_whole_last_day(spark):
    expected = {at(-1): False, at(0): True, at(47.99): True, at(48): False}

    def in_range(ts):
        return clock.in_dates(ts, date(2022, 3, 13), date(2022, 3, 14))

    assert evaluate_cases(spark, in_range, expected, "timestamp_ntz") == expected


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    km_per_degree = math.pi * 6371 / 180
    expected = {
        (0, 179.5, 0, -179.5): km_per_degree,
        (89, 0, 89, 180): 2 * km_per_degree,
        (5, 5, 5, 5): 0,
    }
    expected[0, 0, 0, 180] = 180 * km_per_degree
    assert evaluate_cases(
        spark, geo.great_circle_km, expected, "double"
    ) == pytest.approx(expected)


def test_error_metrics(spark):
    df = make_dataframe(
        spark, [(0, 10), (100, 90), (200, 230)], "actual double, predicted double"
    )
    error = F.col("predicted") - F.col("actual")
    metrics_df = df.agg(
        metrics.positive_mean(F.col("actual")), *metrics.error_summary(error)
    )
    assert tuple(metrics_df.first()) == pytest.approx((150, 10, 16.666667, 19.148542))


def test_slope_and_correlation_are_null_for_constant_values(spark):
    df = make_dataframe(spark, [(0.1 + 0.2, 1), (0.3, 2)], "x double, y double")
    x, y = F.col("x"), F.col("y")
    assert tuple(df.agg(metrics.slope(y, x), metrics.correlation(x, y)).first()) == (
        None,
        None,
    )


def test_percent_is_zero_for_zero_denominator(spark):
    assert evaluate_cases(spark, metrics.percent, [(1, 8), (0, 0)], "long") == {
        (1, 8): 12.5,
        (0, 0): 0.0,
    }
