"""Hand-computed cases for angles, categorical codes, solar position and typical-year selection."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stationflow.functions import solar
from stationflow.operators import angles_and_codes, energy
from stationflow.plans import cleaning
from tests.builders import at, make_dataframe, make_reading, write_tables

SERIES_SCHEMA = "station string, ts timestamp_ntz, value double"


def aggregate_groups(spark, aggregate_fn, groups):
    rows = [
        ("A", at(hour), value) for hour, values in enumerate(groups) for value in values
    ]
    return [
        row.value
        for row in sorted(
            aggregate_fn(make_dataframe(spark, rows, SERIES_SCHEMA)).collect()
        )
    ]


def test_circular_mean_averages_directions_as_vectors(spark):
    means = {
        (350, 10): 0,
        (360,): 0,
        (270, 0): 315,
        (0, 0, 180): 0,
        (90, -9999, 361, None): 90,
    }
    means |= {(90, 270): None, (0, 120, 240): None, (None,): None, (359.9999995,): 0}
    actual = aggregate_groups(
        spark, lambda df: angles_and_codes.aggregate_circular_mean(df, ["value"]), means
    )
    assert actual == pytest.approx(list(means.values()))


def test_mode_returns_most_frequent_code_and_lowest_on_ties(spark):
    modes = {(7, 1, 7): 7, (8, 3): 3, (None, None, 4): 4}
    actual = aggregate_groups(
        spark, lambda df: angles_and_codes.aggregate_mode(df, "value"), modes
    )
    assert actual == list(modes.values())


@pytest.mark.parametrize("span", [timedelta(hours=2), timedelta(days=90)])
def test_fill_gaps_interpolates_along_shortest_arc_and_uses_nearest_code(spark, span):
    observed = {1: (350, 2), 5: (30, 7), 7: (210, None), 9: (30, None), 12: (330, 0)}
    rows = [("A", at(hour), *observed.get(hour, (None, None))) for hour in range(14)]
    series_df = make_dataframe(
        spark, [*rows, ("B", at(0), None, None)], f"{SERIES_SCHEMA}, code double"
    )
    *filled_rows, unfilled_row = sorted(
        angles_and_codes.fill_gaps(series_df, ["value"], ["code"], span).collect()
    )
    expected_angles = [350, 350, 0, 10, 20, 30, 120, 210, 300, 30, 10, 350, 330, 330]
    assert [row.value for row in filled_rows] == pytest.approx(expected_angles)
    assert [row.code for row in filled_rows] == [2] * 4 + [7] * 5 + [0] * 5
    assert [
        hour for hour, row in enumerate(filled_rows) if not row.value_filled
    ] == list(observed)
    assert unfilled_row[2:] == (None, False, None, False)


def test_solar_elevation_matches_almanac_values(spark):
    expected = {
        (datetime(2023, 3, 22, 12, 8), 0, 0): 90,
        (datetime(2023, 3, 22, 7, 8), 0, 0): 15,
        (datetime(2023, 3, 22, 0, 8), 0, 0): -90,
        # Seven degrees west of the time zone's meridian, solar noon is 28 minutes later.
        (datetime(2023, 3, 22, 12, 36), -30, -52): 60,
        (datetime(2023, 6, 21, 12, 2), 51.5, 0): 90 - 51.5 + 23.45,
        (datetime(2023, 6, 21, 0, 0), 90, 100): 23.45,
        (datetime(2023, 12, 21, 11, 58), 78, 15): 90 - 78 - 23.45,
        (datetime(2023, 3, 22, 9, 8), 0, 180): 45,
        (datetime(2023, 3, 22, 9, 8), 0, -180): 45,
        (None, 0, 0): None,
        (datetime(2023, 1, 1), None, 0): None,
    }
    df = make_dataframe(
        spark, expected, "ts timestamp_ntz, latitude double, longitude double"
    )
    actual = df.select(solar.elevation(*map(F.col, df.columns))).collect()
    assert [elevation for (elevation,) in actual] == pytest.approx(
        list(expected.values()), abs=0.2
    )


def test_zero_ghi_is_anomalous_on_summer_evening_but_not_in_polar_night(
    spark, tmp_path
):
    polar_night = [datetime(2022, 12, 21, hour) for hour in range(24)]
    evening_ghi = {
        datetime(2022, 6, 21, hour): ghi
        for hour, ghi in [(18, 300), (19, 0), (20, 200)]
    }
    ghi_by_ts = dict.fromkeys(polar_night, 0) | evening_ghi
    rows = [
        make_reading("NORTH", ts, latitude=78, longitude=15, ghi=ghi)
        for ts, ghi in ghi_by_ts.items()
    ]
    data_dir = write_tables(tmp_path, satellite_readings=rows)
    screened = cleaning.screen_by_sun_position(spark, data_dir).collect()
    assert [row.ts for row in screened if row.is_anomaly] == [datetime(2022, 6, 21, 19)]
    assert [row.ts for row in screened if row.clock_anomaly] == polar_night[7:18]
    repaired = dict(
        cleaning.repair_by_sun_position(spark, data_dir).select("ts", "ghi").collect()
    )
    assert repaired == ghi_by_ts | {datetime(2022, 6, 21, 19): 250}


def test_typical_month_is_closest_to_long_term_distribution_and_earliest_on_ties(spark):
    totals_by_year = {
        2018: [1, 2, 3, 4],
        2019: [1, 4, 6, 9],
        2020: [1, 4, 6, 9],
        2021: [8, 9],
        2022: [5],
    }
    rows = [
        ("A", date(year, 5, day), total, total)
        for year, daily_totals in totals_by_year.items()
        for day, total in enumerate(daily_totals, start=1)
    ]
    daily_df = make_dataframe(
        spark, rows, "station string, obs_date date, ghi_kwh double, dni_kwh double"
    )
    distance = (abs(1 / 4 - 3 / 15) + abs(2 / 4 - 8 / 15) + abs(3 / 4 - 11 / 15)) / 4
    expected = [
        ("A", date(2019, 5, day), 4, pytest.approx(distance)) for day in (1, 2, 3, 4)
    ]
    assert sorted(energy.select_typical_days(daily_df).collect()) == expected
