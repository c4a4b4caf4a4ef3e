"""Tests for clock change detection and correction evidence, using synthetic faulty stations."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationflow.operators.segmentation import find_optimal_labels
from stationflow.plans import agreement
from tests.builders import START, at, make_reading, write_tables

# Each station's clock offset in hours for a given day; positive means ahead.
CLOCK_OFFSETS = {
    "RIGHT": lambda day: 0,
    "AHEAD": lambda day: 3,
    "CHANGED": lambda day: 3 if 15 <= day < 30 else 0,
    "BEHIND": lambda day: -2 if day >= 20 else 0,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(3)
    ground = [make_reading("NO SITE", START, air_temp=1)]
    satellite = []
    for (station, offset_fn), hour in itertools.product(
        CLOCK_OFFSETS.items(), range(45 * 24)
    ):
        signal = 25 + 6 * math.sin(hour * math.pi / 12) + rng.gauss(0, 1)
        noise = rng.random()
        modelled = {
            "sat_air_temp": signal,
            "sat_humidity": signal,
            "sat_pressure": signal,
        }
        measured = {"air_temp": 2 * signal + noise, "humidity": -signal, "precip": hour}
        measured["pressure"] = signal + noise - 0.5
        satellite.append(make_reading(station, at(hour), **modelled))
        ground.append(
            make_reading(station, at(hour + offset_fn(hour // 24)), **measured)
        )
    output_dir = tmp_path_factory.mktemp("clocks")
    return write_tables(
        output_dir, ground_readings=ground, satellite_readings=satellite
    )


@given(
    st.lists(
        st.lists(st.integers(0, 4), min_size=3, max_size=3), min_size=1, max_size=6
    ),
    st.integers(0, 5),
)
def test_labels_match_first_brute_force_optimum(scores, penalty):
    def penalised_score(labels):
        n_changes = sum(prev != curr for prev, curr in itertools.pairwise(labels))
        return (
            sum(row[label] for row, label in zip(scores, labels, strict=True))
            - penalty * n_changes
        )

    expected = max(itertools.product(range(3), repeat=len(scores)), key=penalised_score)
    assert tuple(find_optimal_labels(np.array(scores) / 10, penalty / 10)) == expected


def test_detects_clock_changes_within_one_day_and_none_for_stable_clocks(
    spark, data_dir
):
    periods = sorted(agreement.clock_periods(spark, data_dir).collect())
    actual = [
        (p.station, p.shift_hours, (p.first_date - START.date()).days) for p in periods
    ]
    expected = [("AHEAD", 3, 0), ("BEHIND", 0, 0), ("BEHIND", -2, 20)]
    expected += [
        ("CHANGED", 0, 0),
        ("CHANGED", 3, 15),
        ("CHANGED", 0, 30),
        ("RIGHT", 0, 0),
    ]
    assert actual == [
        (*station_and_shift, pytest.approx(day, abs=1))
        for *station_and_shift, day in expected
    ]
    assert periods[-1][2:] == (date(2022, 4, 26), 0, 45, pytest.approx(1, abs=0.01))


def test_undo_clock_changes_restores_timestamps_except_at_change_points(
    spark, data_dir
):
    rows = agreement.undo_clock_changes(spark, data_dir).collect()
    assert len(rows) == 1 + len(CLOCK_OFFSETS) * 45 * 24
    assert all(
        row.logged_ts - row.ts == timedelta(hours=row.shift_hours) for row in rows
    )
    mismatched_stations = [row.station for row in rows if row.ts != at(row.precip or 0)]
    assert sorted(mismatched_stations) == ["BEHIND"] * 2 + ["CHANGED"] * 3


def test_shifts_only_offset_clocks_and_trusts_only_positive_slopes_that_reduce_error(
    spark, data_dir
):
    evidence = {
        row[:2]: row for row in agreement.correction_evidence(spark, data_dir).collect()
    }
    for station, shift in [("RIGHT", 0), ("AHEAD", 3)]:
        station_rows = [row for key, row in evidence.items() if key[0] == station]
        assert {row.shift_hours for row in station_rows} == {shift}
        assert [row.sensor for row in station_rows if row.trusted] == ["air_temp"]
        assert evidence[station, "air_temp"].slope == pytest.approx(2, abs=0.01)
    assert evidence["NO SITE", "air_temp"][2:] == (0, 0, None, None, None, None, False)
