"""Injected faults are detected by the quality checks and repaired by corrected source fusion."""

import math
from datetime import timedelta

import pytest

from stationflow.operators.corrections import CorrectionThresholds
from stationflow.plans import agreement, audits
from tests.builders import START, at, make_complete_network, write_tables


def true_temperature(ts):
    return 25 + 5 * math.sin(2 * math.pi * ts.hour / 24)


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    """Write tables with miscalibrated satellite data, one clock three hours ahead and -9999 sentinels."""
    tables = make_complete_network(["AHEAD", "ON_TIME"], START, 120)
    for ground, satellite in zip(*tables.values(), strict=True):
        ts = ground["ts"]
        satellite["sat_air_temp"] = (true_temperature(ts) - 4) / 2
        ground["air_temp"] = -9999.0 if ts == at(30) else true_temperature(ts)
        if ground["station"] == "AHEAD":
            ground["ts"] += timedelta(hours=3)
    return write_tables(tmp_path_factory.mktemp("faulty"), **tables)


def test_correlation_peaks_at_clock_offset(spark, faulty_dir):
    peaks_df = agreement.clock_offset_check(spark, faulty_dir).filter(
        "correlation > 0.999"
    )
    assert sorted(row[:2] for row in peaks_df.collect()) == [
        ("AHEAD", 3),
        ("ON_TIME", 0),
    ]


def test_calibration_recovers_slope_and_intercept(spark, faulty_dir):
    calibrations = {
        row[:2]: row[2:]
        for row in agreement.calibrate_satellite(spark, faulty_dir).collect()
    }
    assert calibrations["ON_TIME", "air_temp"] == pytest.approx(
        (119, 2, 4, 0), abs=1e-9
    )


def test_reports_implausible_readings(spark, faulty_dir):
    assert sorted(audits.implausible_readings(spark, faulty_dir).collect()) == [
        ("AHEAD", "air_temp", 1, -9999, -9999, at(33), at(33)),
        ("ON_TIME", "air_temp", 1, -9999, -9999, at(30), at(30)),
    ]


def test_corrected_fusion_restores_the_true_series(spark, faulty_dir):
    rows = agreement.fuse_corrected_sources(spark, faulty_dir).collect()
    timestamps = [at(hour) for hour in range(120)]
    expected = {
        (s, ts): true_temperature(ts) for s in ("AHEAD", "ON_TIME") for ts in timestamps
    }
    assert {row[:2]: row.air_temp for row in rows} == pytest.approx(expected)
    applied_corrections = {
        (row.station, row.shift_hours, "air_temp" in row.calibrated) for row in rows
    }
    assert applied_corrections == {("AHEAD", 3, True), ("ON_TIME", 0, True)}


def test_skips_corrections_below_min_pairs(spark, faulty_dir):
    rows = agreement.fuse_corrected_sources(
        spark, faulty_dir, CorrectionThresholds(min_pairs=500)
    ).collect()
    assert {(row.shift_hours, row.calibrated) for row in rows} == {(0, "")}


def test_calibrated_values_are_clamped_to_physical_limits(spark, tmp_path):
    tables = make_complete_network(["A"], START, 60)
    for ground, satellite in zip(*tables.values(), strict=True):
        satellite["sat_humidity"] = ground["humidity"] / 2
    tables["ground_readings"][30].update(wind_speed=None, humidity=None)
    tables["satellite_readings"][30].update(sat_wind_speed=0.2, sat_humidity=70.0)
    rows = agreement.fuse_corrected_sources(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert [(row.wind_speed, row.humidity) for row in rows if row.ts == at(30)] == [
        (0, 100)
    ]
