"""Test source fusion with high latitudes, half-hour timestamps and clock offsets. Stations are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pytest

from stationflow.models.ensembles import LIGHTWEIGHT_FOREST
from stationflow.plans import worldwide_sql
from stationflow.plans.worldwide import (
    fuse_sources_worldwide,
    train_worldwide_forest,
    training_dataset_worldwide,
)
from stationflow.sources.storage import MissingInputError
from tests.builders import at, make_reading, write_tables
from tests.comparison import assert_same_rows, run_sql

WEATHER = dict(
    air_temp=5, humidity=60, pressure=990, wind_speed=3, wind_dir=90, precip=0
)
SKY = dict(ghi=400, dni=300, dhi=100, cloud_type=1)
MIDWINTER = datetime(2022, 12, 21)


@pytest.fixture(scope="module")
def fused(spark, tmp_path_factory):
    polar_coords = {"latitude": 78.0, "longitude": 15.0}
    ground = [
        *(
            make_reading("POLAR", MIDWINTER.replace(hour=n), **WEATHER, **polar_coords)
            for n in (6, 12)
        ),
        make_reading("HALF", at(10), **WEATHER | {"wind_dir": 330, "air_temp": -9999}),
        *(
            make_reading("HALF", at(12), **WEATHER | {"wind_dir": angle})
            for angle in (350, 30)
        ),
        *(
            make_reading("HALF", at(hour), **WEATHER | {"wind_dir": None})
            for hour in (11, 15, 23)
        ),
        make_reading("HALF", None, **WEATHER),
        make_reading("NO SITE", at(23), **WEATHER),
    ]
    satellite = [
        make_reading(
            "POLAR", MIDWINTER.replace(hour=6), **SKY | {"ghi": 3}, **polar_coords
        ),
        make_reading(
            "POLAR", MIDWINTER.replace(hour=12), **SKY | {"ghi": 0}, **polar_coords
        ),
        make_reading("HALF", at(9.5), **SKY, sat_air_temp=21),
        *(
            make_reading("HALF", at(10.5), **SKY | {"ghi": 0, "cloud_type": n})
            for n in (2, 7, 7)
        ),
        make_reading("HALF", at(11.5), **SKY | {"ghi": 600, "cloud_type": 4}),
    ]
    tables = {"ground_readings": ground, "satellite_readings": satellite}
    data_dir = write_tables(tmp_path_factory.mktemp("worldwide"), **tables)
    return {
        (r.station, r.ts.hour): r
        for r in fuse_sources_worldwide(spark, data_dir).collect()
    }


def test_zero_midday_ghi_is_dropout_in_tropics_but_not_in_polar_night(fused):
    assert (fused["HALF", 11].ghi, fused["POLAR", 12].ghi, fused["POLAR", 6].ghi) == (
        500,
        0,
        3,
    )


def test_half_hour_satellite_readings_are_joined_and_replace_sentinel_values(fused):
    assert [fused["HALF", hour].ghi for hour in (10, 12)] == [400, 600]
    assert fused["HALF", 10].air_temp == 21


def test_wind_direction_wraps_around_north_and_cloud_type_stays_categorical(fused):
    rows = [fused["HALF", hour] for hour in (10, 11, 12, 15)]
    assert [row.wind_dir for row in rows] == pytest.approx([330, 350, 10, 10])
    assert [row.cloud_type for row in rows] == [1, 7, 4, 4]


def test_night_ghi_is_filled_with_zero_and_unmatched_stations_are_dropped(fused):
    assert (fused["HALF", 15].ghi, fused["HALF", 23].ghi) == (600, 0)
    assert len(fused) == 7 and ("NO SITE", 23) not in fused


def test_clock_offset_after_gap_is_corrected_before_fusion(spark, tmp_path):
    rng, ground, satellite = random.Random(3), [], []
    for hour in [*range(8 * 24), *range(10 * 24, 18 * 24)]:
        air_temp = 25 + 6 * math.sin(hour * math.pi / 12) + rng.gauss(0, 1)
        ground.append(
            make_reading(
                "A", at(hour), **WEATHER | {"air_temp": air_temp + rng.random()}
            )
        )
        satellite.append(
            make_reading("A", at(hour), **SKY | {"dni": hour}, sat_air_temp=air_temp)
        )
    shifted_ground = [
        r | {"ts": r["ts"] + timedelta(hours=3 * (r["ts"] > at(9 * 24)))}
        for r in ground
    ]
    reference_dir, shifted_dir = (
        write_tables(
            tmp_path / name, ground_readings=rows, satellite_readings=satellite
        )
        for name, rows in (("right", ground), ("wrong", shifted_ground))
    )
    expected = run_sql(worldwide_sql.FUSE_SOURCES_WORLDWIDE, reference_dir)
    assert_same_rows(
        fuse_sources_worldwide(spark, shifted_dir, set_clocks=True), expected
    )


def test_forest_predicts_all_holdout_rows_and_beats_mean_baseline(
    spark, sample_dir, workspace
):
    with pytest.raises(MissingInputError, match="features_worldwide"):
        train_worldwide_forest(spark, sample_dir, workspace.root)
    dataset_df = training_dataset_worldwide(spark, sample_dir, workspace.root)
    holdout_df = dataset_df.filter("split != 'train'")
    scored_df = train_worldwide_forest(
        spark, sample_dir, workspace.root, LIGHTWEIGHT_FOREST
    )
    actuals_df = holdout_df.unpivot(
        ["station", "ts", "split"], ["ghi", "dni"], "target", "actual"
    )
    assert_same_rows(
        scored_df.filter("predicted IS NOT NULL").drop("predicted"),
        actuals_df.toArrow(),
    )
    metrics = workspace.read("reports/errors/worldwide_forest").collect()
    assert len(metrics) == 4 and all(
        row.rmse < row.baseline_rmse / 2 for row in metrics
    )
