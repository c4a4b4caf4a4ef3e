"""Tests for nearest-neighbour search and station regions against brute-force pairwise references."""

import random

import pytest
from pyspark.sql import functions as F

from stationflow.operators import neighbours
from stationflow.operators.components import connected_components
from stationflow.plans import geography, geography_sql
from stationflow.schemas import STATIONS
from tests.builders import at, make_dataframe, make_reading, write_tables
from tests.comparison import assert_same_rows, run_sql


def make_random_coordinates(rng, count, latitude, longitude, max_offset_deg):
    def jitter(centre):
        return centre + rng.uniform(-max_offset_deg, max_offset_deg)

    return [
        (jitter(latitude), (jitter(longitude) + 180) % 360 - 180) for _ in range(count)
    ]


def assign_station_codes(rng, coordinates):
    codes = rng.sample(range(len(coordinates)), len(coordinates))
    return [
        (f"S{code:04}", *lat_lon)
        for code, lat_lon in zip(codes, coordinates, strict=True)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write two dense clusters, co-located stations, a long chain, and antimeridian and polar sites."""
    rng = random.Random(5)
    coordinates = [
        *make_random_coordinates(rng, 90, -6, -36, 0.02),
        *make_random_coordinates(rng, 60, -6.25, -36, 0.02),
        *make_random_coordinates(rng, 40, -6, -36, 1.5),
        *[(-6.1, -36.6)] * 40,
        *[(20, 0.22 * step) for step in range(30)],
        *make_random_coordinates(rng, 25, 0, 180, 0.6),
        *[(89.7 + rng.random() * 0.3, rng.uniform(-180, 180)) for _ in range(12)],
    ]
    stations = assign_station_codes(rng, coordinates)
    readings = [
        make_reading(
            code,
            at(hour),
            wind_dir=rng.choice([None, rng.random()]),
            precip=rng.random() if station_idx >= 90 and rng.random() < 0.4 else None,
        )
        for station_idx, (code, _, _) in enumerate(stations)
        for hour in range(3)
    ]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(output_dir, stations=stations, ground_readings=readings)


def test_nearest_station_fill_matches_reference_sql_in_dense_areas(spark, crowded_dir):
    expected = run_sql(geography_sql.FILL_FROM_NEAREST_STATION, crowded_dir)
    assert_same_rows(geography.fill_from_nearest_station(spark, crowded_dir), expected)


def test_regions_match_reference_sql_in_dense_areas(spark, crowded_dir):
    expected = run_sql(geography_sql.STATION_REGIONS, crowded_dir)
    assert_same_rows(geography.station_regions(spark, crowded_dir), expected)


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    stations_df = make_dataframe(
        spark,
        assign_station_codes(rng, make_random_coordinates(rng, 2000, -6, -36, 0.1)),
        STATIONS,
    )
    is_donor = F.col("station") < "S1000"
    pair_counts = []
    original_compare = neighbours._compare

    def compare_spy(*args):
        pair_counts.append(original_compare(*args).count())
        return original_compare(*args)

    monkeypatch.setattr(neighbours, "_compare", compare_spy)
    donors_df = stations_df.filter(is_donor).withColumn("offer", F.col("station"))
    assert (
        neighbours.find_nearest_donor(
            stations_df.filter(~is_donor), donors_df, [], stations_df, 50
        ).count()
        == 1000
    )
    assert sum(pair_counts) < 0.05 * 1000 * 1000


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(8).sample(range(10, 210), 200)
    edges = [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)]
    roots = dict(
        connected_components(make_dataframe(spark, edges, "a long, b long")).collect()
    )
    assert roots == {2: 1} | dict.fromkeys(range(11, 210), 10)
