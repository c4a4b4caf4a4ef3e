"""Spatial jobs that share data between nearby stations rather than across the whole network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.fusion import fuse
from stationflow.operators.lookup import Lookup
from stationflow.operators.neighbours import impute_from_nearest
from stationflow.operators.regions import LINK_KM, find_regions, with_region
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, PER_REGION, SENSORS
from stationflow.sources import inputs


def fill_from_nearest_station(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Impute wind direction and precipitation from the nearest station.

    These sensors have no satellite fallback. Only observed values from the same hour are used,
    and the source station is recorded for each value.
    """
    readings = inputs.ground_readings(spark, data_dir)
    stations = inputs.read_stations(spark, data_dir)
    ground_only_sensors = [
        name for name in SENSORS if name not in SENSOR_TO_SATELLITE_COLUMN
    ]
    return impute_from_nearest(readings, stations, ground_only_sensors, radius_km)


def station_regions(
    spark: SparkSession, data_dir: str, link_km: float = LINK_KM
) -> DataFrame:
    """Group stations into connected components, linking pairs at most ``link_km`` apart.

    Each component is a region, identified by its lowest station code.
    """
    regions = find_regions(inputs.read_stations(spark, data_dir), link_km)
    region_sizes = regions.groupBy("region_code").agg(F.count("*").alias("n_stations"))
    return regions.join(region_sizes, "region_code").select(
        "station", "region_code", "n_stations"
    )


def fuse_sources_per_region(
    spark: SparkSession, data_dir: str, link_km: float = LINK_KM
) -> DataFrame:
    """Repair and fuse the sources for all regions at once, pooling stations within each region."""
    region_lookup = Lookup(find_regions(inputs.read_stations(spark, data_dir), link_km))
    ground, satellite = (
        with_region(df, region_lookup) for df in inputs.readings(spark, data_dir)
    )
    return fuse(ground, satellite, PER_REGION)
