"""Jobs that report coverage and gaps in the archives."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import coverage
from stationflow.sources import inputs


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's time range in both archives and the number of shared timestamps."""
    return coverage.source_overlap(*inputs.readings(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a station has no rows, which make row lags differ from hourly lags."""
    return coverage.find_missing_intervals(inputs.ground_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a station reported but a sensor had no value."""
    return coverage.find_outages(inputs.ground_readings(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness per station, sensor and month, counting missing rows and null values."""
    return coverage.completeness_by_month(inputs.ground_readings(spark, data_dir))
