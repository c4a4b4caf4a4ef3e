"""Jobs that repair, impute and fuse the ground and satellite archives."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import angles_and_codes, anomalies, energy, fusion
from stationflow.operators.anomalies import (
    DAYTIME_DROPOUT,
    FixedHoursRule,
    SunElevationRule,
)
from stationflow.operators.interpolation import interpolate_series
from stationflow.operators.nearest import Direction, join_nearest
from stationflow.operators.reshape import average_by_key
from stationflow.schemas import (
    COORDINATES,
    IRRADIANCE,
    KEY,
    MEASURES,
    PER_STATION,
    POOLED,
    SENSORS,
)
from stationflow.sources import inputs
from stationflow.sources.storage import scratch_scope
from stationflow.sources.tables import Workspace


def detect_anomalies(
    spark: SparkSession, data_dir: str, anomaly: FixedHoursRule = DAYTIME_DROPOUT
) -> DataFrame:
    """Return irradiance dropouts: by default, ``ghi`` below 10 W/m² from 07:00 to 17:59."""
    return inputs.satellite_readings(spark, data_dir, anomaly.matches()).select(
        *KEY, *IRRADIANCE
    )


def screen_by_sun_position(
    spark: SparkSession,
    data_dir: str,
    sun: SunElevationRule = SunElevationRule(),
    anomaly: FixedHoursRule = DAYTIME_DROPOUT,
) -> DataFrame:
    """Flag satellite anomalies using the solar ``elevation`` at each reading's location and time.

    The fixed-hours rule wrongly flags dark winter mornings and misses summer evening dropouts.
    Its result is included as ``clock_anomaly`` for comparison with ``is_anomaly``.
    """
    return inputs.satellite_readings(spark, data_dir).select(
        *KEY,
        *COORDINATES,
        "ghi",
        sun.elevation().alias("elevation"),
        sun.in_daylight().alias("is_daylight"),
        sun.matches().alias("is_anomaly"),
        anomaly.matches().alias("clock_anomaly"),
    )


def repair_by_sun_position(
    spark: SparkSession, data_dir: str, sun: SunElevationRule = SunElevationRule()
) -> DataFrame:
    """Mask the dropouts flagged by the solar elevation rule and interpolate them per site."""
    repaired = anomalies.repair_irradiance(
        inputs.satellite_readings(spark, data_dir), PER_STATION, sun
    )
    return repaired.select(*KEY, *IRRADIANCE, "masked")


def repair_anomalies(
    spark: SparkSession, data_dir: str, anomaly: FixedHoursRule = DAYTIME_DROPOUT
) -> DataFrame:
    """Mask irradiance at all sites when any has a dropout, and interpolate from pooled data."""
    return _load_and_repair(spark, data_dir, POOLED, anomaly)


def repair_anomalies_per_station(
    spark: SparkSession, data_dir: str, anomaly: FixedHoursRule = DAYTIME_DROPOUT
) -> DataFrame:
    """Mask and interpolate dropouts independently for each site."""
    return _load_and_repair(spark, data_dir, PER_STATION, anomaly)


def daily_irradiation(
    spark: SparkSession, data_dir: str, anomaly: FixedHoursRule = DAYTIME_DROPOUT
) -> DataFrame:
    """Aggregate each site's repaired irradiance to daily energy in kWh/m².

    Hours are weighted equally regardless of sampling rate, and partial days are not scaled up.
    """
    repaired = _load_and_repair(spark, data_dir, PER_STATION, anomaly)
    return energy.daily_totals(energy.hourly_means(repaired))


def typical_solar_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anomaly: FixedHoursRule = DAYTIME_DROPOUT,
) -> DataFrame:
    """Build and write a typical solar year for each site from its repaired readings.

    Each month comes from the year whose ``ghi`` and ``dni`` distributions over complete days best
    match those of all years. Rows keep their original ``ts``, and missing days are not imputed.
    """
    workspace = Workspace.at(spark, output_dir)
    with scratch_scope():
        typical_year = energy.build_typical_year(
            _load_and_repair(spark, data_dir, PER_STATION, anomaly)
        )
        return workspace.write("typical_solar_year", typical_year)


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average duplicate and sub-hourly ground readings into one row per station and hour."""
    readings = inputs.ground_readings(spark, data_dir)
    return average_by_key(
        readings, [*COORDINATES, *SENSORS], F.count("*").alias("n_readings")
    )


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ground station-hour to its satellite reading, without repair or imputation."""
    return fusion.join_raw_means(*inputs.readings(spark, data_dir))


def join_nearest_readings(
    spark: SparkSession,
    data_dir: str,
    tolerance_minutes: int = 60,
    direction: str = "either",
) -> DataFrame:
    """As-of join each ground station-hour to its site's nearest value and timestamp per measure.

    This lets readings match even if they are not on the hour. Ties go to the earlier reading.
    Set ``direction`` to ``earlier`` to exclude future readings, or ``later`` to exclude past ones.
    """
    ground_df, satellite_df = inputs.readings(spark, data_dir)
    ground_means = average_by_key(ground_df, SENSORS)
    satellite_means = average_by_key(satellite_df, MEASURES)
    tolerance = timedelta(minutes=tolerance_minutes)
    return join_nearest(
        ground_means, satellite_means, MEASURES, tolerance, Direction(direction)
    )


def fill_angles_and_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and impute the wind direction and cloud type for each ground station-hour.

    Wind direction uses the circular mean and is interpolated along the shorter arc. Cloud type
    uses the hourly mode and is filled from the nearest value in time. Imputed values are flagged.
    """
    hourly = angles_and_codes.join_wind_and_cloud(*inputs.readings(spark, data_dir))
    return angles_and_codes.fill_gaps(hourly, angles=["wind_dir"], codes=["cloud_type"])


def interpolate_ground_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing sensor values per station, and count the filled values in each row."""
    hourly = average_by_key(inputs.ground_readings(spark, data_dir), SENSORS)
    return interpolate_series(hourly, SENSORS)


def fuse_sources(
    spark: SparkSession, data_dir: str, anomaly: FixedHoursRule = DAYTIME_DROPOUT
) -> DataFrame:
    """Build a gap-free fused table, using the mean of all satellite sites for every station.

    This suits a network that lies within one weather region.
    """
    return fusion.fuse(*inputs.readings(spark, data_dir), POOLED, anomaly)


def fuse_sources_per_station(
    spark: SparkSession, data_dir: str, anomaly: FixedHoursRule = DAYTIME_DROPOUT
) -> DataFrame:
    """Build a gap-free fused table, imputing each station from its own data only."""
    return fusion.fuse(*inputs.readings(spark, data_dir), PER_STATION, anomaly)


def _load_and_repair(
    spark: SparkSession, data_dir: str, pool: Sequence[str], rule: FixedHoursRule
) -> DataFrame:
    readings = inputs.satellite_readings(spark, data_dir).select(*KEY, *IRRADIANCE)
    return anomalies.repair_irradiance(readings, pool, rule)
