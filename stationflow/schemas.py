"""Column groups and the declared schemas of the input tables.

Timestamps are timezone-naive and are never converted. A missing value is always SQL ``NULL``.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = ("station", "ts")
COORDINATES = ("latitude", "longitude")
SENSORS = ("air_temp", "humidity", "pressure", "wind_speed", "wind_dir", "precip")
IRRADIANCE = ("ghi", "dni", "dhi")
SATELLITE_WEATHER = (
    "sat_air_temp",
    "sat_humidity",
    "sat_wind_speed",
    "cloud_type",
    "sat_pressure",
)
MEASURES = (*IRRADIANCE, *SATELLITE_WEATHER)
FUSED_VALUES = (*SENSORS, *IRRADIANCE, "cloud_type")
TARGETS = ("ghi", "dni")

# Maps ground sensor columns to their satellite fallback columns.
SENSOR_TO_SATELLITE_COLUMN = {
    "air_temp": "sat_air_temp",
    "humidity": "sat_humidity",
    "pressure": "sat_pressure",
    "wind_speed": "sat_wind_speed",
}

# Sentinel that some loggers write instead of leaving a field empty.
LOGGER_FAULT_SENTINEL = -9999.0

# Grouping keys for a pool: stations that share anomaly masks and are imputed from one another.
POOLED = ()
PER_STATION = ("station",)
PER_REGION = ("region_code",)


def _double_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


def _readings_schema(value_columns: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField("station", StringType()),
            StructField("ts", TimestampNTZType()),
            *_double_fields([*COORDINATES, *value_columns]),
            StructField("loaded_at", TimestampNTZType()),
        ]
    )


def _files_schema(name_column: str) -> StructType:
    return StructType(
        [
            StructField(name_column, StringType()),
            StructField("arrived_at", TimestampNTZType()),
            StructField("file_text", StringType()),
        ]
    )


STATIONS = StructType(
    [StructField("station", StringType()), *_double_fields(COORDINATES)]
)
SATELLITE_SITES = StructType(
    [StructField("site", StringType()), *_double_fields(COORDINATES)]
)
GROUND_MANIFEST = StructType([StructField("file_name", StringType())])
GROUND_FILES = _files_schema("file_name")
SATELLITE_FILES = _files_schema("file_path")
GROUND_READINGS = _readings_schema(SENSORS)
SATELLITE_READINGS = _readings_schema(MEASURES)
