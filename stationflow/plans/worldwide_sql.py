"""DuckDB SQL equivalents of the worldwide network jobs, without clock correction."""

from stationflow.operators.plausibility import PHYSICAL_LIMITS
from stationflow.plans.cleaning_sql import (
    GROUND,
    MEAN_VECTOR,
    REPAIRED_BY_SUN,
    SATELLITE,
    fill_angles_and_codes_sql,
    interpolate_sql,
    with_elevation_sql,
)
from stationflow.plans.preparation_sql import training_set_sql
from stationflow.plans.sql_text import expand_per_column, means_by_key
from stationflow.schemas import COORDINATES, SENSOR_TO_SATELLITE_COLUMN, IRRADIANCE

_SATELLITE_COLUMNS = (*IRRADIANCE, *SENSOR_TO_SATELLITE_COLUMN.values())
_CONTINUOUS_COLUMNS = (*SENSOR_TO_SATELLITE_COLUMN, "precip", *IRRADIANCE)

_PLAUSIBLE_MEANS = ", ".join(
    f"avg({name}) FILTER ({name} BETWEEN {low} AND {high}) AS {name}"
    for name, (low, high) in PHYSICAL_LIMITS.items()
    if name in _CONTINUOUS_COLUMNS
)

_NEAREST_VALUE = (
    "first($ ORDER BY abs(epoch(s.ts - g.ts)), s.ts) FILTER ($ IS NOT NULL) AS $"
)

_ALIGNED = f"""
    WITH hours AS (
        SELECT station, ts, {expand_per_column("avg($) AS $", COORDINATES)}, {_PLAUSIBLE_MEANS}, {MEAN_VECTOR}
        FROM ({GROUND}) WHERE ts IS NOT NULL GROUP BY station, ts
    ),
    clouds AS (
        SELECT station, ts, cloud_type AS code
        FROM ({SATELLITE}) WHERE code IS NOT NULL GROUP BY station, ts, code
        QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY -count(*), code) = 1
    ),
    sky AS (FROM ({means_by_key(REPAIRED_BY_SUN, _SATELLITE_COLUMNS)}) LEFT JOIN clouds USING (station, ts)),
    matched AS (
        SELECT g.*, {expand_per_column(_NEAREST_VALUE, [*_SATELLITE_COLUMNS, "code"])}
        FROM hours g LEFT JOIN sky s ON s.station = g.station
            AND s.ts BETWEEN g.ts - INTERVAL 30 MINUTE AND g.ts + INTERVAL 30 MINUTE
        GROUP BY ALL
    )
    SELECT * REPLACE ({expand_per_column("coalesce($, sat_$) AS $", SENSOR_TO_SATELLITE_COLUMN)}), station AS pool FROM matched
"""

_FILLED = fill_angles_and_codes_sql(
    interpolate_sql(
        f"SELECT *, {expand_per_column('$ IS NULL AS $_filled', IRRADIANCE)} FROM ({_ALIGNED})",
        _CONTINUOUS_COLUMNS,
        copy_later=True,
    )
)

FUSE_SOURCES_WORLDWIDE = f"""
    SELECT station, ts, latitude, longitude, {expand_per_column("$", SENSOR_TO_SATELLITE_COLUMN)}, wind_dir, precip,
        {expand_per_column("if($_filled AND elevation < 0, 0, $) AS $", IRRADIANCE)}, cloud_type
    FROM ({with_elevation_sql(_FILLED)}) f
    WHERE {expand_per_column("f.$ IS NOT NULL", [*_CONTINUOUS_COLUMNS, "wind_dir", "cloud_type"], " AND ")}
"""

TRAINING_DATASET_WORLDWIDE = training_set_sql(FUSE_SOURCES_WORLDWIDE)
