"""DuckDB reference queries for the bucketed-table jobs. Bucketing does not affect the results."""

from stationflow.plans.cleaning_sql import JOIN_SOURCES
from stationflow.plans.preparation_sql import TRAINING_DATASET
from stationflow.plans.sql_text import expand_per_column

_COUNTS = """
    SELECT 'bucketed/$' AS table_name, count(*) AS n_rows,
        count(DISTINCT (station, ts)) FILTER (ts IS NOT NULL) AS n_station_times
    FROM $
"""

STORE_BUCKETED_READINGS = expand_per_column(
    _COUNTS, ["ground_readings", "satellite_readings"], " UNION ALL "
)

_LOADS = """
    SELECT 'bucketed/$' AS table_name, (loaded_at >= '2023-01-03')::INT AS load_no,
        count(*) AS n_rows, count(DISTINCT (station, ts)) FILTER (ts IS NOT NULL) AS n_station_times
    FROM $ GROUP BY load_no
"""

APPEND_BUCKETED_READINGS = expand_per_column(
    _LOADS, ["ground_readings", "satellite_readings"], " UNION ALL "
)

COMPACT_BUCKETED_READINGS = STORE_BUCKETED_READINGS

JOIN_BUCKETED_SOURCES = JOIN_SOURCES

STORE_BUCKETED_SPLITS = f"""
    SELECT * EXCLUDE (ghi, dni, dhi, split), ghi, dni, split FROM ({TRAINING_DATASET})
"""
