"""DuckDB reference queries for the first run of each incremental job, using a full recompute."""

from stationflow.plans.cleaning_sql import GROUND, SATELLITE, fuse_sql
from stationflow.plans.ingest_sql import LOADED_GROUND_LINES, LOADED_SATELLITE_LINES
from stationflow.plans.preparation_sql import (
    TRAINING_DATASET_PER_STATION,
    training_set_sql,
)
from stationflow.plans.sql_text import expand_per_column, means_by_key
from stationflow.schemas import MEASURES, SENSORS

_UPSERT_OUTCOME = """
    CASE WHEN d.ts IS NULL THEN 'kept' WHEN s.ts IS NULL THEN 'inserted' ELSE 'updated' END
"""

_LATEST_VALUE = (
    "first($ ORDER BY arrived_at DESC, file_path DESC) FILTER ($ IS NOT NULL) AS $"
)


def _initial_load(readings_sql: str) -> str:
    return f"SELECT * FROM ({readings_sql}) WHERE loaded_at < '2023-01-03'"


UPSERT_GROUND_DELIVERIES = f"""
    WITH d AS (
        SELECT * FROM ({means_by_key(LOADED_GROUND_LINES, SENSORS, "station, ts, arrived_at, file_name")})
        QUALIFY row_number()
            OVER (PARTITION BY station, ts ORDER BY arrived_at DESC, file_name DESC) = 1
    )
    SELECT station, ts, {expand_per_column("if(d.ts IS NULL, s.$, d.$) AS $", SENSORS)}, {_UPSERT_OUTCOME} AS outcome
    FROM ({means_by_key(GROUND, SENSORS)}) s FULL JOIN d USING (station, ts)
"""

UPSERT_SATELLITE_DELIVERIES = f"""
    WITH d AS (
        SELECT station, ts, {expand_per_column(_LATEST_VALUE, MEASURES)}
        FROM ({means_by_key(LOADED_SATELLITE_LINES, MEASURES, "station, ts, arrived_at, file_path")})
        GROUP BY station, ts
    )
    SELECT station, ts, {expand_per_column("coalesce(d.$, s.$) AS $", MEASURES)}, {_UPSERT_OUTCOME} AS outcome
    FROM ({means_by_key(SATELLITE, MEASURES)}) s FULL JOIN d USING (station, ts)
"""

INITIAL_TRAINING_SET = training_set_sql(
    fuse_sql("station", _initial_load(GROUND), _initial_load(SATELLITE))
)

REFRESH_TRAINING_DATASET = f"""
    SELECT whole.*, early.air_temp AS air_temp_before, early.ghi AS ghi_before
    FROM ({TRAINING_DATASET_PER_STATION}) whole
    LEFT JOIN ({INITIAL_TRAINING_SET}) early USING (station, ts)
"""
