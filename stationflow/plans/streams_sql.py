"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from stationflow.plans.cleaning_sql import (
    DETECT_ANOMALIES,
    GROUND,
    NON_NULL_SENSOR_COUNT,
    SATELLITE,
)
from stationflow.plans.ingest_sql import LOADED_GROUND_LINES, LOADED_SATELLITE_LINES
from stationflow.plans.preparation_sql import STATION_WINDOWS, history_columns_sql
from stationflow.plans.sql_text import expand_per_column, means_by_key
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, MEASURES, SENSORS
from stationflow.streaming.features import WEATHER, WEATHER_HISTORY

STREAM_INGEST_GROUND = f"SELECT * EXCLUDE (arrived_at) FROM ({LOADED_GROUND_LINES})"

STREAM_INGEST_SATELLITE = (
    f"SELECT * EXCLUDE (arrived_at) FROM ({LOADED_SATELLITE_LINES})"
)

STREAM_NULL_MONITOR = f"""
    SELECT station, ts::DATE AS obs_date, 6 * count(*) AS total_cells,
        sum(6 - {NON_NULL_SENSOR_COUNT})::BIGINT AS null_cells, 100 * null_cells / total_cells AS null_pct,
        max(loaded_at) AS last_loaded_at
    FROM ({GROUND}) WHERE ts IS NOT NULL GROUP BY station, obs_date
"""

STREAM_ANOMALY_EPISODES = f"""
    WITH pauses AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY station ORDER BY ts) AS pause
        FROM ({DETECT_ANOMALIES})
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
            OVER (PARTITION BY station ORDER BY ts) AS episode
        FROM pauses
    )
    SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_anomalies,
        min(ghi) AS min_ghi
    FROM numbered GROUP BY station, episode
"""

STREAM_IMPUTE = f"""
    SELECT station, ts, {expand_per_column("coalesce(g.$, sat_$) AS $", SENSOR_TO_SATELLITE_COLUMN)}, wind_dir, precip,
        {expand_per_column("(g.$ IS NULL AND sat_$ IS NOT NULL)::INT", SENSOR_TO_SATELLITE_COLUMN, " + ")} AS n_imputed
    FROM ({means_by_key(GROUND, SENSORS)}) g LEFT JOIN ({means_by_key(SATELLITE, MEASURES)}) USING (station, ts)
"""

STREAM_LAG_FEATURES = f"""
    SELECT *, {history_columns_sql(WEATHER_HISTORY)} FROM ({means_by_key(GROUND, WEATHER)}) {STATION_WINDOWS}
"""
