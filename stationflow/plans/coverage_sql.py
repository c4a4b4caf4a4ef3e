"""DuckDB reference queries for the coverage jobs."""

from stationflow.plans.cleaning_sql import GROUND
from stationflow.plans.sql_text import expand_per_column
from stationflow.schemas import SENSORS

SENSOR_HOURS = f"""
    SELECT station, sensor, date_trunc('hour', ts) AS hour_start, count(reading) > 0 AS has_value
    FROM ({GROUND}) UNPIVOT INCLUDE NULLS (reading FOR sensor IN ({expand_per_column("$", SENSORS)}))
    WHERE ts IS NOT NULL GROUP BY ALL
"""

STATION_COVERAGE = """
    SELECT coalesce(g.station, s.station) AS station,
        min(g.ts) AS ground_first, max(g.ts) AS ground_last, count(g.ts) AS ground_times,
        min(s.ts) AS sat_first, max(s.ts) AS sat_last, count(s.ts) AS sat_times,
        count(*) FILTER (g.ts = s.ts) AS matched_times
    FROM (SELECT DISTINCT station, ts FROM ground_readings) g
    FULL JOIN (SELECT DISTINCT station, ts FROM satellite_readings) s
        ON g.station = s.station AND g.ts = s.ts
    GROUP BY 1
"""

MISSING_HOURS = """
    WITH hours AS (
        SELECT DISTINCT station, date_trunc('hour', ts) AS this FROM ground_readings
        WHERE ts IS NOT NULL
    )
    SELECT station, this + INTERVAL 1 HOUR AS gap_start, later - INTERVAL 1 HOUR AS gap_end,
        date_diff('hour', this, later) - 1 AS n_hours
    FROM (SELECT *, lead(this) OVER (PARTITION BY station ORDER BY this) AS later FROM hours)
    WHERE n_hours > 0
"""

SENSOR_OUTAGES = f"""
    WITH down AS (
        SELECT *, hour_start - INTERVAL 1 HOUR
            * row_number() OVER (PARTITION BY station, sensor ORDER BY hour_start) AS run
        FROM ({SENSOR_HOURS}) WHERE NOT has_value
    )
    SELECT station, sensor, min(hour_start) AS first_ts, max(hour_start) AS last_ts,
        count(*) AS n_hours
    FROM down GROUP BY station, sensor, run
"""

MONTHLY_COMPLETENESS = f"""
    WITH hours AS (SELECT *, date_trunc('month', hour_start) AS first_day FROM ({SENSOR_HOURS})),
    months AS (
        SELECT station, sensor,
            unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
        FROM hours GROUP BY station, sensor
    )
    SELECT station, sensor, first_day::DATE AS month_start,
        24 * day(last_day(first_day)) - count(has_value) AS absent_hours,
        count(*) FILTER (NOT has_value) AS null_hours, count(*) FILTER (has_value) AS valued_hours,
        100 * valued_hours / (24 * day(last_day(first_day))) AS complete_pct
    FROM months LEFT JOIN hours USING (station, sensor, first_day)
    GROUP BY station, sensor, first_day
"""
