"""DuckDB reference queries for the cleaning jobs, evaluated row by row over full time series."""

from collections.abc import Sequence

from stationflow.plans.sql_text import expand_per_column, means_by_key
from stationflow.schemas import (
    COORDINATES,
    SENSOR_TO_SATELLITE_COLUMN,
    FUSED_VALUES,
    IRRADIANCE,
    MEASURES,
    SENSORS,
)

GROUND = f"""
    SELECT * REPLACE ({expand_per_column("if(isfinite($), $, NULL) AS $", SENSORS)}) FROM ground_readings
"""

SATELLITE = f"""
    SELECT * REPLACE ({expand_per_column("if(isfinite($), $, NULL) AS $", MEASURES)}) FROM satellite_readings
"""

IS_ANOMALY = "coalesce(hour(ts) BETWEEN 7 AND 17 AND ghi < 10, false)"


def with_pool_sql(query: str, pool_expr: str) -> str:
    """Return SQL that adds a ``pool`` column to ``query``."""
    return f"SELECT *, {pool_expr} AS pool FROM ({query})"


def interpolate_sql(query: str, columns: Sequence[str], copy_later: bool) -> str:
    """Return SQL that linearly interpolates nulls within each ``pool``.

    Nulls sort after non-null values with the same timestamp. Trailing nulls are forward-filled,
    and leading nulls are backfilled only if ``copy_later`` is set.
    """
    window_spec = "PARTITION BY pool ORDER BY ts, $ IS NULL, station, $"
    point = "if($ IS NULL, NULL, {'t': epoch(ts), 'v': $})"
    anchors = f"""lag({point} IGNORE NULLS) OVER ({window_spec}) AS a_$,
                  lead({point} IGNORE NULLS) OVER ({window_spec}) AS b_$"""
    interpolated = "a_$.v + (b_$.v - a_$.v) * (epoch(ts) - a_$.t) / (b_$.t - a_$.t)"
    filled = (
        f"coalesce($, {interpolated}, a_$.v, {'b_$.v' if copy_later else 'NULL'}) AS $"
    )
    return f"""
        SELECT * EXCLUDE ({expand_per_column("a_$, b_$", columns)}) REPLACE ({expand_per_column(filled, columns)})
        FROM (SELECT *, {expand_per_column(anchors, columns)} FROM ({query}))
    """


def repair_sql(satellite_query: str, anomaly_condition: str = IS_ANOMALY) -> str:
    """Return SQL that masks and interpolates satellite dropouts within each ``pool``."""
    masked = f"""
        SELECT * REPLACE ({expand_per_column("if(masked, NULL, $) AS $", IRRADIANCE)}) FROM (
            SELECT *, bool_or({anomaly_condition}) OVER (PARTITION BY pool, ts) AS masked
            FROM ({satellite_query})
        )
    """
    return interpolate_sql(masked, IRRADIANCE, copy_later=False)


def align_sql(ground_query: str, satellite_query: str) -> str:
    """Return SQL that left-joins ground means to repaired satellite means on pool and timestamp."""
    return f"""
        SELECT * FROM ({means_by_key(ground_query, [*COORDINATES, *SENSORS], "station, ts, pool")})
        LEFT JOIN ({means_by_key(repair_sql(satellite_query), MEASURES, "pool, ts")}) USING (pool, ts)
    """


def fill_gaps_sql(aligned_query: str) -> str:
    """Return SQL that builds the fused table from aligned sources, keeping the ``pool`` column."""
    value_exprs = [
        f"coalesce({name}, {SENSOR_TO_SATELLITE_COLUMN.get(name, 'NULL')}) AS {name}"
        for name in FUSED_VALUES
    ]
    imputed = f"""
        SELECT station, ts, pool, latitude, longitude, {", ".join(value_exprs)} FROM ({aligned_query})
    """
    return f"""
        SELECT * FROM ({interpolate_sql(imputed, FUSED_VALUES, copy_later=True)})
        WHERE {expand_per_column("$ IS NOT NULL", FUSED_VALUES, " AND ")}
    """


def fuse_sql(
    pool_expr: str, ground_query: str = GROUND, satellite_query: str = SATELLITE
) -> str:
    """Return SQL for the gap-free fused table, with rows pooled by ``pool_expr``."""
    fused = fill_gaps_sql(
        align_sql(
            with_pool_sql(ground_query, pool_expr),
            with_pool_sql(satellite_query, pool_expr),
        )
    )
    return f"SELECT * EXCLUDE (pool) FROM ({fused})"


def with_elevation_sql(query: str) -> str:
    """Return SQL that adds the solar ``elevation`` for each row's location and time."""
    return f"""
        SELECT *, radians(360 * (dayofyear(ts) - 81) / 365) AS b, radians(23.45 * sin(b)) AS tilt,
            15 * (hour(ts) + minute(ts) / 60 - 12) + longitude - 15 * floor(longitude / 15 + 0.5)
                + (9.87 * sin(2 * b) - 7.53 * cos(b) - 1.5 * sin(b)) / 4 AS turn,
            sin(radians(latitude)) * sin(tilt)
                + cos(radians(latitude)) * cos(tilt) * cos(radians(turn)) AS sine,
            degrees(asin(greatest(least(sine, 1), -1))) AS elevation
        FROM ({query})
    """


def fill_angles_and_codes_sql(query: str) -> str:
    """Return SQL that imputes wind direction and cloud type.

    ``query`` must provide the mean wind vector as ``x`` and ``y``, and the cloud type as ``code``.
    """
    anchors = """
        lag(if($ IS NULL, NULL, {'t': epoch(ts), 'v': $}) IGNORE NULLS) OVER record AS a_$,
        lead(if($ IS NULL, NULL, {'t': epoch(ts), 'v': $}) IGNORE NULLS) OVER record AS b_$
    """
    return f"""
        WITH known AS (
            SELECT *, if(sqrt(x * x + y * y) >= 1e-6, degrees(atan2(x, y)), NULL) AS angle
            FROM ({query})
        ),
        anchored AS (
            SELECT *, epoch(ts) AS t, {expand_per_column(anchors, ["angle", "code"])}
            FROM known WINDOW record AS (PARTITION BY station ORDER BY ts)
        )
        SELECT *, (b_angle.v - a_angle.v + 720) % 360 AS arc,
            if(arc > 180.000001, arc - 360, arc) * (t - a_angle.t) / (b_angle.t - a_angle.t)
                AS turned,
            (coalesce(angle, a_angle.v + turned, a_angle.v, b_angle.v) + 720) % 360 AS direction,
            if(direction >= 359.999999, 0, direction) AS wind_dir,
            coalesce(code, if(b_code.t - t < t - a_code.t, b_code.v, a_code.v), b_code.v)
                AS cloud_type
        FROM anchored
    """


DETECT_ANOMALIES = (
    f"SELECT station, ts, ghi, dni, dhi FROM ({SATELLITE}) WHERE {IS_ANOMALY}"
)

REPAIR_ANOMALIES = f"""
    SELECT station, ts, ghi, dni, dhi, masked FROM ({repair_sql(with_pool_sql(SATELLITE, "0"))})
"""

REPAIR_ANOMALIES_PER_STATION = f"""
    SELECT station, ts, ghi, dni, dhi, masked FROM ({repair_sql(with_pool_sql(SATELLITE, "station"))})
"""

_IS_DARK_UNDER_SUN = "coalesce(elevation >= 15 AND ghi < 10, false)"

SCREEN_BY_SUN_POSITION = f"""
    SELECT station, ts, latitude, longitude, ghi, elevation, elevation >= 15 AS is_daylight,
        {_IS_DARK_UNDER_SUN} AS is_anomaly, {IS_ANOMALY} AS clock_anomaly
    FROM ({with_elevation_sql(SATELLITE)})
"""

REPAIRED_BY_SUN = repair_sql(
    with_pool_sql(with_elevation_sql(SATELLITE), "station"), _IS_DARK_UNDER_SUN
)

REPAIR_BY_SUN_POSITION = (
    f"SELECT station, ts, ghi, dni, dhi, masked FROM ({REPAIRED_BY_SUN})"
)

_REPAIRED_HOURS = f"""
    SELECT station, date_trunc('hour', ts) AS hour_start, {expand_per_column("avg($) AS $", IRRADIANCE)}
    FROM ({REPAIR_ANOMALIES_PER_STATION}) GROUP BY ALL
"""

DAILY_IRRADIATION = f"""
    WITH hours AS ({_REPAIRED_HOURS})
    SELECT station, hour_start::DATE AS obs_date, count(*) AS n_hours,
        {expand_per_column("sum($) / 1000 AS $_kwh", IRRADIANCE)}
    FROM hours WHERE ghi + dni + dhi IS NOT NULL GROUP BY ALL
"""

_CDF_DISTANCE = (
    "abs(avg((b.$ <= a.$)::INT) FILTER (a.y = b.y) - avg((b.$ <= a.$)::INT))"
)

TYPICAL_SOLAR_YEAR = f"""
    WITH days AS MATERIALIZED (
        SELECT station, obs_date, year(obs_date) AS y, month(obs_date) AS m,
            round(ghi_kwh, 6) AS ghi, round(dni_kwh, 6) AS dni
        FROM ({DAILY_IRRADIATION}) WHERE n_hours = 24
    ),
    gaps AS (
        SELECT station, m, a.y, ({expand_per_column(_CDF_DISTANCE, ["ghi", "dni"], " + ")}) / 2 AS gap
        FROM days a JOIN days b USING (station, m) GROUP BY station, m, a.y, a.obs_date
    ),
    candidates AS (
        SELECT station, m, y, avg(gap) AS distance FROM gaps GROUP BY station, m, y
        QUALIFY 2 * count(*) >= max(count(*)) OVER (PARTITION BY station, m)
    ),
    nearest AS (
        SELECT *, (count(*) OVER own)::INT AS n_candidates
        FROM candidates WINDOW own AS (PARTITION BY station, m)
        QUALIFY distance <= min(distance) OVER own + 1e-9
    ),
    chosen AS (FROM nearest QUALIFY y = min(y) OVER (PARTITION BY station, m))
    SELECT station, hour_start AS ts, h.ghi, h.dni, h.dhi, n_candidates, distance
    FROM (SELECT *, hour_start::DATE AS obs_date FROM ({_REPAIRED_HOURS})) h
    JOIN days USING (station, obs_date) JOIN chosen USING (station, m, y)
"""

COLLAPSE_DUPLICATES = f"""
    SELECT station, ts, count(*) AS n_readings, {expand_per_column("avg($) AS $", [*COORDINATES, *SENSORS])}
    FROM ({GROUND}) WHERE ts IS NOT NULL GROUP BY station, ts
"""

JOIN_SOURCES = f"""
    SELECT station, ts, {expand_per_column("g.$ AS $_ground", COORDINATES)}, {expand_per_column("$", SENSORS)},
        {expand_per_column("s.$ AS $_sat", COORDINATES)}, {expand_per_column("$", MEASURES)}
    FROM ({means_by_key(GROUND, [*COORDINATES, *SENSORS])}) g
    LEFT JOIN ({means_by_key(SATELLITE, [*COORDINATES, *MEASURES])}) s USING (station, ts)
"""

_NEAREST = """
    first($ ORDER BY abs(epoch(s.ts - g.ts)), s.ts) FILTER ($ IS NOT NULL) AS $,
    first(s.ts ORDER BY abs(epoch(s.ts - g.ts)), s.ts) FILTER ($ IS NOT NULL) AS $_ts
"""

JOIN_NEAREST_READINGS = f"""
    SELECT g.*, {expand_per_column(_NEAREST, MEASURES)}
    FROM ({means_by_key(GROUND, SENSORS)}) g LEFT JOIN ({means_by_key(SATELLITE, MEASURES)}) s
        ON s.station = g.station AND s.ts BETWEEN g.ts - INTERVAL 1 HOUR AND g.ts + INTERVAL 1 HOUR
    GROUP BY ALL
"""

MEAN_VECTOR = """
    avg(sin(radians(wind_dir))) FILTER (wind_dir BETWEEN 0 AND 360) AS x,
    avg(cos(radians(wind_dir))) FILTER (wind_dir BETWEEN 0 AND 360) AS y
"""

_WINDS_AND_CLOUDS = f"""
    WITH winds AS (
        SELECT station, ts, date_trunc('hour', ts) AS hour_start, {MEAN_VECTOR}
        FROM ({GROUND}) WHERE ts IS NOT NULL GROUP BY ALL
    ),
    clouds AS (
        SELECT station, date_trunc('hour', ts) AS hour_start, cloud_type AS code
        FROM ({SATELLITE}) WHERE code IS NOT NULL GROUP BY station, hour_start, code
        QUALIFY row_number() OVER (PARTITION BY station, hour_start ORDER BY -count(*), code) = 1
    )
    FROM winds LEFT JOIN clouds USING (station, hour_start)
"""

FILL_ANGLES_AND_CODES = f"""
    SELECT station, ts, wind_dir, angle IS NULL AND wind_dir IS NOT NULL AS wind_dir_filled,
        cloud_type, code IS NULL AND cloud_type IS NOT NULL AS cloud_type_filled
    FROM ({fill_angles_and_codes_sql(_WINDS_AND_CLOUDS)})
"""

NON_NULL_SENSOR_COUNT = f"list_count([{expand_per_column('$', SENSORS)}])"

GROUND_HOURS = f"""
    SELECT *, station AS pool, {NON_NULL_SENSOR_COUNT} AS n_known FROM ({means_by_key(GROUND, SENSORS)})
"""

INTERPOLATE_GROUND_GAPS = f"""
    SELECT station, ts, {expand_per_column("$", SENSORS)}, ({NON_NULL_SENSOR_COUNT} - n_known)::INT AS n_filled
    FROM ({interpolate_sql(GROUND_HOURS, SENSORS, copy_later=True)})
"""

FUSE_SOURCES = fuse_sql("0")

FUSE_SOURCES_PER_STATION = fuse_sql("station")
