"""DuckDB reference queries for the spatial jobs, using brute-force pairwise station distances."""

from stationflow.plans.cleaning_sql import GROUND, SATELLITE, align_sql, fill_gaps_sql
from stationflow.plans.sql_text import means_by_key

DISTANCES = """
    SELECT a.station, b.station AS other, round(2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2))), 9) AS km
    FROM stations a, stations b
"""


def _nearest_fill_sql(sensor: str) -> str:
    return f"""
        SELECT station, ts, {sensor}, station AS {sensor}_from FROM hours WHERE {sensor} IS NOT NULL
        UNION ALL
        SELECT needy.station, needy.ts, donor.{sensor}, donor.station
        FROM hours needy JOIN near ON near.station = needy.station
            JOIN hours donor ON donor.station = near.other AND donor.ts = needy.ts
        WHERE needy.{sensor} IS NULL AND donor.{sensor} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY needy.station, needy.ts ORDER BY km, other) = 1
    """


def _pool_by_region_sql(readings_sql: str) -> str:
    return f"""
        SELECT readings.*, coalesce(region_code, station) AS pool
        FROM ({readings_sql}) readings LEFT JOIN regions USING (station)
    """


FILL_FROM_NEAREST_STATION = f"""
    WITH hours AS ({means_by_key(GROUND, ["wind_dir", "precip"])}),
    near AS (SELECT * FROM ({DISTANCES}) WHERE km <= 50)
    SELECT * FROM (SELECT station, ts FROM hours)
    LEFT JOIN ({_nearest_fill_sql("wind_dir")}) USING (station, ts)
    LEFT JOIN ({_nearest_fill_sql("precip")}) USING (station, ts)
"""

STATION_REGIONS = f"""
    WITH RECURSIVE links AS (SELECT * FROM ({DISTANCES}) WHERE km <= 25),
    reached AS (
        SELECT station, other FROM links
        UNION SELECT r.station, l.other FROM reached r JOIN links l ON l.station = r.other
    )
    SELECT station, min(other) AS region_code, count(*) AS n_stations FROM reached GROUP BY station
"""

FUSE_SOURCES_PER_REGION = f"""
    WITH regions AS ({STATION_REGIONS})
    SELECT * RENAME (pool AS region_code)
    FROM ({fill_gaps_sql(align_sql(_pool_by_region_sql(GROUND), _pool_by_region_sql(SATELLITE)))})
"""
