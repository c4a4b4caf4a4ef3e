"""DuckDB reference queries for the profiling jobs, with exact values for the approximate ones."""

from stationflow.plans.cleaning_sql import GROUND, SATELLITE
from stationflow.plans.ingest_sql import GROUND_HEADERS, GROUND_LINES, missing
from stationflow.plans.sql_text import expand_per_column
from stationflow.schemas import GROUND_READINGS, IRRADIANCE, SATELLITE_READINGS, SENSORS


def _column_summaries_sql(table_name: str, source_sql: str, columns: list[str]) -> str:
    summary_template = f"""
        SELECT '{table_name}' AS table_name, '$' AS column_name,
            CASE typeof(min($)) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
            count(*) AS n_rows, count($) AS n_non_null
        FROM ({source_sql})
    """
    return expand_per_column(summary_template, columns, " UNION ALL ")


PROFILE_STATION_NULLS = f"""
    WITH timed AS (
        SELECT file_name, 15 - len([v FOR v IN f[3:17] IF NOT {missing("v")}]) AS n_missing
        FROM ({GROUND_LINES}) WHERE ts IS NOT NULL
    )
    SELECT file_name, split_part(file_name, '.', 1) AS file_stem,
        15 * count(n_missing) AS total_cells, coalesce(sum(n_missing), 0)::BIGINT AS null_cells,
        if(total_cells = 0, 0, 100 * null_cells / total_cells) AS null_pct
    FROM ({GROUND_HEADERS}) LEFT JOIN timed USING (file_name)
    WHERE header IS NOT NULL AND lower(file_name) LIKE '%.csv' GROUP BY file_name
"""

PROFILE_COLUMN_NULLS = f"""
    WITH cells AS (
        SELECT file_name, f, unnest(header) AS title, generate_subscripts(header, 1) AS place
        FROM ({GROUND_LINES}) WHERE file_name IN (SELECT file_name FROM ground_manifest)
    )
    SELECT file_name, place::INT AS column_no,
        if(title = '', 'Unnamed: ' || (place - 1), title) AS column_name,
        count(*) AS n_rows, count(*) FILTER ({missing("f[place]")}) AS null_count,
        100 * null_count / n_rows AS null_pct,
        rank() OVER (PARTITION BY file_name ORDER BY null_count DESC)::INT AS null_rank
    FROM cells GROUP BY file_name, place, title
"""

BEST_STATIONS = f"""
    WITH totals AS (
        SELECT station, sum(total_cells)::BIGINT AS total_cells,
            sum(null_cells)::BIGINT AS null_cells
        FROM ({PROFILE_STATION_NULLS}) JOIN stations ON station = string_split(file_name, '_')[2]
        GROUP BY station
    )
    SELECT station,
        row_number() OVER (ORDER BY null_cells / total_cells, station)::INT AS station_rank,
        total_cells, null_cells, 100 * null_cells / total_cells AS null_pct
    FROM totals WHERE total_cells > 0 QUALIFY station_rank <= 4
"""

RECONCILE_COORDINATES = """
    SELECT station, site,
        CASE WHEN site IS NULL THEN 'ground_only' WHEN station IS NULL THEN 'satellite_only'
             ELSE 'both' END AS status,
        s.latitude - g.latitude AS latitude_diff, s.longitude - g.longitude AS longitude_diff
    FROM stations g FULL JOIN satellite_sites s ON upper(station) = upper(site)
"""

TABLE_SUMMARY = f"""
    {_column_summaries_sql("ground_readings", GROUND, GROUND_READINGS.names)}
    UNION ALL {_column_summaries_sql("satellite_readings", SATELLITE, SATELLITE_READINGS.names)}
"""

PREVIEW_READINGS = f"""
    SELECT row_number() OVER (ORDER BY {expand_per_column("$ NULLS LAST", ["ts", "station", *SENSORS])})::INT
        AS row_no, station, ts, {expand_per_column("$", SENSORS)}
    FROM ({GROUND}) QUALIFY row_no <= 5
"""

SORTED_READINGS = f"""
    SELECT station, column_name, list(reading ORDER BY reading) AS readings FROM (
        FROM ({GROUND}) UNPIVOT (reading FOR column_name IN ({expand_per_column("$", SENSORS)}))
        UNION ALL BY NAME
        FROM ({SATELLITE}) UNPIVOT (reading FOR column_name IN ({expand_per_column("$", IRRADIANCE)}))
    ) GROUP BY ALL
"""

EXACT_COVERAGE = """
    SELECT table_name, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_rows,
        count(DISTINCT station) AS stations, count(DISTINCT (station, ts)) AS station_times
    FROM (SELECT 'ground_readings' AS table_name, station, ts FROM ground_readings
          UNION ALL SELECT 'satellite_readings', station, ts FROM satellite_readings)
    WHERE ts IS NOT NULL GROUP BY ALL
"""
