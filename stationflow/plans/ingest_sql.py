"""DuckDB reference queries for the ingestion jobs, over views named after the input tables."""

from stationflow.functions.fields import MISSING_TOKENS
from stationflow.plans.sql_text import expand_per_column
from stationflow.schemas import SENSORS
from stationflow.sources.ground import ALL_SENSORS, FIELDS
from stationflow.sources.satellite import MEASURE_HEADERS, TIME_HEADERS


def missing(field: str) -> str:
    """Build a SQL predicate that checks whether a field is null or a missing-value token."""
    return f"(coalesce({field}, '') IN {MISSING_TOKENS})"


def parse_number_sql(field: str) -> str:
    """Build a SQL expression that parses a field as a finite double, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({field}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
        AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"""


def _headers_sql(table: str, separator: str, header_line: int) -> str:
    return f"""
        SELECT *, CASE WHEN trim(lines[{header_line}], ' ') <> '' THEN
            [trim(title, ' ') FOR title IN string_split(lines[{header_line}], '{separator}')]
            END AS header
        FROM (SELECT * EXCLUDE (file_text), regexp_split_to_array(file_text, '\\r?\\n') AS lines
              FROM {table})
    """


def _data_lines_sql(headers_sql: str, separator: str, header_line: int) -> str:
    return f"""
        SELECT *, [trim(piece, ' ') FOR piece IN string_split(line_text, '{separator}')] AS f
        FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line_text,
                     generate_subscripts(lines, 1) AS line_no
              FROM ({headers_sql}) WHERE header IS NOT NULL)
        WHERE line_no > {header_line} AND trim(line_text, ' ') <> ''
    """


def _field_by_name_sql(title: str) -> str:
    return f"f[list_position(header, '{title}')]"


GROUND_HEADERS = _headers_sql("ground_files", ";", 11)

SATELLITE_HEADERS = _headers_sql("satellite_files", ",", 3)

GROUND_LINES = f"""
    SELECT *, string_split(file_name, '_')[2] AS station,
        CASE WHEN regexp_full_match(f[1], '\\d{{4}}-\\d\\d-\\d\\d') AND f[1] >= '0001'
            AND NOT {missing("f[2]")} AND regexp_matches(lpad(f[2], 4, '0'), '^([01]\\d|2[0-3])')
            THEN try_strptime(f[1] || ' ' || lpad(f[2], 4, '0')[1:2], '%Y-%m-%d %H') END AS ts,
        {", ".join(f"{parse_number_sql(f'f[{FIELDS.index(name) + 1}]')} AS {name}" for name in ALL_SENSORS)}
    FROM ({_data_lines_sql(GROUND_HEADERS, ";", 11)})
"""

GROUND_CSV_LINES = f"SELECT * FROM ({GROUND_LINES}) WHERE lower(file_name) LIKE '%.csv'"

LOADED_GROUND_LINES = f"""
    SELECT file_name, line_no, arrived_at, station, ts, latitude, longitude, {expand_per_column("$", SENSORS)}
    FROM ({GROUND_LINES}) JOIN stations USING (station)
    WHERE file_name IN (SELECT file_name FROM ground_manifest)
"""

WANTED_SATELLITE_FILES = f"""
    SELECT * FROM ({SATELLITE_HEADERS}) JOIN satellite_sites ON site = split_part(file_path, '/', 1)
    WHERE len(string_split(file_path, '/')) = 2 AND file_path LIKE '%.csv'
"""

SATELLITE_LINES = f"""
    SELECT file_path, line_no, arrived_at, upper(site) AS station,
        CASE WHEN regexp_full_match(array_to_string(clock, ','), '\\d{{4}}(,\\d+){{4}}')
            AND part[1] > 0 AND part[4] < 24 AND part[5] < 60
            THEN try(make_timestamp(part[1], part[2], part[3], part[4], part[5], 0)) END AS ts,
        latitude, longitude,
        {", ".join(f"{parse_number_sql(_field_by_name_sql(header))} AS {alias}" for header, alias in MEASURE_HEADERS.items())}
    FROM (SELECT *, [{", ".join(map(_field_by_name_sql, TIME_HEADERS))}] AS clock,
                 [try_cast(piece AS BIGINT) FOR piece IN clock] AS part
          FROM ({_data_lines_sql(WANTED_SATELLITE_FILES, ",", 3)}))
"""

LOADED_SATELLITE_LINES = f"SELECT * FROM ({SATELLITE_LINES}) WHERE ts IS NOT NULL"

INGEST_GROUND = (
    f"SELECT * EXCLUDE (file_name, line_no, arrived_at) FROM ({LOADED_GROUND_LINES})"
)

INGEST_SATELLITE = f"""
    SELECT * EXCLUDE (file_path, line_no, arrived_at) FROM ({LOADED_SATELLITE_LINES})
"""

CLASSIFIED_GROUND_FILES = f"""
    WITH names AS (SELECT file_name FROM ground_files UNION SELECT file_name FROM ground_manifest),
    counts AS (
        SELECT file_name, count(*) AS n, count(*) - count(ts) AS bad
        FROM ({GROUND_LINES}) GROUP BY file_name
    )
    SELECT file_name, string_split(file_name, '_')[2] AS station,
        CASE WHEN arrived_at IS NULL THEN 'absent'
             WHEN file_name NOT IN (SELECT file_name FROM ground_manifest) THEN 'unlisted'
             WHEN header IS NULL THEN 'unreadable'
             WHEN n IS NULL THEN 'empty'
             WHEN latitude IS NULL THEN 'unknown_station'
             ELSE 'loaded' END AS status,
        n, bad
    FROM names LEFT JOIN ({GROUND_HEADERS}) USING (file_name) LEFT JOIN counts USING (file_name)
        LEFT JOIN stations ON stations.station = string_split(file_name, '_')[2]
"""

GROUND_FILE_STATUS = f"""
    SELECT file_name, station, status,
        if(status = 'loaded', n, 0) AS n_rows, if(status = 'loaded', bad, 0) AS n_bad_times
    FROM ({CLASSIFIED_GROUND_FILES})
"""

SATELLITE_FILE_STATUS = f"""
    WITH counts AS (
        SELECT file_path, count(ts) AS good, count(*) - count(ts) AS bad
        FROM ({SATELLITE_LINES}) GROUP BY file_path
    )
    SELECT file_path,
        CASE WHEN site IS NULL THEN 'ignored'
             WHEN header IS NULL OR NOT list_has_all(header, {list(TIME_HEADERS)}) THEN 'unreadable'
             WHEN good IS NULL THEN 'empty'
             ELSE 'loaded' END AS status,
        if(status = 'loaded', good, 0) AS n_rows, if(status = 'loaded', bad, 0) AS n_rejected
    FROM satellite_files LEFT JOIN ({WANTED_SATELLITE_FILES}) USING (file_path)
        LEFT JOIN counts USING (file_path)
    UNION ALL
    SELECT site || '/', 'absent_folder', 0, 0 FROM satellite_sites
    WHERE NOT EXISTS (SELECT 1 FROM satellite_files WHERE starts_with(file_path, site || '/'))
"""

GROUND_SENSOR_ARCHIVE = f"""
    SELECT file_name, line_no, station, ts, {expand_per_column("$", ALL_SENSORS)}
    FROM ({GROUND_CSV_LINES}) WHERE ts IS NOT NULL
"""

GROUND_LINE_FAULTS = f"""
    SELECT * FROM (
        SELECT file_name, line_no, ts IS NULL AS bad_time, len(f)::INT AS n_fields,
            len([v FOR v IN f[3:16] IF NOT {missing("v")} AND {parse_number_sql("v")} IS NULL])::INT
                AS n_junk,
            line_text
        FROM ({GROUND_CSV_LINES})
    ) WHERE bad_time OR n_fields <> 17 OR n_junk > 0
"""

SATELLITE_HEADER_DRIFT = f"""
    WITH headers AS (
        SELECT file_path, {[*TIME_HEADERS, *MEASURE_HEADERS]} AS expected,
            list_filter(header, lambda t, place: t <> '' AND list_position(header, t) = place)
                AS found
        FROM ({SATELLITE_HEADERS}) WHERE header IS NOT NULL AND file_path LIKE '%.csv'
    )
    SELECT file_path,
        coalesce(array_to_string([t FOR t IN expected IF t NOT IN found], ','), '') AS absent_names,
        coalesce(array_to_string([t FOR t IN found IF t NOT IN expected], ','), '') AS extra_names,
        [t FOR t IN found IF t IN expected] <> [t FOR t IN expected IF t IN found] AS reordered
    FROM headers
"""

# Row order is nondeterministic for ties on station and timestamp, so value columns are excluded.
TIME_ORDER = """
    SELECT row_number() OVER (ORDER BY ts NULLS LAST, station) AS row_no, station, ts
    FROM ground_readings
"""
