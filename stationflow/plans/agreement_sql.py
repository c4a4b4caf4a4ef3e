"""DuckDB reference queries for the source agreement jobs."""

from stationflow.operators.plausibility import PHYSICAL_LIMITS
from stationflow.plans.cleaning_sql import (
    GROUND,
    SATELLITE,
    align_sql,
    fill_gaps_sql,
    with_pool_sql,
)
from stationflow.plans.ingest_sql import GROUND_SENSOR_ARCHIVE, INGEST_SATELLITE
from stationflow.plans.sql_text import ERROR_METRICS, expand_per_column, means_by_key
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, MEASURES, SENSORS


def _correlations_sql(ground_means: str) -> str:
    return f"""
        WITH g AS (
            SELECT station, air_temp AS y, ts, unnest(range(-12, 13))::INT AS shift_hours
            FROM ({ground_means})
        ),
        s AS (SELECT station, ts, sat_air_temp AS x FROM ({means_by_key(SATELLITE, MEASURES)}))
        SELECT g.station, shift_hours, count(*) AS n_pairs,
            if(least(max(x) - min(x), max(y) - min(y)) >= 1e-6, corr(x, y), NULL) AS correlation
        FROM g JOIN s ON s.station = g.station AND s.ts = g.ts - to_hours(shift_hours)
        WHERE x + y IS NOT NULL GROUP BY ALL
    """


VALID_GROUND_MEANS = means_by_key(
    f"SELECT * REPLACE ({expand_per_column('nullif($, -9999) AS $', SENSORS)}) FROM ({GROUND})",
    SENSORS,
)

_PAIR_TEMPLATE = "SELECT station, '$' AS sensor, $ AS y, sat_$ AS x FROM matched WHERE x + y IS NOT NULL"

SENSOR_PAIRS = f"""
    WITH matched AS (
        SELECT * FROM ({VALID_GROUND_MEANS}) JOIN ({means_by_key(SATELLITE, MEASURES)}) USING (station, ts)
    )
    {expand_per_column(_PAIR_TEMPLATE, SENSOR_TO_SATELLITE_COLUMN, " UNION ALL ")}
"""

SOURCE_AGREEMENT = f"""
    SELECT station, sensor, count(*) AS n_pairs, avg(miss) AS bias, {ERROR_METRICS}
    FROM (SELECT *, x - y AS miss FROM ({SENSOR_PAIRS})) GROUP BY ALL
"""

CALIBRATE_SATELLITE = f"""
    WITH fitted AS (
        SELECT *, max(x) OVER own - min(x) OVER own >= 1e-6 AS varies,
            if(varies, regr_slope(y, x) OVER own, NULL) AS slope,
            if(varies, regr_intercept(y, x) OVER own, NULL) AS intercept
        FROM ({SENSOR_PAIRS}) WINDOW own AS (PARTITION BY station, sensor)
    )
    SELECT station, sensor, count(*) AS n_pairs, slope, intercept,
        sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
    FROM fitted GROUP BY station, sensor, slope, intercept
"""

CLOCK_OFFSET_CHECK = _correlations_sql(VALID_GROUND_MEANS)

_DATED_PAIR_TEMPLATE = (
    "SELECT station, '$' AS sensor, ts::DATE AS d, $ AS y, sat_$ AS x FROM matched"
)

_LINEAR_FIT = """
    if(max(x) - min(x) >= 1e-6, regr_slope(y, x), NULL) AS slope,
    if(max(x) - min(x) >= 1e-6, regr_intercept(y, x), NULL) AS intercept
"""

CORRECTION_EVIDENCE = f"""
    WITH qualified AS (
        SELECT *, max(correlation) OVER own AS best,
            max(correlation) FILTER (shift_hours = 0) OVER own AS unmoved
        FROM ({CLOCK_OFFSET_CHECK}) WHERE n_pairs >= 48 WINDOW own AS (PARTITION BY station)
    ),
    moves AS (
        SELECT station, first(shift_hours ORDER BY abs(shift_hours), shift_hours) AS ahead
        FROM qualified WHERE correlation >= best - 1e-9 AND best >= 0.8 AND best >= unmoved + 0.02
        GROUP BY station
    ),
    on_time AS (
        SELECT * REPLACE (ts - to_hours(coalesce(ahead, 0)) AS ts)
        FROM ({VALID_GROUND_MEANS}) LEFT JOIN moves USING (station)
    ),
    matched AS (FROM on_time JOIN ({means_by_key(SATELLITE, MEASURES)}) USING (station, ts)),
    pairs AS (FROM ({expand_per_column(_DATED_PAIR_TEMPLATE, SENSOR_TO_SATELLITE_COLUMN, " UNION ALL ")}) WHERE x + y IS NOT NULL),
    whole AS (
        SELECT station, sensor, count(*) AS n, {_LINEAR_FIT}, sqrt(avg((y - x) ** 2)) AS raw_rmse
        FROM pairs GROUP BY ALL
    ),
    without_date AS (
        SELECT station, sensor, left_out, {_LINEAR_FIT}
        FROM (SELECT DISTINCT station, sensor, d AS left_out FROM pairs)
        JOIN pairs USING (station, sensor) WHERE d <> left_out GROUP BY ALL
    ),
    held_out AS (
        SELECT station, sensor,
            if(count(slope) = count(*), sqrt(avg((y - intercept - slope * x) ** 2)), NULL)
                AS held_out_rmse
        FROM (SELECT *, d AS left_out FROM pairs)
        LEFT JOIN without_date USING (station, sensor, left_out) GROUP BY ALL
    )
    SELECT station, sensor, coalesce(ahead, 0) AS shift_hours, coalesce(n, 0) AS n_pairs, slope,
        intercept, raw_rmse, held_out_rmse,
        coalesce(n >= 48 AND slope > 0 AND held_out_rmse < 0.95 * raw_rmse, false) AS trusted
    FROM (SELECT DISTINCT station, unnest({list(SENSOR_TO_SATELLITE_COLUMN)}) AS sensor FROM ground_readings)
    LEFT JOIN moves USING (station)
    LEFT JOIN whole USING (station, sensor) LEFT JOIN held_out USING (station, sensor)
"""

RADIATION_CROSSCHECK = f"""
    WITH measured AS (
        SELECT station, ts, avg(nullif(radiation, -9999) / 3.6) AS watts
        FROM ({GROUND_SENSOR_ARCHIVE}) GROUP BY ALL
    )
    SELECT station, count(*) AS n_pairs, avg(watts) AS ground_mean, avg(ghi) AS sat_mean,
        sqrt(avg((ghi - watts) ** 2)) AS rmse
    FROM measured JOIN ({means_by_key(INGEST_SATELLITE, ["ghi"])}) USING (station, ts)
    WHERE hour(ts) BETWEEN 7 AND 17 AND watts + ghi IS NOT NULL GROUP BY station
"""

_PLAUSIBLE_COLUMNS = ", ".join(
    f"if({name} BETWEEN {lower} AND {upper}, {name}, NULL) AS {name}"
    for name, (lower, upper) in PHYSICAL_LIMITS.items()
)

_HAS_VALID_FIT = """
    regr_count($, sat_$) OVER own >= 48
    AND max(sat_$ + 0 * $) OVER own - min(sat_$ + 0 * $) OVER own >= 1e-6
"""

_CALIBRATED = f"""
    if({_HAS_VALID_FIT},
       regr_intercept($, sat_$) OVER own + regr_slope($, sat_$) OVER own * sat_$, sat_$) AS sat_$
"""

_NAME_IF_CALIBRATED = f"if({_HAS_VALID_FIT}, '$', NULL)"

_CLAMPED_COLUMNS = ", ".join(
    "if({0} < {1}, {1}, if({0} > {2}, {2}, {0})) AS {0}".format(
        sat_column, *PHYSICAL_LIMITS[sensor]
    )
    for sensor, sat_column in SENSOR_TO_SATELLITE_COLUMN.items()
)

FUSE_CORRECTED_SOURCES = f"""
    WITH plausible AS (SELECT * REPLACE ({_PLAUSIBLE_COLUMNS}) FROM ground_readings),
    offsets AS (
        SELECT station, arg_max(shift_hours, correlation) AS ahead
        FROM ({_correlations_sql(means_by_key("FROM plausible", SENSORS))}) WHERE n_pairs >= 48
        GROUP BY station HAVING max(correlation) - max(correlation) FILTER (shift_hours = 0) >= 0.1
    ),
    on_time AS (
        SELECT * REPLACE (ts - to_hours(coalesce(ahead, 0)) AS ts), station AS pool
        FROM plausible LEFT JOIN offsets USING (station)
    ),
    lined AS (
        SELECT * REPLACE ({expand_per_column(_CALIBRATED, SENSOR_TO_SATELLITE_COLUMN)}),
            concat_ws(',', {expand_per_column(_NAME_IF_CALIBRATED, SENSOR_TO_SATELLITE_COLUMN)}) AS calibrated
        FROM ({align_sql("FROM on_time", with_pool_sql(SATELLITE, "station"))})
        WINDOW own AS (PARTITION BY station)
    ),
    limited AS (SELECT * EXCLUDE (calibrated) REPLACE ({_CLAMPED_COLUMNS}) FROM lined)
    SELECT fused.* EXCLUDE (pool), coalesce(ahead, 0) AS shift_hours, calibrated
    FROM ({fill_gaps_sql("FROM limited")}) AS fused
    JOIN (SELECT DISTINCT station, calibrated FROM lined) USING (station)
    LEFT JOIN offsets USING (station)
"""
