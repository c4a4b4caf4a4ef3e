"""DuckDB reference queries for the audit jobs."""

from stationflow.operators.plausibility import PHYSICAL_LIMITS
from stationflow.plans.agreement_sql import VALID_GROUND_MEANS
from stationflow.plans.cleaning_sql import (
    FUSE_SOURCES,
    FUSE_SOURCES_PER_STATION,
    GROUND,
    IS_ANOMALY,
    SATELLITE,
    align_sql,
    with_pool_sql,
)
from stationflow.plans.sql_text import ERROR_METRICS, expand_per_column, means_by_key
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, FUSED_VALUES, SENSORS


def _imputation_counts_sql(mode: str, pool_condition: str) -> str:
    template = f"""
        SELECT '{mode}' AS fill_mode, '$' AS sensor, count(*) AS nulls_before,
            count(*) FILTER (is_filled) AS n_filled, nulls_before - n_filled AS nulls_left
        FROM (SELECT EXISTS (FROM s WHERE s.ts = g.ts AND {pool_condition} AND sat_$ IS NOT NULL)
                  AS is_filled
              FROM g WHERE $ IS NULL)
    """
    return expand_per_column(template, SENSOR_TO_SATELLITE_COLUMN, " UNION ALL ")


def _cell_flags_sql(name: str) -> str:
    ground_expr, sat_expr = (
        (name, SENSOR_TO_SATELLITE_COLUMN.get(name, "NULL"))
        if name in SENSORS
        else ("NULL", name)
    )
    return f"""
        SELECT station, ts, '{name}' AS column_name, {ground_expr} IS NOT NULL AS is_own,
            coalesce({ground_expr}, {sat_expr}) IS NOT NULL AS is_known
        FROM aligned
    """


IMPLAUSIBLE_READINGS = " UNION ALL ".join(f"""
    SELECT station, '{name}' AS sensor, count(*) AS n_values, min({name}) AS lowest,
        max({name}) AS highest, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({GROUND}) WHERE {name} < {lower} OR {name} > {upper} GROUP BY station
    """ for name, (lower, upper) in PHYSICAL_LIMITS.items())

CONFLICTING_READINGS = f"""
    WITH disputed AS (
        SELECT station, sensor, max(v) - min(v) AS spread
        FROM ({GROUND}) UNPIVOT (v FOR sensor IN ({expand_per_column("$", SENSORS)}))
        WHERE ts IS NOT NULL GROUP BY station, sensor, ts HAVING count(DISTINCT v) > 1
    )
    SELECT station, sensor, count(*) AS n_times, avg(spread) AS mean_spread,
        max(spread) AS max_spread
    FROM disputed GROUP BY ALL
"""

ANOMALY_MASK_AUDIT = f"""
    WITH flagged AS (
        SELECT ts, {IS_ANOMALY} AS is_anomaly,
            bool_or(is_anomaly) OVER (PARTITION BY station, ts) AS by_station,
            bool_or(is_anomaly) OVER (PARTITION BY ts) AS by_time
        FROM ({SATELLITE})
    )
    SELECT count(*) AS n_rows, count(*) FILTER (is_anomaly) AS anomalous_rows,
        count(DISTINCT ts) FILTER (is_anomaly) AS anomalous_times,
        count(*) FILTER (by_station) AS masked_per_station,
        count(*) FILTER (by_time) AS masked_pooled
    FROM flagged
"""

IMPUTATION_AUDIT = f"""
    WITH g AS ({means_by_key(GROUND, SENSORS)}), s AS ({SATELLITE})
    {_imputation_counts_sql("pooled", "true")} UNION ALL {_imputation_counts_sql("per_station", "s.station = g.station")}
"""

FILL_PROVENANCE = f"""
    WITH aligned AS ({align_sql(with_pool_sql(GROUND, "0"), with_pool_sql(SATELLITE, "0"))}),
    cells AS ({" UNION ALL ".join(map(_cell_flags_sql, FUSED_VALUES))}),
    origins AS (
        SELECT station, column_name,
            min(ts) FILTER (is_known) OVER (PARTITION BY column_name) AS first_known,
            max(ts) FILTER (is_known) OVER (PARTITION BY column_name) AS last_known,
            CASE WHEN is_own THEN 1 WHEN is_known THEN 2
                 WHEN bool_or(is_known) OVER (PARTITION BY column_name, ts) THEN 3
                 WHEN first_known < ts AND ts < last_known THEN 4
                 WHEN first_known IS NOT NULL THEN 5 ELSE 6 END AS origin
        FROM cells
    )
    SELECT station, column_name,
        count(*) FILTER (origin = 1) AS n_ground, count(*) FILTER (origin = 2) AS n_satellite,
        count(*) FILTER (origin = 3) AS n_other_station,
        count(*) FILTER (origin = 4) AS n_interpolated,
        count(*) FILTER (origin = 5) AS n_edge, count(*) FILTER (origin = 6) AS n_unfilled
    FROM origins GROUP BY ALL
"""

POOLING_ERROR = f"""
    WITH differences AS (
        SELECT station, p.ghi - o.ghi AS ghi, p.dni - o.dni AS dni
        FROM ({FUSE_SOURCES}) p JOIN ({FUSE_SOURCES_PER_STATION}) o USING (station, ts)
        WHERE year(ts) < 2025
    )
    SELECT station, target, count(*) AS n_rows, avg(miss) AS bias, {ERROR_METRICS}
    FROM differences UNPIVOT (miss FOR target IN (ghi, dni)) GROUP BY ALL
"""

INTERPOLATION_ERROR = f"""
    WITH points AS (
        SELECT station, sensor, epoch(ts) AS t, v,
            lag(t) OVER own AS t0, lag(v) OVER own AS v0,
            lead(t) OVER own AS t1, lead(v) OVER own AS v1
        FROM ({VALID_GROUND_MEANS}) UNPIVOT (v FOR sensor IN ({expand_per_column("$", SENSORS)}))
        WINDOW own AS (PARTITION BY station, sensor ORDER BY ts)
    )
    SELECT station, sensor, count(*) AS n_points, {ERROR_METRICS}
    FROM (SELECT *, v0 + (v1 - v0) * (t - t0) / (t1 - t0) - v AS miss FROM points)
    WHERE miss IS NOT NULL GROUP BY ALL
"""
