"""DuckDB reference queries for the preparation jobs."""

from stationflow.operators.features import HISTORY, History
from stationflow.plans.cleaning_sql import (
    FUSE_SOURCES,
    FUSE_SOURCES_PER_STATION,
    GROUND,
    IS_ANOMALY,
    SATELLITE,
    align_sql,
    with_pool_sql,
)
from stationflow.plans.sql_text import expand_per_column, means_by_key
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, IRRADIANCE, SENSORS

STATION_WINDOWS = """
    WINDOW record AS (PARTITION BY station ORDER BY ts),
           last3 AS (PARTITION BY station ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""


def lags(template: str, history: History) -> str:
    """Build lag expressions from a template where ``$`` is the column name and ``#`` the offset."""
    return ", ".join(
        expand_per_column(f"{template} AS $_lag#".replace("#", str(offset)), [name])
        for name, offsets in history.lags.items()
        for offset in offsets
    )


def history_columns_sql(history: History) -> str:
    """Build the lag and rolling column expressions over ``STATION_WINDOWS``."""
    rolling_template = """if(count($) OVER last3 = 3, avg($) OVER last3, NULL) AS $_mean3,
                 if(count($) OVER last3 = 3, stddev_samp($) OVER last3, NULL) AS $_std3"""
    return f"{lags('lag($, #) OVER record', history)}, {expand_per_column(rolling_template, history.rolling)}"


def feature_table_sql(fused_sql: str) -> str:
    """Build a query that adds cyclic, lag and rolling features to the fused readings."""
    return f"""
        SELECT *,
            sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
            sin(2 * pi() * dayofyear(ts) / 365.25) AS doy_sin,
            cos(2 * pi() * dayofyear(ts) / 365.25) AS doy_cos,
            {history_columns_sql(HISTORY)}
        FROM ({fused_sql}) {STATION_WINDOWS} QUALIFY row_number() OVER record > 24
    """


def training_set_sql(fused_sql: str) -> str:
    """Build a query that derives the training set, with split labels, from the fused readings."""
    return f"""
        SELECT *, CASE year(ts) WHEN 2024 THEN 'test' WHEN 2023 THEN 'validation' ELSE 'train' END
            AS split
        FROM ({feature_table_sql(fused_sql)}) WHERE year(ts) < 2025
    """


BUILD_FEATURES = feature_table_sql(FUSE_SOURCES)

TRAINING_DATASET = training_set_sql(FUSE_SOURCES)

TRAINING_DATASET_PER_STATION = training_set_sql(FUSE_SOURCES_PER_STATION)

SPLIT_SUMMARY = f"""
    SELECT split, count(ts) AS n_rows, count(DISTINCT station) AS n_stations,
        coalesce(100 * n_rows / nullif(sum(n_rows) OVER (), 0), 0) AS share_pct,
        min(ts) AS first_ts, max(ts) AS last_ts, 35 AS n_features, 2 AS n_targets
    FROM (VALUES ('train'), ('validation'), ('test')) splits(split)
    LEFT JOIN ({TRAINING_DATASET}) USING (split) GROUP BY split
"""

_IMPUTATION_COUNTS = """
    SELECT '$' AS sensor, count(*) AS nulls_before, count(sat_$) AS n_filled,
        count(*) - count(sat_$) AS nulls_left
    FROM hours WHERE $ IS NULL
"""

PREPARATION_REPORT = f"""
    WITH hours AS ({align_sql(with_pool_sql(GROUND, "0"), with_pool_sql(SATELLITE, "0"))})
    SELECT *, (SELECT count(DISTINCT ts) FROM ({SATELLITE}) WHERE {IS_ANOMALY}) AS anomalous_times
    FROM ({expand_per_column(_IMPUTATION_COUNTS, SENSOR_TO_SATELLITE_COLUMN, " UNION ALL ")})
"""

_CLOCK_ROLLING = """
    (h1.$ + h2.$ + h3.$) / 3 AS $_mean3,
    if($_mean3 IS NULL, NULL, list_stddev_samp([h1.$, h2.$, h3.$])) AS $_std3
"""

_HOUR_LAG_JOIN = (
    "LEFT JOIN known h$ ON h$.station = g.station AND h$.ts = g.ts - INTERVAL $ HOUR"
)

CLOCK_LAG_FEATURES = f"""
    WITH g AS ({means_by_key(GROUND, SENSORS)}),
    known AS (SELECT * FROM g FULL JOIN ({means_by_key(SATELLITE, IRRADIANCE)}) USING (station, ts))
    SELECT g.station, g.ts, {lags("h#.$", HISTORY)}, {expand_per_column(_CLOCK_ROLLING, HISTORY.rolling)}
    FROM g {expand_per_column(_HOUR_LAG_JOIN, ["1", "2", "3", "4", "24"], " ")}
"""
