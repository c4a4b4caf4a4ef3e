"""DuckDB reference queries for the two baselines. The other studies require model training."""

from stationflow.plans.preparation_sql import (
    TRAINING_DATASET,
    TRAINING_DATASET_PER_STATION,
)
from stationflow.plans.sql_text import ERROR_METRICS

PERSISTENCE_BASELINE = f"""
    WITH guesses AS (
        SELECT split, unnest(['ghi', 'ghi', 'dni', 'dni']) AS target,
            unnest([1, 24, 1, 24]) AS lag_rows, unnest([ghi, ghi, dni, dni]) AS actual,
            unnest([ghi_lag1 - ghi, ghi_lag24 - ghi, dni_lag1 - dni, dni_lag24 - dni]) AS miss
        FROM ({TRAINING_DATASET})
    )
    SELECT split, target, lag_rows, count(*) AS n_rows, {ERROR_METRICS},
        avg(actual) FILTER (actual > 0) AS positive_mean
    FROM guesses GROUP BY ALL
"""

CLIMATOLOGY_BASELINE = f"""
    WITH actuals AS (
        SELECT station, ts, split, month(ts) AS m, hour(ts) AS h, target, actual
        FROM ({TRAINING_DATASET_PER_STATION}) UNPIVOT (actual FOR target IN (ghi, dni))
    ),
    train AS (SELECT * FROM actuals WHERE split = 'train'),
    by_station AS (SELECT station, m, h, target, avg(actual) AS own FROM train GROUP BY ALL),
    by_hour AS (SELECT h, target, avg(actual) AS shared FROM train GROUP BY ALL)
    SELECT station, ts, target, actual, coalesce(own, shared) AS predicted,
        CASE WHEN own IS NOT NULL THEN 'station' WHEN shared IS NOT NULL THEN 'network'
             ELSE 'none' END AS basis
    FROM actuals LEFT JOIN by_station USING (station, m, h, target)
        LEFT JOIN by_hour USING (h, target)
    WHERE split = 'validation'
"""
