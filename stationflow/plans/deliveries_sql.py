"""DuckDB reference query for delivery scoring over full time series, excluding predictions."""

from stationflow.plans.cleaning_sql import fuse_sql
from stationflow.plans.preparation_sql import feature_table_sql
from stationflow.plans.sql_text import expand_per_column
from stationflow.plans.updates_sql import (
    UPSERT_GROUND_DELIVERIES,
    UPSERT_SATELLITE_DELIVERIES,
)
from stationflow.schemas import TARGETS

_PER_TARGET = "SELECT station, ts, '$' AS target, status, $ AS actual, $_lag24 AS lag24 FROM hours"

DELIVERED_HOURS = f"""
    WITH merged AS MATERIALIZED (FROM ({UPSERT_GROUND_DELIVERIES}) JOIN stations USING (station)),
    fused AS MATERIALIZED ({fuse_sql("station", "FROM merged", UPSERT_SATELLITE_DELIVERIES)}),
    hours AS (
        SELECT *, if(ghi IS NOT NULL, 'scored', if(is_fused, 'no_history', 'unfused')) AS status
        FROM (SELECT station, ts FROM merged WHERE outcome <> 'kept')
        LEFT JOIN (SELECT station, ts, true AS is_fused FROM fused) USING (station, ts)
        LEFT JOIN ({feature_table_sql("FROM fused")}) USING (station, ts)
    )
    {expand_per_column(_PER_TARGET, TARGETS, " UNION ALL ")}
"""
