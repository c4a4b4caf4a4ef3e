"""Value-level provenance for the pooled fused table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import ticks
from stationflow.operators.fusion import impute
from stationflow.operators.reshape import unpivot_groups
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, FUSED_VALUES, SENSORS
from stationflow.sources.storage import materialize

ORIGINS = ("ground", "satellite", "other_station", "interpolated", "edge", "unfilled")


def count_origins(aligned: DataFrame) -> DataFrame:
    """Count values by origin, as ``n_<origin>``, per station and column of a pooled alignment."""
    non_null_tick_exprs = [
        F.expr(f"max(if({c} IS NULL, NULL, tick)) AS {c}_known_at")
        for c in FUSED_VALUES
    ]
    tick_df = aligned.withColumn("tick", ticks(F.col("ts")))
    timeline = materialize(
        impute(tick_df).groupBy("tick").agg(*non_null_tick_exprs), "timeline"
    )
    tick_ranges = timeline.selectExpr(
        *(f"array(min({c}_known_at), max({c}_known_at)) AS {c}" for c in FUSED_VALUES)
    ).first()

    origins_df = unpivot_groups(
        tick_df.join(timeline, "tick"),
        "column_name",
        FUSED_VALUES,
        keep=["station"],
        origin=lambda name: F.expr(_origin_sql(name, *tick_ranges[name])),
    )
    count_exprs = [
        F.expr(f"count_if(origin = '{origin}') AS n_{origin}") for origin in ORIGINS
    ]
    return origins_df.groupBy("station", "column_name").agg(*count_exprs)


def _origin_sql(name: str, first_tick: int | None, last_tick: int | None) -> str:
    """Build SQL for a value's origin, given its column's non-null tick range across stations."""
    if first_tick is None:
        return "'unfilled'"
    ground_sql = name if name in SENSORS else "NULL"
    satellite_sql = (
        SENSOR_TO_SATELLITE_COLUMN.get(name, "NULL") if name in SENSORS else name
    )
    return f"""
        CASE WHEN {ground_sql} IS NOT NULL THEN 'ground'
             WHEN {satellite_sql} IS NOT NULL THEN 'satellite'
             WHEN {name}_known_at IS NOT NULL THEN 'other_station'
             WHEN tick BETWEEN {first_tick} AND {last_tick} THEN 'interpolated'
             ELSE 'edge' END
    """
