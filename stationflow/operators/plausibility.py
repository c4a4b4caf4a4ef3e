"""Data quality checks on raw readings, for faults that averaging and imputation would hide."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.reshape import drop_null_rows
from stationflow.schemas import KEY

# Physically plausible (min, max) range per sensor, slightly wider than the recorded extremes.
PHYSICAL_LIMITS = {
    "air_temp": (-90.0, 60.0),
    "humidity": (0.0, 100.0),
    "pressure": (300.0, 1100.0),
    "wind_speed": (0.0, 115.0),
    "wind_dir": (0.0, 360.0),
    "precip": (0.0, 410.0),
}


def is_plausible(sensor: str) -> Column:
    """Return whether a sensor's value is within its physical limits, or null for a null value."""
    return F.col(sensor).between(*PHYSICAL_LIMITS[sensor])


def nullify_implausible(
    ground: DataFrame, sensors: Iterable[str] = PHYSICAL_LIMITS
) -> DataFrame:
    """Replace out-of-range sensor values with null."""
    return ground.withColumns(
        {name: F.when(is_plausible(name), F.col(name)) for name in sensors}
    )


def summarize_implausible_values(ground: DataFrame) -> DataFrame:
    """Return the count, range and period of out-of-range values per affected station and sensor."""
    implausible_exprs = [
        F.when(~is_plausible(name), F.col(name)).alias(name) for name in PHYSICAL_LIMITS
    ]
    return (
        ground.unpivot([*KEY], implausible_exprs, "sensor", "value")
        .filter(F.isnotnull("value"))
        .groupBy("station", "sensor")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def summarize_conflicts(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return the count and spread of same-timestamp conflicts per affected station and sensor."""
    spread_exprs = [F.expr(f"max({name}) - min({name}) AS {name}") for name in sensors]
    return (
        drop_null_rows(readings, KEY)
        .groupBy(*KEY)
        .agg(*spread_exprs)
        .unpivot("station", list(sensors), "sensor", "spread")
        .filter("spread > 0")
        .groupBy("station", "sensor")
        .agg(
            F.count("*").alias("n_times"),
            F.avg("spread").alias("mean_spread"),
            F.max("spread").alias("max_spread"),
        )
    )
