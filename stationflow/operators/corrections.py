"""Correct the clock offsets and satellite bias found by comparing ground and satellite data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import HOUR, interval_literal
from stationflow.operators.agreement import (
    fit_least_squares,
    build_sensor_pairs,
    compute_lagged_correlations,
)
from stationflow.operators.lookup import Lookup
from stationflow.operators.plausibility import PHYSICAL_LIMITS, nullify_implausible
from stationflow.operators.reshape import average_in_spans
from stationflow.schemas import COORDINATES, SENSOR_TO_SATELLITE_COLUMN, SENSORS
from stationflow.sources.storage import materialize


@dataclass(frozen=True)
class CorrectionThresholds:
    """Minimum hourly pairs for any correction, and minimum correlation gain for a clock offset."""

    min_pairs: int = 48
    min_correlation_gain: float = 0.1


def aggregate_plausible_hours(ground: DataFrame) -> DataFrame:
    """Materialize the mean ground readings per station-hour, excluding implausible values."""
    hourly_df = average_in_spans(nullify_implausible(ground), [*COORDINATES, *SENSORS])
    return materialize(hourly_df, "hours")


def estimate_clock_offsets(
    ground: DataFrame, satellite: DataFrame, thresholds: CorrectionThresholds
) -> Lookup:
    """Return ``shift_hours`` from satellite time for the stations that meet ``thresholds``."""
    shift = F.col("shift_hours")
    correlation = F.col("correlation")
    return Lookup(
        compute_lagged_correlations(ground, satellite)
        .filter((F.col("n_pairs") >= thresholds.min_pairs) & correlation.isNotNull())
        .groupBy("station")
        .agg(
            F.max(F.struct(correlation, shift)).alias("best"),
            F.max(F.when(shift == 0, correlation)).alias("unshifted"),
        )
        .filter(
            F.col("best.correlation") - F.col("unshifted")
            >= thresholds.min_correlation_gain
        )
        .select("station", "best.shift_hours")
    )


def apply_clock_offsets(hourly_df: DataFrame, offsets: Lookup) -> DataFrame:
    """Shift hourly ground timestamps to align with satellite time."""
    corrected_ts = F.col("ts") - F.zeroifnull("shift_hours") * interval_literal(HOUR)
    return (
        offsets.attach(hourly_df, "left")
        .withColumn("ts", corrected_ts)
        .drop("shift_hours")
    )


def fit_calibrations(aligned_df: DataFrame, thresholds: CorrectionThresholds) -> Lookup:
    """Fit per-station calibrations for sensors with enough pairs, listed in ``calibrated``."""
    coefficients = fit_least_squares(build_sensor_pairs(aligned_df)).filter(
        F.col("n_pairs") >= thresholds.min_pairs
    )
    calibrated_sensors = [
        F.when(F.isnotnull(f"{sensor}_slope"), sensor)
        for sensor in SENSOR_TO_SATELLITE_COLUMN
    ]
    return Lookup(
        coefficients.groupBy("station")
        .pivot("sensor", list(SENSOR_TO_SATELLITE_COLUMN))
        .agg(F.max("slope").alias("slope"), F.max("intercept").alias("intercept"))
        .withColumn("calibrated", F.concat_ws(",", *calibrated_sensors))
    )


def calibrate_fallbacks(aligned_df: DataFrame, calibrations: Lookup) -> DataFrame:
    """Apply any calibration to each satellite fallback, then clip it to the sensor's limits."""

    def calibrate_and_clip(sensor: str, satellite_col: str) -> Column:
        value = F.expr(
            f"coalesce({sensor}_intercept + {sensor}_slope * {satellite_col}, {satellite_col})"
        )
        lower, upper = PHYSICAL_LIMITS[sensor]
        return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)

    fallbacks = {
        satellite_col: calibrate_and_clip(sensor, satellite_col)
        for sensor, satellite_col in SENSOR_TO_SATELLITE_COLUMN.items()
    }
    return (
        calibrations.attach(aligned_df, "left")
        .withColumns(fallbacks)
        .selectExpr(*aligned_df.columns)
    )
