"""Jobs that audit the effects of averaging, anomaly repair and imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.clock import timestamp_literal
from stationflow.functions.metrics import error_metrics, error_summary
from stationflow.operators import anomalies, fusion, plausibility, provenance
from stationflow.operators.agreement import average_valid_readings
from stationflow.operators.interpolation import estimate_leave_one_out
from stationflow.operators.reshape import (
    average_by_key,
    average_and_join,
    unpivot_groups,
    union_all,
)
from stationflow.operators.splits import SPLIT_DATES
from stationflow.schemas import (
    SENSOR_TO_SATELLITE_COLUMN,
    KEY,
    PER_STATION,
    POOLED,
    SENSORS,
    TARGETS,
)
from stationflow.sources import inputs


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors with physically impossible values, which fusion would treat as valid."""
    return plausibility.summarize_implausible_values(
        inputs.ground_readings(spark, data_dir)
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors with conflicting readings for the same hour, which averaging would hide."""
    return plausibility.summarize_conflicts(
        inputs.ground_readings(spark, data_dir), SENSORS
    )


def anomaly_mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies and the rows masked in pooled and per-station mode."""
    return anomalies.audit_masking(inputs.satellite_readings(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count satellite-imputed ground values and remaining nulls in pooled and per-station mode."""
    ground_df, satellite_df = inputs.readings(spark, data_dir)
    hourly = average_by_key(ground_df, SENSOR_TO_SATELLITE_COLUMN)
    reports = []
    for mode, pool in {"pooled": POOLED, "per_station": PER_STATION}.items():
        join_keys = [*pool, "ts"]
        aligned = hourly.join(
            average_by_key(
                satellite_df, SENSOR_TO_SATELLITE_COLUMN.values(), keys=join_keys
            ),
            join_keys,
            "left",
        )
        report = fusion.imputation_report(aligned)
        reports.append(report.select(F.lit(mode).alias("fill_mode"), "*"))
    return union_all(reports)


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pooled fused values by origin: measured, imputed, interpolated or edge-filled."""
    return provenance.count_origins(
        fusion.align(*inputs.readings(spark, data_dir), POOLED)
    )


def pooling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the target error from pooling (pooled minus per-station) before the cutoff."""
    ground_df, satellite_df = inputs.readings(spark, data_dir)

    def fuse_targets(pool: Sequence[str], suffix: str) -> DataFrame:
        fused = fusion.fuse(ground_df, satellite_df, pool)
        return fused.selectExpr(
            *KEY, *(f"{name} AS {name}_{suffix}" for name in TARGETS)
        )

    paired = average_and_join(
        fuse_targets(POOLED, "pooled"), fuse_targets(PER_STATION, "own")
    )
    errors = unpivot_groups(
        paired.filter(F.col("ts") < timestamp_literal(SPLIT_DATES.cutoff)),
        "target",
        TARGETS,
        keep=["station"],
        error=lambda target: F.expr(f"{target}_pooled - {target}_own"),
    )
    return errors.groupBy("station", "target").agg(
        F.count("*").alias("n_rows"), *error_summary(F.col("error"))
    )


def interpolation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out interpolation error per station and sensor."""
    hourly = average_valid_readings(inputs.ground_readings(spark, data_dir), SENSORS)
    errors = unpivot_groups(
        estimate_leave_one_out(hourly, SENSORS),
        "sensor",
        SENSORS,
        keep=["station"],
        error=lambda sensor: F.expr(f"{sensor}_estimate - {sensor}"),
    )
    return (
        errors.filter(F.isnotnull("error"))
        .groupBy("station", "sensor")
        .agg(F.count("*").alias("n_points"), *error_metrics(F.col("error")))
    )
