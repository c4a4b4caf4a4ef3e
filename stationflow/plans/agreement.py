"""Jobs that cross-validate ground and satellite data. The -9999 sentinel is treated as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.metrics import error_summary, rmse
from stationflow.operators import agreement, clock_changes, corrections, fusion
from stationflow.operators.anomalies import DAYTIME_DROPOUT
from stationflow.operators.clock_changes import ChangePointConfig
from stationflow.operators.corrections import CorrectionThresholds
from stationflow.operators.evidence import AcceptanceCriteria, evaluate_corrections
from stationflow.operators.reshape import average_by_key
from stationflow.schemas import KEY, PER_STATION, SENSORS
from stationflow.sources import ground, inputs, satellite

_KJ_PER_WATT_HOUR = 3.6


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the satellite error (satellite minus ground) per station and sensor."""
    pairs = _load_sensor_pairs(spark, data_dir)
    return pairs.groupBy("station", "sensor").agg(
        F.count("*").alias("n_pairs"),
        *error_summary(F.col("satellite") - F.col("ground"))
    )


def calibrate_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration per station and sensor for the satellite values used in imputation.

    The coefficients are null where the satellite values are constant.
    """
    return agreement.fit_calibration_lines(_load_sensor_pairs(spark, data_dir))


def clock_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ground and satellite temperatures at lags from -12 to 12 hours.

    Fusion assumes synchronized clocks. If a ground clock is three hours ahead, the correlation
    peaks at shift 3.
    """
    return agreement.compute_lagged_correlations(*inputs.readings(spark, data_dir))


def clock_periods(
    spark: SparkSession, data_dir: str, search: ChangePointConfig = ChangePointConfig()
) -> DataFrame:
    """Detect the periods in which each ground clock has a constant offset from satellite time.

    Each date with enough pairs is assigned the shift that maximizes the station's total
    correlation, minus a penalty per change point. Stations with no such dates have no periods.
    """
    return clock_changes.detect_clock_periods(*inputs.readings(spark, data_dir), search)


def undo_clock_changes(
    spark: SparkSession,
    data_dir: str,
    search: ChangePointConfig = ChangePointConfig(),
    min_dates: int = clock_changes.MIN_PERIOD_DATES,
) -> DataFrame:
    """Align all ground readings to satellite time, using periods of at least ``min_dates``."""
    ground_df, satellite_df = inputs.readings(spark, data_dir)
    periods = clock_changes.detect_clock_periods(ground_df, satellite_df, search)
    stable_periods = periods.filter(F.col("n_dates") >= min_dates)
    corrected = clock_changes.correct_clock_changes(ground_df, stable_periods)
    return corrected.select(*KEY, "logged_ts", "shift_hours", *SENSORS)


def correction_evidence(
    spark: SparkSession, data_dir: str, proof: AcceptanceCriteria = AcceptanceCriteria()
) -> DataFrame:
    """Evaluate each station's clock shift and calibrations against the acceptance criteria.

    Calibrations are fitted after clock correction. ``held_out_rmse`` is the leave-one-day-out
    cross-validation error, and ``raw_rmse`` is the error of the uncalibrated satellite values.
    """
    return evaluate_corrections(*inputs.readings(spark, data_dir), proof)


def radiation_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw satellite ``ghi`` with ground-measured daytime radiation, in W/m²."""
    ground_df = ground.all_sensor_readings(inputs.ground_files(spark, data_dir))
    files = inputs.read_known_site_satellite_files(spark, data_dir)
    sites = inputs.satellite_sites(spark, data_dir)
    satellite_df = satellite.readings(satellite.parse(files, sites))
    measured = F.col("radiation") / _KJ_PER_WATT_HOUR
    modelled = F.col("ghi")
    return (
        agreement.average_valid_readings(ground_df, ["radiation"])
        .join(average_by_key(satellite_df, ["ghi"]), [*KEY])
        .filter(
            DAYTIME_DROPOUT.in_daylight() & measured.isNotNull() & modelled.isNotNull()
        )
        .groupBy("station")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(measured).alias("ground_mean"),
            F.avg(modelled).alias("sat_mean"),
            rmse(modelled - measured).alias("rmse"),
        )
    )


def fuse_corrected_sources(
    spark: SparkSession,
    data_dir: str,
    evidence: CorrectionThresholds = CorrectionThresholds(),
) -> DataFrame:
    """Build the per-station fused table after applying data quality corrections.

    Out-of-range ground values are nulled, clear clock offsets are corrected to satellite time,
    and satellite values are calibrated per station and clamped to the physical limits before
    imputation. ``shift_hours`` is the offset subtracted from the station's timestamps, and
    ``calibrated`` lists the sensors that met the ``evidence`` thresholds for calibration.
    """
    ground_df, satellite_df = inputs.readings(spark, data_dir)
    hourly = corrections.aggregate_plausible_hours(ground_df)
    offsets = corrections.estimate_clock_offsets(hourly, satellite_df, evidence)
    aligned = fusion.align(
        corrections.apply_clock_offsets(hourly, offsets), satellite_df, PER_STATION
    )
    calibrations = corrections.fit_calibrations(aligned, evidence)
    fused = fusion.fill_remaining_gaps(
        corrections.calibrate_fallbacks(aligned, calibrations), PER_STATION
    )
    defaults = {"shift_hours": 0, "calibrated": ""}
    annotated = calibrations.attach(offsets.attach(fused, "left"), "left").fillna(
        defaults
    )
    return annotated.select(*fused.columns, *defaults)


def _load_sensor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement.build_sensor_pairs(
        agreement.join_source_means(*inputs.readings(spark, data_dir))
    )
