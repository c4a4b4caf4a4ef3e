"""Compare ground station measurements with satellite data for the same location."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import metrics
from stationflow.functions.clock import (
    DAY,
    HOUR,
    time_bucket_index,
    ticks,
    duration_to_ticks,
)
from stationflow.functions.values import nullify_logger_fault
from stationflow.operators.lookup import Lookup
from stationflow.operators.reshape import (
    average_by_key,
    average_in_spans,
    average_and_join,
    unpivot_groups,
    drop_null_rows,
)
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, KEY
from stationflow.sources.storage import materialize


def average_valid_readings(ground: DataFrame, sensors: Iterable[str]) -> DataFrame:
    """Average each sensor per station and timestamp, ignoring the logger fault code."""
    cleaned_df = _nullify_fault_codes(ground, sensors)
    return average_in_spans(cleaned_df, cleaned_df.drop(*KEY).columns)


def join_source_means(ground: DataFrame, satellite: DataFrame) -> DataFrame:
    """Inner join the sensor means to the corresponding satellite means on station and timestamp."""
    satellite_readings = satellite.select(*KEY, *SENSOR_TO_SATELLITE_COLUMN.values())
    return average_and_join(
        _nullify_fault_codes(ground, SENSOR_TO_SATELLITE_COLUMN), satellite_readings
    )


def build_sensor_pairs(joined_df: DataFrame) -> DataFrame:
    """Unpivot to non-null ``ground``/``satellite`` pairs per station, timestamp and ``sensor``."""
    pairs = unpivot_groups(
        joined_df,
        "sensor",
        SENSOR_TO_SATELLITE_COLUMN,
        keep=KEY,
        ground=F.col,
        satellite=lambda name: F.col(SENSOR_TO_SATELLITE_COLUMN[name]),
    )
    return drop_null_rows(pairs, ["ground", "satellite"])


def fit_least_squares(pairs: DataFrame) -> DataFrame:
    """Fit a linear regression of ground values on satellite values per station and sensor."""
    ground = F.col("ground")
    satellite = F.col("satellite")
    slope = metrics.slope(ground, satellite)
    return pairs.groupBy("station", "sensor").agg(
        F.count("*").alias("n_pairs"),
        slope.alias("slope"),
        (F.avg(ground) - slope * F.avg(satellite)).alias("intercept"),
    )


def fit_calibration_lines(pairs: DataFrame) -> DataFrame:
    """Run :func:`fit_least_squares` and add the ``rmse`` of each fit.

    The RMSE needs a second pass, because deriving it from variances loses precision for close fits.
    """
    pairs = materialize(pairs.drop("ts"), "pairs")
    coefficients = Lookup(fit_least_squares(pairs), ["station", "sensor"])
    rmse = metrics.rmse(F.expr("ground - intercept - slope * satellite"))
    return (
        coefficients.attach(pairs)
        .groupBy(coefficients.table.columns)
        .agg(rmse.alias("rmse"))
    )


def compute_lagged_correlations(
    ground: DataFrame,
    satellite: DataFrame,
    sensor: str = "air_temp",
    max_shift: int = 12,
    per_date: bool = False,
) -> DataFrame:
    """Correlate a sensor with the satellite value from ``shift_hours`` earlier, per station.

    The join keys are station, day and offset within the hour. Each satellite row is therefore
    shuffled once per day it can match rather than once per shift, and no join key has more than two
    days of hourly rows. With ``per_date``, each ground clock ``date`` is correlated separately.
    """
    hour_ticks = duration_to_ticks(HOUR)
    tick = F.col("tick")
    join_keys = ["station", "day", "phase"]

    def prepare_series(readings: DataFrame, name: str, day: Column) -> DataFrame:
        non_null_df = readings.filter(F.isnotnull(name)).withColumn(
            "tick", ticks(F.col("ts"))
        )
        keyed_df = non_null_df.withColumn(
            "phase", F.pmod(tick, F.lit(hour_ticks))
        ).withColumn("day", day)
        # Partition by the join keys so that averaging duplicates needs no extra shuffle.
        return average_by_key(
            keyed_df.repartition(*join_keys), [name], keys=[*join_keys, "tick"]
        )

    satellite_col = SENSOR_TO_SATELLITE_COLUMN[sensor]
    candidate_days = F.sequence(
        *(
            time_bucket_index(tick + n * hour_ticks, DAY)
            for n in (-max_shift, max_shift)
        )
    )
    ground_series = prepare_series(
        _nullify_fault_codes(ground, [sensor]), sensor, time_bucket_index(tick, DAY)
    )
    satellite_series = prepare_series(
        satellite, satellite_col, F.explode(candidate_days)
    )
    date_cols = (
        [F.date_from_unix_date(F.col("day").cast("int")).alias("date")]
        if per_date
        else []
    )
    return (
        ground_series.join(
            satellite_series.withColumnRenamed("tick", "then"), join_keys
        )
        .withColumn("shift_hours", ((tick - F.col("then")) / hour_ticks).cast("int"))
        .filter(F.abs("shift_hours") <= max_shift)
        .groupBy("station", *date_cols, "shift_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            metrics.correlation(F.col(sensor), F.col(satellite_col)).alias(
                "correlation"
            ),
        )
    )


def _nullify_fault_codes(ground: DataFrame, sensors: Iterable[str]) -> DataFrame:
    return ground.select(
        *KEY, *(nullify_logger_fault(F.col(name)).alias(name) for name in sensors)
    )
