"""Evaluate which clock shifts and linear calibrations the data supports.

In-sample error is optimistic, so each calibration is scored by leave-one-date-out cross-validation.
The fits for all folds are derived from one row of summary statistics per date.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.metrics import MIN_SPREAD, rmse
from stationflow.operators import agreement
from stationflow.operators.corrections import apply_clock_offsets
from stationflow.operators.lookup import Lookup
from stationflow.operators.reshape import average_and_join
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, KEY
from stationflow.sources.storage import materialize

# Correlations within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9

_CALIBRATION_KEY = ["station", "sensor"]


@dataclass(frozen=True)
class AcceptanceCriteria:
    """Thresholds for accepting a correction.

    A clock shift must improve the correlation by at least ``min_gain`` and reach
    ``min_correlation``. A calibration must have a positive slope and a held-out RMSE below
    ``max_error_share`` times the raw RMSE. Both require at least ``min_pairs`` pairs.
    """

    min_pairs: int = 48
    min_correlation: float = 0.8
    min_gain: float = 0.02
    max_error_share: float = 0.95


def evaluate_corrections(
    ground: DataFrame,
    satellite: DataFrame,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Return the clock shift, calibration and ``trusted`` flag per ground station and sensor."""
    measured = materialize(
        agreement.average_valid_readings(ground, SENSOR_TO_SATELLITE_COLUMN), "measured"
    )
    modelled = satellite.select(*KEY, *SENSOR_TO_SATELLITE_COLUMN.values())
    shifts = Lookup(
        select_clock_shifts(
            agreement.compute_lagged_correlations(measured, modelled), criteria
        )
    )
    pairs = agreement.build_sensor_pairs(
        average_and_join(apply_clock_offsets(measured, shifts), modelled)
    )
    pairs = materialize(
        pairs.withColumn("date", F.col("ts").cast("date")).drop("ts"), "pairs"
    )
    is_trusted = (
        (F.col("n_pairs") >= criteria.min_pairs)
        & (F.col("slope") > 0)
        & (F.col("held_out_rmse") < criteria.max_error_share * F.col("raw_rmse"))
    )
    return (
        shifts.attach(ground.select("station").distinct(), "left")
        .withColumn("sensor", F.explode(F.lit(list(SENSOR_TO_SATELLITE_COLUMN))))
        .join(agreement.fit_least_squares(pairs), _CALIBRATION_KEY, "left")
        .join(compute_held_out_errors(pairs), _CALIBRATION_KEY, "left")
        .withColumn("trusted", is_trusted)
        .fillna({"shift_hours": 0, "n_pairs": 0, "trusted": False})
    )


def select_clock_shifts(
    correlations: DataFrame, criteria: AcceptanceCriteria
) -> DataFrame:
    """Return ``shift_hours`` for the stations whose best shift meets ``criteria``.

    Ties are broken by the smallest absolute shift.
    """
    shift = F.col("shift_hours")
    correlation = F.col("correlation")
    max_correlation = F.max(correlation).over(Window.partitionBy("station"))
    candidate = F.when(
        correlation >= F.col("best") - _TIE_TOLERANCE, F.struct(F.abs(shift), shift)
    )
    baseline_correlation = F.when(shift == 0, correlation)
    return (
        correlations.filter(
            (F.col("n_pairs") >= criteria.min_pairs) & correlation.isNotNull()
        )
        .withColumn("best", max_correlation)
        .groupBy("station", "best")
        .agg(
            F.min(candidate).alias("move"), F.max(baseline_correlation).alias("unmoved")
        )
        .filter(F.col("best") >= criteria.min_correlation)
        .filter(F.col("best") >= F.col("unmoved") + criteria.min_gain)
        .select("station", "move.shift_hours")
    )


def compute_held_out_errors(pairs: DataFrame) -> DataFrame:
    """Compute ``raw_rmse`` and the leave-one-date-out ``held_out_rmse`` per station and sensor.

    ``held_out_rmse`` is null if any fold cannot be fitted, because it has no training pairs or
    its satellite values are effectively constant.
    """
    residual = F.expr("ground - intercept - slope * satellite")
    return (
        pairs.join(_fit_leave_one_date_out(pairs), [*_CALIBRATION_KEY, "date"])
        .groupBy(_CALIBRATION_KEY)
        .agg(
            rmse(F.expr("ground - satellite")).alias("raw_rmse"),
            F.when(F.every(F.isnotnull("slope")), rmse(residual)).alias(
                "held_out_rmse"
            ),
        )
    )


def _fit_leave_one_date_out(pairs: DataFrame) -> DataFrame:
    """Fit a slope and intercept per station, sensor and date, using all other dates.

    Prefix and suffix sums are added, because subtracting from the total would lose precision.
    """
    sensor_window = Window.partitionBy(_CALIBRATION_KEY)
    frames = [
        sensor_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("date"), F.desc("date"))
    ]

    def sum_other_dates(expr: str) -> Column:
        return sum(
            F.zeroifnull(F.sum(F.expr(f"n * ({expr})")).over(frame)) for frame in frames
        )

    daily_stats = pairs.groupBy(*_CALIBRATION_KEY, "date").agg(
        *map(F.expr, ("count(*) n", "min(satellite) low", "max(satellite) high")),
        *map(F.expr, ("avg(satellite) x", "avg(ground) y")),
        *map(F.expr, ("var_pop(satellite) xx", "covar_pop(satellite, ground) xy")),
    )
    with_means = daily_stats.select(
        "*",
        F.avg("x").over(sensor_window).alias("x0"),
        F.avg("y").over(sensor_window).alias("y0"),
    )
    terms = {"n": "1", "x": "x - x0", "y": "y - y0"}
    terms |= {"xx": "xx + (x - x0) * (x - x0)", "xy": "xy + (x - x0) * (y - y0)"}
    fold_max = F.greatest(*(F.max("high").over(frame) for frame in frames))
    fold_min = F.least(*(F.min("low").over(frame) for frame in frames))
    fold_stats = with_means.select(
        *_CALIBRATION_KEY,
        *("date", "x0", "y0"),
        (fold_max - fold_min >= MIN_SPREAD).alias("varies"),
        *(sum_other_dates(term).alias(name) for name, term in terms.items()),
    )
    slope = F.expr("if(varies, try_divide(xy - x * y / n, xx - x * x / n), NULL)")
    intercept = "y0 + try_divide(y, n) - slope * (x0 + try_divide(x, n)) AS intercept"
    return fold_stats.withColumn("slope", slope).selectExpr(
        *_CALIBRATION_KEY, "date", "slope", intercept
    )
