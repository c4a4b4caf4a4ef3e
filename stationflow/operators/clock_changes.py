"""Detect the dates on which a ground station's clock changed, and correct its timestamps.

Temperature follows a diurnal cycle, so each day's ground series correlates best with the satellite
series at a shift equal to the clock offset. Daily estimates are noisy, so each change point incurs
a penalty, which keeps the offset constant until several days support a new one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.clock import HOUR, interval_literal
from stationflow.operators import segmentation
from stationflow.operators.agreement import compute_lagged_correlations
from stationflow.operators.lookup import Lookup

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(segmentation)

# Shorter periods are more likely caused by unusual weather than by a clock change.
MIN_PERIOD_DATES = 3


@dataclass(frozen=True)
class ChangePointConfig:
    """Settings for clock change detection.

    A day is included only if it has at least ``min_pairs`` pairs at every shift. Each change point
    subtracts ``penalty`` from the total correlation.
    """

    max_shift: int = 12
    min_pairs: int = 8
    penalty: float = 0.25

    def __post_init__(self) -> None:
        if self.max_shift < 0 or self.penalty < 0:
            raise ValueError("The largest shift and the penalty must not be negative")


def compute_daily_correlations(
    ground: DataFrame, satellite: DataFrame, config: ChangePointConfig
) -> DataFrame:
    """Return ``correlations`` in ascending shift order for each station and eligible ``date``."""
    sorted_by_shift = F.sort_array(
        F.collect_list(F.struct("shift_hours", "correlation"))
    )
    return (
        compute_lagged_correlations(
            ground, satellite, max_shift=config.max_shift, per_date=True
        )
        .filter((F.col("n_pairs") >= config.min_pairs) & F.isnotnull("correlation"))
        .groupBy("station", "date")
        .agg(sorted_by_shift["correlation"].alias("correlations"))
        .filter(F.size("correlations") == 2 * config.max_shift + 1)
    )


def segment_by_offset(
    daily_correlations: DataFrame, config: ChangePointConfig
) -> DataFrame:
    """Segment each station's dates into optimal periods of constant ``shift_hours``.

    Takes the output of :func:`compute_daily_correlations`, so a task processes one row per
    station-day regardless of the number of readings.
    """
    penalty = config.penalty
    max_shift = config.max_shift

    def assign_periods(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        scores = (
            group["correlations"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        shift_indices = segmentation.find_optimal_labels(scores, penalty)
        period_cols = {
            "period": np.cumsum(np.diff(shift_indices, prepend=shift_indices[0]) != 0),
            "shift_hours": (shift_indices - max_shift).astype(np.int32),
            "correlation": scores[np.arange(len(group)), shift_indices],
        }
        return pa.table(
            {"station": group["station"], "date": group["date"], **period_cols}
        )

    schema = (
        "station string, date date, period long, shift_hours int, correlation double"
    )
    return (
        daily_correlations.groupBy("station")
        .applyInArrow(assign_periods, schema)
        .groupBy("station", "period")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("shift_hours").alias("shift_hours"),
            F.count("*").alias("n_dates"),
            F.avg("correlation").alias("mean_correlation"),
        )
        .drop("period")
    )


def detect_clock_periods(
    ground: DataFrame,
    satellite: DataFrame,
    config: ChangePointConfig = ChangePointConfig(),
) -> DataFrame:
    """Find the periods in which each ground clock was ``shift_hours`` ahead of satellite time."""
    return segment_by_offset(
        compute_daily_correlations(ground, satellite, config), config
    )


def correct_clock_changes(ground: DataFrame, periods: DataFrame) -> DataFrame:
    """Subtract the period's ``shift_hours`` from ``ts``, keeping the original as ``logged_ts``.

    Each period applies until the next starts, and the first also covers all earlier rows. Stations
    without periods and rows with a null timestamp get a shift of 0. The result may have duplicate
    or missing hours around a change point.
    """
    station_window = Window.partitionBy("station").orderBy("first_date")
    is_first = F.row_number().over(station_window) == 1
    start = F.when(~is_first, F.col("first_date")).alias("start")
    changes = periods.select("station", F.struct(start, "shift_hours").alias("change"))
    change_history = changes.groupBy("station").agg(
        F.expr("sort_array(collect_list(change)) changes")
    )
    past_changes_sql = (
        "filter(changes, change -> change.start IS NULL OR change.start <= date(ts))"
    )
    shift = F.expr(
        f"if(ts IS NULL, 0, zeroifnull(try_element_at({past_changes_sql}, -1).shift_hours))"
    )
    return (
        Lookup(change_history)
        .attach(ground, "left")
        .withColumns({"logged_ts": F.col("ts"), "shift_hours": shift})
        .withColumn("ts", F.col("ts") - F.col("shift_hours") * interval_literal(HOUR))
        .drop("changes")
    )
