"""Data coverage per station and sensor: missing intervals, outages and completeness.

Readings are first aggregated into hourly bitmasks, with one row per station and day. This
deduplicates before the shuffle, and lets window functions sort days instead of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.clock import at_hour
from stationflow.functions.metrics import percent
from stationflow.operators.reshape import union_all
from stationflow.schemas import KEY, SENSORS


def find_missing_intervals(readings: DataFrame) -> DataFrame:
    """Return the intervals of hours with no rows between each station's first and last hour."""
    previous_hour = F.lag("last_hour").over(
        Window.partitionBy("station").orderBy("day")
    )
    interday_gap = F.struct(
        (F.col("previous_hour") + 1).alias("first"),
        (F.col("first_hour") - 1).alias("last"),
    )
    intraday_gaps = F.filter(
        _runs(F.bitwise_not("present")),
        lambda run: run["first"].between(F.col("first_hour"), F.col("last_hour")),
    )
    return (
        _build_hour_bitmasks(readings, sensors=())
        .withColumn("previous_hour", previous_hour)
        .select("station", F.inline(F.array_append(intraday_gaps, interday_gap)))
        .filter("first <= last")
        .select("station", *_period_aggregates("gap_start", "gap_end"))
    )


def find_outages(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Return the runs of consecutive hours in which a station has rows but a sensor is null."""
    first, last = F.col("first"), F.col("last")
    daily_outages = (
        _build_hour_bitmasks(readings, sensors)
        .unpivot(["station", "day", "present"], list(sensors), "sensor", "valued")
        .filter("present != valued")
        .select(
            "station", "sensor", "day", F.inline(_runs(F.expr("present & ~valued")))
        )
    )

    # Only outages that touch midnight can merge across days; the rest are partitioned by day.
    partition_cols = ["station", "sensor", "own_day"]
    is_intraday = (F.pmod(first, 24) > 0) & (F.pmod(last, 24) < 23)
    running_hours = F.sum(last - first + 1).over(
        Window.partitionBy(*partition_cols).orderBy("first")
    )
    return (
        daily_outages.withColumn("own_day", F.when(is_intraday, F.col("day")))
        .withColumn("run", last - running_hours)
        .groupBy(*partition_cols, "run")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"))
        .select("station", "sensor", *_period_aggregates("first_ts", "last_ts"))
    )


def completeness_by_month(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Count missing, null and non-null hours per sensor and month in each station's date range."""
    month = F.col("month")
    month_start = F.col("month_start")
    next_month = F.lead(month).over(Window.partitionBy("station").orderBy(month))
    count_cols = ["present", *sensors]
    hours_in_month = 24 * F.dayofmonth(F.last_day(month_start))
    return (
        _build_hour_bitmasks(readings, sensors)
        .groupBy("station", F.trunc("day", "month").alias("month"))
        .agg(*(F.sum(F.bit_count(name)).alias(name) for name in count_cols))
        .withColumn("until", F.coalesce(F.add_months(next_month, -1), month))
        .withColumn(
            "month_start", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
        )
        .withColumns(
            {name: F.expr(f"if(month_start = month, {name}, 0)") for name in count_cols}
        )
        .unpivot(
            ["station", "month_start", "present"],
            list(sensors),
            "sensor",
            "valued_hours",
        )
        .select(
            "station",
            "sensor",
            month_start,
            (hours_in_month - F.col("present")).alias("absent_hours"),
            (F.col("present") - F.col("valued_hours")).alias("null_hours"),
            "valued_hours",
            percent(F.col("valued_hours"), hours_in_month).alias("complete_pct"),
        )
    )


def source_overlap(ground: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return each source's time range and distinct timestamp count per station.

    ``matched_times`` counts the timestamps present in both sources.
    """
    sources = {"ground": ground, "sat": satellite}
    timestamps = (
        union_all(
            df.select(*KEY, F.lit(True).alias(name)) for name, df in sources.items()
        )
        .groupBy(*KEY)
        .agg(*(F.bool_or(name).alias(name) for name in sources))
    )
    agg_exprs = []
    for name in sources:
        ts = F.when(F.col(name), F.col("ts"))
        agg_exprs += [
            F.min(ts).alias(f"{name}_first"),
            F.max(ts).alias(f"{name}_last"),
            F.count(ts).alias(f"{name}_times"),
        ]
    matched_count = F.count(F.when(F.col("ground") & F.col("sat"), F.col("ts")))
    return timestamps.groupBy("station").agg(
        *agg_exprs, matched_count.alias("matched_times")
    )


def _build_hour_bitmasks(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Build bitmasks per station and day of the hours with rows and each sensor's non-null hours."""
    hour_bit = "shiftleft(1, hour(ts))"
    return (
        readings.filter(F.isnotnull("ts"))
        .withColumn("day", F.col("ts").cast("date"))
        .groupBy("station", "day")
        .agg(
            _epoch_hour(F.min(F.hour("ts"))).alias("first_hour"),
            _epoch_hour(F.max(F.hour("ts"))).alias("last_hour"),
            F.expr(f"bit_or({hour_bit}) AS present"),
            *(
                F.expr(f"bit_or(if({name} IS NULL, 0, {hour_bit})) AS {name}")
                for name in sensors
            ),
        )
    )


def _epoch_hour(hour_of_day: Column) -> Column:
    """Convert an hour of the row's ``day`` to hours since the Unix epoch."""
    return F.unix_date("day").cast("long") * 24 + hour_of_day


def _runs(mask: Column) -> Column:
    """Return the ``first`` and ``last`` epoch hour of each run of set bits in a daily bitmask."""
    day_mask = mask.bitwiseAND(2**24 - 1)

    def find_boundary_hours(shifted_mask: Column) -> Column:
        edges = day_mask.bitwiseAND(F.bitwise_not(shifted_mask))
        return F.filter(
            F.sequence(F.lit(0), F.lit(23)), lambda hour: F.bit_get(edges, hour) == 1
        )

    return F.zip_with(
        find_boundary_hours(F.shiftleft(day_mask, 1)),
        find_boundary_hours(F.shiftright(day_mask, 1)),
        lambda a, b: F.struct(
            _epoch_hour(a).alias("first"), _epoch_hour(b).alias("last")
        ),
    )


def _period_aggregates(start_alias: str, end_alias: str) -> list[Column]:
    first = F.col("first")
    last = F.col("last")
    epoch = F.date_from_unix_date(F.lit(0))
    return [
        at_hour(epoch, first).alias(start_alias),
        at_hour(epoch, last).alias(end_alias),
        (last - first + 1).alias("n_hours"),
    ]
