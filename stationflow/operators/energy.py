"""Compute daily energy totals and a typical year per site, for solar plant planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.clock import hour_start
from stationflow.operators.reshape import average_by_key, drop_null_rows
from stationflow.schemas import IRRADIANCE, KEY, TARGETS
from stationflow.sources.storage import materialize

_WH_PER_KWH = 1000

# Rounding precision for ranking daily totals, and the tolerance within which distances are tied.
_DECIMALS = 6
_TIE_TOLERANCE = 1e-9


def hourly_means(readings: DataFrame) -> DataFrame:
    """Average irradiance per station and hour, keeping only hours with all three components.

    ``ts`` is truncated to the start of the hour.
    """
    hourly = average_by_key(
        readings.withColumn("ts", hour_start(F.col("ts"))), IRRADIANCE
    )
    return drop_null_rows(hourly, IRRADIANCE)


def daily_totals(hourly: DataFrame) -> DataFrame:
    """Compute ``n_hours`` and total energy in kWh/m^2 per station and ``obs_date``."""
    return hourly.groupBy("station", _obs_date()).agg(
        F.count("*").alias("n_hours"),
        *((F.sum(name) / _WH_PER_KWH).alias(f"{name}_kwh") for name in IRRADIANCE),
    )


def select_typical_days(daily: DataFrame) -> DataFrame:
    """Select the days of the most representative year for each station and calendar month.

    The year with the lowest ``distance`` is chosen, with ties going to the earliest. This is the
    Finkelstein-Schafer statistic: the mean absolute difference between the empirical CDF of daily
    totals in that year and across all years. ``n_candidates`` counts the eligible years, which have
    at least half as many days as the most complete one. Window partitions hold at most 31 rows per
    year, which bounds the sort.
    """
    month_key = ["station", "month"]
    all_years = Window.partitionBy(*month_key)
    per_year = Window.partitionBy(*month_key, "year")

    def compute_cdf_diff(target: str) -> Column:
        total = F.round(f"{target}_kwh", _DECIMALS)
        overall_cdf, year_cdf = (
            F.cume_dist().over(w.orderBy(total)) for w in (all_years, per_year)
        )
        return F.abs(year_cdf - overall_cdf)

    is_nearest = F.col("distance") <= F.min("distance").over(all_years) + _TIE_TOLERANCE
    return (
        daily.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")})
        .repartition(*month_key)
        .withColumn("gap", sum(map(compute_cdf_diff, TARGETS)) / len(TARGETS))
        .withColumn("distance", F.avg("gap").over(per_year))
        .withColumn("n_days", F.count("*").over(per_year))
        .withColumn("most_days", F.max("n_days").over(all_years))
        .filter("2 * n_days >= most_days")
        .withColumn("n_candidates", F.size(F.collect_set("year").over(all_years)))
        .withColumn("nearest_year", F.when(is_nearest, F.col("year")))
        .withColumn("chosen_year", F.min("nearest_year").over(all_years))
        .filter("year = chosen_year")
        .select("station", "obs_date", "n_candidates", "distance")
    )


def build_typical_year(readings: DataFrame) -> DataFrame:
    """Return hourly means for the days that :func:`select_typical_days` picks from complete days."""
    hourly = materialize(hourly_means(readings), "hours")
    typical_days = select_typical_days(daily_totals(hourly).filter("n_hours = 24"))
    typical_hours = hourly.select("*", _obs_date()).join(
        typical_days, ["station", "obs_date"]
    )
    return typical_hours.select(*KEY, *IRRADIANCE, "n_candidates", "distance")


def _obs_date() -> Column:
    return F.col("ts").cast("date").alias("obs_date")
