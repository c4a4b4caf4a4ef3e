"""Finding daytime dropouts in satellite irradiance, masking them and filling them again."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import solar
from stationflow.functions.clock import BUCKET_DURATION, in_hours
from stationflow.functions.values import any_null
from stationflow.operators.interpolation import EdgeFillMode, compute_fill_values
from stationflow.operators.reshape import average_by_key, repartition_by_span, span_key
from stationflow.schemas import (
    COORDINATES,
    IRRADIANCE,
    KEY,
    MEASURES,
    PER_STATION,
    POOLED,
)
from stationflow.sources.storage import materialize


class DropoutRule(ABC):
    """A reading is an anomaly if the sun should be up and ``ghi`` is below ``min_ghi``."""

    min_ghi: float

    @abstractmethod
    def in_daylight(self) -> Column:
        """Whether the sun should be up for the row."""

    def matches(self) -> Column:
        """Whether the row is an anomaly. A null ``ghi`` is not."""
        return F.isnotnull("ghi") & (F.col("ghi") < self.min_ghi) & self.in_daylight()


@dataclass(frozen=True)
class FixedHoursRule(DropoutRule):
    """Daylight is the same hours everywhere and all year, which suits sites near the equator."""

    first_hour: int = 7
    last_hour: int = 17
    min_ghi: float = 10.0

    def in_daylight(self) -> Column:
        """Whether the row's time lies in these hours."""
        return in_hours(F.col("ts"), self.first_hour, self.last_hour)


@dataclass(frozen=True)
class SunElevationRule(DropoutRule):
    """Daylight is a sun at least ``min_elevation`` degrees high, at the row's own coordinates."""

    min_elevation: float = 15.0
    min_ghi: float = 10.0

    def elevation(self) -> Column:
        """The sun's height for the row."""
        return solar.elevation(*map(F.col, ("ts", *COORDINATES)))

    def in_daylight(self) -> Column:
        """Whether the sun stands high enough. At an unknown place it does not."""
        return F.coalesce(self.elevation() >= self.min_elevation, F.lit(False))


DAYTIME_DROPOUT = FixedHoursRule()

_HAS_GAP = "masked OR has_null"


def repair_irradiance(
    satellite: DataFrame,
    pool: Sequence[str] = POOLED,
    rule: DropoutRule = DAYTIME_DROPOUT,
) -> DataFrame:
    """Repair every row's irradiance, and add ``masked``.

    An anomaly erases the irradiance of all rows of its pool and time. All nulls, old and new, are
    then interpolated along the pool's values, ordered by time, station and value. Nulls before
    the first of them stay.
    """
    timeline = satellite.groupBy(*pool, "ts").agg(*_repair_aggregates(pool, rule))
    repairs = materialize(
        _add_fill_values(timeline, pool, F.expr(_HAS_GAP)).filter(_HAS_GAP), "repairs"
    )
    joined = satellite.join(repairs, [*pool, "ts"], "left").fillna(False, ["masked"])
    repaired = {
        name: F.coalesce(F.when(~F.col("masked"), F.col(name)), f"{name}_fill")
        for name in IRRADIANCE
    }
    return joined.withColumns(repaired).select(*satellite.columns, "masked")


def materialize_timeline(
    satellite: DataFrame,
    pool: Sequence[str] = POOLED,
    rule: DropoutRule = DAYTIME_DROPOUT,
) -> DataFrame:
    """The *timeline* of :func:`time_summaries`, stored after a single pass."""
    return materialize(build_timeline(satellite, pool, rule), "timeline")


def build_timeline(
    satellite: DataFrame, pool: Sequence[str], rule: DropoutRule
) -> DataFrame:
    """All that fusion needs of each pool and time."""
    if "station" in pool:
        return _aggregate_by_pool_and_time(
            repartition_by_span(satellite), pool, rule, "span"
        ).drop("span")
    return _aggregate_by_pool_and_time(satellite, pool, rule)


def compute_repaired_site_means(
    satellite: DataFrame,
    rule: DropoutRule,
    measures: Sequence[str] = MEASURES,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """Each site's :func:`repaired_means` and their ``span``, from one shuffle of its readings."""
    return compute_repaired_span_means(
        repartition_by_span(satellite, span), PER_STATION, rule, measures, span
    )


def compute_repaired_span_means(
    dealt: DataFrame,
    pool: Sequence[str],
    rule: DropoutRule,
    measures: Sequence[str] = MEASURES,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """:func:`repaired_means` for readings that are dealt by pool and ``span``, and stay so."""
    by = span_key(span)
    return compute_repaired_means(
        _aggregate_by_pool_and_time(dealt, pool, rule, *by), pool, by, measures, span
    )


def compute_repaired_means(
    timeline: DataFrame,
    pool: Sequence[str] = POOLED,
    keep: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """The mean measures of :func:`repair` per pool and time, without building its rows.

    All gaps of one pool and time get the same value, so the repaired mean is a weighted mean of
    that value and the raw mean.
    """

    def mean(name: str) -> Column:
        known, fill = F.col(name), F.col(f"{name}_fill")
        blended = F.coalesce(
            known + (fill - known) * F.col(f"{name}_gaps"), known, fill
        )
        return F.when(F.col("masked"), fill).otherwise(blended)

    # Anchors within and beyond a span share a shuffle only if both depend on all its columns.
    carried = [*measures, *(f"{name}_gaps" for name in IRRADIANCE)]
    filled = _add_fill_values(
        timeline, pool, F.expr(_HAS_GAP) | any_null(carried), span
    )
    repaired = filled.withColumns({name: mean(name) for name in IRRADIANCE})
    return repaired.select(*pool, "ts", *measures, *keep)


def anomalous_times(pool: Sequence[str]) -> Column:
    """An aggregate of a timeline: at how many distinct times some station has an anomaly.

    Several pools can share a time. Their set of times is bounded by the calendar, not the pools.
    """
    masked_at = F.when(F.col("masked"), F.col("ts"))
    count = (
        F.size(F.collect_set(masked_at)).cast("long") if pool else F.count(masked_at)
    )
    return count.alias("anomalous_times")


def audit_masking(
    satellite: DataFrame, rule: DropoutRule = DAYTIME_DROPOUT
) -> DataFrame:
    """One row: the anomalies, and how many rows each way of masking would erase with them."""
    is_hit = F.col("anomalous_rows") > 0
    rows_if_hit = F.when(is_hit, F.col("n_rows"))
    totals = [F.sum(name).alias(name) for name in ("n_rows", "anomalous_rows")]
    return (
        satellite.groupBy(*KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(rule.matches()).alias("anomalous_rows"),
        )
        .groupBy("ts")
        .agg(*totals, F.sum(rows_if_hit).alias("masked_per_station"))
        .agg(
            *totals,
            F.count_if(is_hit).alias("anomalous_times"),
            F.sum("masked_per_station").alias("masked_per_station"),
            F.sum(rows_if_hit).alias("masked_pooled"),
        )
        .fillna(0)
    )


def _aggregate_by_pool_and_time(
    satellite: DataFrame, pool: Sequence[str], rule: DropoutRule, *by: str
) -> DataFrame:
    gap_shares = [
        F.avg(F.isnull(name).cast("double")).alias(f"{name}_gaps")
        for name in IRRADIANCE
    ]
    extra = [*gap_shares, *_repair_aggregates(pool, rule)]
    return average_by_key(satellite, MEASURES, *extra, keys=[*pool, "ts", *by])


def _repair_aggregates(pool: Sequence[str], rule: DropoutRule) -> list[Column]:
    """The aggregates of one pool and time that :func:`_with_fills` works from."""
    ends = [
        F.expr(f"{_boundary_value_sql(pick, name, pool)} AS {name}_{end}")
        for name in IRRADIANCE
        for end, pick in (("first", "min"), ("last", "max"))
    ]
    has_null = F.bool_or(any_null(IRRADIANCE)).alias("has_null")
    return [F.bool_or(rule.matches()).alias("masked"), has_null, *ends]


def _add_fill_values(
    timeline: DataFrame,
    pool: Sequence[str],
    has_gap: Column,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    ends = [f"{name}_{end}" for name in IRRADIANCE for end in ("first", "last")]
    erased = timeline.withColumns(
        {end: F.expr(f"if(masked, NULL, {end})") for end in ends}
    )
    return compute_fill_values(
        erased, IRRADIANCE, pool, has_gap, EdgeFillMode.FORWARD, span
    )


def _boundary_value_sql(pick: str, name: str, pool: Sequence[str]) -> str:
    """SQL for the first or last known value of one pool and time, by station and then value."""
    if "station" in pool:
        return f"{pick}({name})"
    return f"{pick}(if({name} IS NULL, NULL, struct(station, {name}))).{name}"
