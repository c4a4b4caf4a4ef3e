"""Fuse ground and satellite readings into one table of station-hours with no missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators import anomalies
from stationflow.operators.anomalies import DAYTIME_DROPOUT, FixedHoursRule
from stationflow.operators.interpolation import interpolate_pooled, interpolate_series
from stationflow.operators.lookup import Lookup
from stationflow.operators.pools import PoolPartitioner, join_timeline
from stationflow.operators.reshape import (
    average_by_key,
    average_in_spans,
    repartition_by_span,
    unpivot_groups,
    union_all,
    with_span,
    drop_null_rows,
)
from stationflow.schemas import (
    COORDINATES,
    SENSOR_TO_SATELLITE_COLUMN,
    FUSED_VALUES,
    KEY,
    MEASURES,
    PER_STATION,
    POOLED,
    SENSORS,
)
from stationflow.sources.storage import materialize


def fuse(
    ground: DataFrame,
    satellite: DataFrame,
    pool: Sequence[str] = POOLED,
    rule: FixedHoursRule = DAYTIME_DROPOUT,
) -> DataFrame:
    """Return one row without nulls per ground station and timestamp.

    Runs :func:`align`, then :func:`fill_remaining_gaps`.
    """
    return fill_remaining_gaps(align(ground, satellite, pool, rule), pool)


def align(
    ground: DataFrame,
    satellite: DataFrame,
    pool: Sequence[str] = POOLED,
    rule: FixedHoursRule = DAYTIME_DROPOUT,
) -> DataFrame:
    """Join each station-hour's ground means to its pool's repaired satellite means at that time.

    Both sides are aggregated first, so the join cannot fan out.
    """
    if tuple(pool) == PER_STATION:
        satellite_means = anomalies.compute_repaired_site_means(satellite, rule)
        return materialize(_align_own_site(ground, satellite_means), "aligned")
    if pool:
        return materialize(_align_in_pools(ground, satellite, pool, rule), "aligned")
    timeline = anomalies.materialize_timeline(satellite, pool, rule)
    return materialize(align_with_timeline(ground, timeline, pool), "aligned")


def align_with_timeline(
    ground: DataFrame, timeline: DataFrame, pool: Sequence[str]
) -> DataFrame:
    """Like :func:`align`, but take pre-aggregated satellite readings and skip materialization."""
    if tuple(pool) == PER_STATION:
        satellite_means = anomalies.compute_repaired_means(
            with_span(timeline), pool, keep=["span"]
        )
        return _align_own_site(ground, satellite_means)
    ground_means = average_in_spans(
        ground, [*COORDINATES, *SENSORS], keys=_row_key(pool)
    )
    satellite_means = anomalies.compute_repaired_means(timeline, pool)
    if pool:
        return ground_means.join(satellite_means, [*pool, "ts"], "left")
    # A global timeline does not grow with the number of stations, so it can usually be broadcast.
    return Lookup(satellite_means, ["ts"]).attach(ground_means, "left")


def fill_remaining_gaps(aligned: DataFrame, pool: Sequence[str] = POOLED) -> DataFrame:
    """Impute sensor nulls from satellite values, then interpolate all remaining nulls per pool.

    A pool in which a column is entirely null cannot be filled, and is dropped.
    """
    imputed = impute(aligned).select(*_row_key(pool), *COORDINATES, *FUSED_VALUES)
    if tuple(pool) == PER_STATION:
        filled = interpolate_series(imputed, FUSED_VALUES).drop("n_filled")
    else:
        filled = interpolate_pooled(imputed, FUSED_VALUES, pool)
    return drop_null_rows(filled, FUSED_VALUES)


def impute(
    df: DataFrame, fallbacks: Mapping[str, str] = SENSOR_TO_SATELLITE_COLUMN
) -> DataFrame:
    """Fill each sensor's nulls from its fallback column, without calibration."""
    return df.withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def imputation_report(
    df: DataFrame, fallbacks: Mapping[str, str] = SENSOR_TO_SATELLITE_COLUMN
) -> DataFrame:
    """Report, per sensor, how many nulls :func:`impute` fills and how many remain."""
    return unpivot_imputation_counts(df.agg(*imputation_counts(fallbacks)), fallbacks)


def imputation_counts(
    fallbacks: Mapping[str, str] = SENSOR_TO_SATELLITE_COLUMN,
) -> list[Column]:
    """Return the aggregate expressions for :func:`imputation_report`."""
    counts = []
    for name, fallback in fallbacks.items():
        counts += [
            F.count_if(F.isnull(name) & F.isnotnull(fallback)).alias(f"{name}_filled"),
            F.count_if(F.isnull(name) & F.isnull(fallback)).alias(f"{name}_left"),
        ]
    return counts


def unpivot_imputation_counts(
    totals: DataFrame, fallbacks: Mapping[str, str] = SENSOR_TO_SATELLITE_COLUMN
) -> DataFrame:
    """Unpivot the single row of :func:`imputation_counts` into an :func:`imputation_report`."""
    return unpivot_groups(
        totals,
        "sensor",
        fallbacks,
        keep=(),
        nulls_before=lambda name: F.col(f"{name}_filled") + F.col(f"{name}_left"),
        n_filled=lambda name: F.col(f"{name}_filled"),
        nulls_left=lambda name: F.col(f"{name}_left"),
    )


def join_raw_means(ground: DataFrame, satellite: DataFrame) -> DataFrame:
    """Left join ground means to raw satellite means on station and exact timestamp."""

    def compute_means(
        df: DataFrame, value_cols: Sequence[str], suffix: str
    ) -> DataFrame:
        renames = {name: f"{name}_{suffix}" for name in COORDINATES}
        return average_by_key(df, [*COORDINATES, *value_cols]).withColumnsRenamed(
            renames
        )

    return compute_means(ground, SENSORS, "ground").join(
        compute_means(satellite, MEASURES, "sat"), [*KEY], "left"
    )


def _align_own_site(ground: DataFrame, satellite_means: DataFrame) -> DataFrame:
    """Co-partition ground readings with their site's repaired means by span, and merge them."""
    value_cols = [*COORDINATES, *SENSORS]
    readings = repartition_by_span(
        ground.selectExpr(*KEY, *value_cols, "true AS is_ground")
    )
    extra_aggs = [F.max(name).alias(name) for name in (*MEASURES, "is_ground")]
    merged = average_by_key(
        union_all([readings, satellite_means]),
        value_cols,
        *extra_aggs,
        keys=[*KEY, "span"],
    )
    return merged.filter("is_ground").select(*KEY, *value_cols, *MEASURES)


def _align_in_pools(
    ground: DataFrame, satellite: DataFrame, pool: Sequence[str], rule: FixedHoursRule
) -> DataFrame:
    """Co-partition both sources by pool and span, then aggregate, repair and join them."""
    keys = _row_key(pool)
    value_cols = [*COORDINATES, *SENSORS]
    ground = drop_null_rows(ground, keys)
    satellite = drop_null_rows(satellite, [*pool, "ts"])
    partitioner = PoolPartitioner(union_all([ground, satellite]), pool)
    ground_means = average_by_key(
        partitioner.deal(ground), value_cols, keys=[*keys, "span"]
    )
    satellite_means = anomalies.compute_repaired_span_means(
        partitioner.deal(satellite), pool, rule
    )
    output_cols = dict.fromkeys([*pool, "ts", *keys, *value_cols, *MEASURES])
    return join_timeline(ground_means, satellite_means, pool).select(*output_cols)


def _row_key(pool: Sequence[str]) -> list[str]:
    return [*KEY, *(name for name in pool if name not in KEY)]
