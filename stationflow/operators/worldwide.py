"""Data fusion for station networks with any latitude, sampling interval and time zone.

Basic fusion assumes near-equatorial stations whose sources both report on the hour. This variant
detects dropouts by solar elevation, matches the sources within a time tolerance, and treats wind
direction as circular and cloud type as categorical. Both have the same output columns, so features
and models accept either.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.angles import circular_mean
from stationflow.operators import anomalies
from stationflow.operators.angles_and_codes import aggregate_mode, fill_gaps
from stationflow.operators.anomalies import SunElevationRule
from stationflow.operators.fusion import impute
from stationflow.operators.nearest import DEFAULT_BUCKET_WIDTH, join_nearest
from stationflow.operators.plausibility import nullify_implausible
from stationflow.operators.records import apply_per_station
from stationflow.operators.reshape import (
    average_in_spans,
    repartition_by_span,
    span_key,
    union_all,
    drop_null_rows,
)
from stationflow.schemas import (
    COORDINATES,
    FUSED_VALUES,
    IRRADIANCE,
    KEY,
    MEASURES,
    SENSORS,
)
from stationflow.sources.storage import materialize

_ANGLE, _CODE = "wind_dir", "cloud_type"
_SENSORS = [name for name in SENSORS if name != _ANGLE]
_COLUMNS = [*KEY, *COORDINATES, *FUSED_VALUES]


def fuse(
    ground: DataFrame, satellite: DataFrame, sun: SunElevationRule, tolerance: timedelta
) -> DataFrame:
    """Fuse each ground station with its own satellite site into one null-free row per timestamp.

    Out-of-range sensor values are treated as missing. Irradiance with no reading within
    ``tolerance`` is interpolated by day and set to 0 while the sun is below the station's horizon.
    Rows with a null timestamp are dropped, as are stations with an entirely null column.
    """
    aligned = materialize(
        apply_per_station(partial(_align_sources, sun, tolerance), ground, satellite),
        "aligned",
    )
    return apply_per_station(partial(_fill_remaining_gaps, sun), aligned)


def _align_sources(
    sun: SunElevationRule,
    tolerance: timedelta,
    ground: DataFrame,
    satellite: DataFrame,
    span: timedelta | None,
) -> DataFrame:
    """Average ground readings by key and impute from the nearest repaired satellite readings."""
    mean_direction = circular_mean(F.col(_ANGLE)).alias(_ANGLE)
    cleaned_df = nullify_implausible(ground)
    ground_means = average_in_spans(
        cleaned_df, [*COORDINATES, *_SENSORS], mean_direction, span=span
    )
    satellite_values = _aggregate_satellite(satellite, sun, span)
    bucket = DEFAULT_BUCKET_WIDTH if span else None
    matched_df = join_nearest(
        ground_means,
        satellite_values,
        MEASURES,
        tolerance,
        bucket=bucket,
        rows_repeat=False,
    )
    return impute(matched_df).select(_COLUMNS)


def _fill_remaining_gaps(
    sun: SunElevationRule, aligned: DataFrame, span: timedelta | None
) -> DataFrame:
    filled_df = fill_gaps(
        aligned, [_ANGLE], [_CODE], span, quantities=[*_SENSORS, *IRRADIANCE]
    )
    night_overrides = {
        name: F.when(F.col(f"{name}_filled") & F.col("is_night"), 0.0).otherwise(
            F.col(name)
        )
        for name in IRRADIANCE
    }
    # Solar elevation is expensive, so compute it only for filled rows.
    is_filled = F.expr(" OR ".join(f"{name}_filled" for name in IRRADIANCE))
    is_night = F.when(is_filled, sun.elevation() < 0)
    complete_df = drop_null_rows(filled_df, FUSED_VALUES).withColumn(
        "is_night", is_night
    )
    return complete_df.withColumns(night_overrides).select(_COLUMNS)


def _aggregate_satellite(
    satellite: DataFrame, sun: SunElevationRule, span: timedelta | None
) -> DataFrame:
    """Return repaired means and the modal cloud type per site and timestamp, as separate rows."""
    continuous_columns = [name for name in MEASURES if name != _CODE]
    means = anomalies.compute_repaired_site_means(
        satellite, sun, continuous_columns, span
    )
    modes = aggregate_mode(
        repartition_by_span(satellite, span), _CODE, [*KEY, *span_key(span)]
    )
    return union_all([means, modes]).drop("span")
