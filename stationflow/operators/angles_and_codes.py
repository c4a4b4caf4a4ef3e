"""Aggregation and gap filling for angles and categorical codes.

An arithmetic mean suits neither: the mean of 350 and 10 degrees points in the opposite direction,
and the mean of two cloud type codes is meaningless.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.angles import (
    circular_mean,
    normalize_angle,
    angle_difference_sql,
)
from stationflow.functions.clock import BUCKET_DURATION, hour_start
from stationflow.operators.interpolation import EdgeFillMode, estimate_gaps
from stationflow.operators.reshape import drop_null_rows
from stationflow.schemas import KEY

_ANGLE_DELTA_SQL = angle_difference_sql("{v0}", "{v1}")
_CIRCULAR_INTERPOLATION_SQL = (
    "coalesce({v0} + "
    + _ANGLE_DELTA_SQL
    + " * ((tick - {t0}) / ({t1} - {t0})), {v0}, {v1})"
)
_NEAREST_VALUE_SQL = "if({t1} - tick < tick - {t0}, {v1}, coalesce({v0}, {v1}))"


def aggregate_circular_mean(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEY
) -> DataFrame:
    """Compute the :func:`circular_mean` of each column per key, including duplicate rows."""
    means = [circular_mean(F.col(name)).alias(name) for name in columns]
    return drop_null_rows(df, keys).groupBy(*keys).agg(*means)


def aggregate_mode(df: DataFrame, column: str, keys: Sequence[str] = KEY) -> DataFrame:
    """Return the most frequent code for each key that has one, breaking ties by lowest code.

    Codes are counted map-side, so heavily duplicated codes collapse to one row before the shuffle.
    """
    counts = drop_null_rows(df, [*keys, column]).groupBy(*keys, column).count()
    mode = F.min(F.struct((-F.col("count")).alias("rarity"), column))[column]
    return counts.groupBy(*keys).agg(mode.alias(column))


def fill_gaps(
    df: DataFrame,
    angles: Sequence[str] = (),
    codes: Sequence[str] = (),
    span: timedelta | None = BUCKET_DURATION,
    quantities: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls from the station's nearest non-null values and add ``<column>_filled`` flags.

    ``angles`` are interpolated along the shorter arc, increasing if the endpoints are opposite.
    ``codes`` take the nearest value, or the earlier one on a tie. If only one side has a value,
    both copy it. ``quantities`` are linearly interpolated in the same pass. Gap length is
    unlimited. ``df`` must have one row per station and timestamp.
    """
    formulas = dict.fromkeys(angles, _CIRCULAR_INTERPOLATION_SQL) | dict.fromkeys(
        codes, _NEAREST_VALUE_SQL
    )
    formulas |= dict.fromkeys(quantities, EdgeFillMode.BOTH.value)
    value_exprs = []
    output_cols = [name for name in df.columns if name not in formulas]
    for name in formulas:
        estimate = F.col(f"{name}_estimate")
        value_col = f"{name}_value"
        fill = normalize_angle(estimate) if name in angles else estimate
        value_exprs.append(F.coalesce(name, fill).alias(value_col))
        is_filled = F.isnull(name) & F.isnotnull(value_col)
        output_cols += [F.col(value_col).alias(name), is_filled.alias(f"{name}_filled")]
    # The generator blocks predicate pushdown. A downstream filter would otherwise duplicate every
    # formula, generating a method too large for the JVM to compile.
    pushdown_barrier = F.inline(F.array(F.struct(*value_exprs)))
    return (
        estimate_gaps(df, formulas, span)
        .select("*", pushdown_barrier)
        .select(output_cols)
    )


def join_wind_and_cloud(ground: DataFrame, satellite: DataFrame) -> DataFrame:
    """Left join mean wind direction per station and timestamp with the hour's modal cloud type."""
    hour_column = {"hour": hour_start(F.col("ts"))}
    clouds = aggregate_mode(
        satellite.withColumns(hour_column), "cloud_type", ["station", "hour"]
    )
    winds = aggregate_circular_mean(ground, ["wind_dir"]).withColumns(hour_column)
    return winds.join(clouds, ["station", "hour"], "left").drop("hour")
