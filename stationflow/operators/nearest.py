"""An as-of join that matches each row to the nearest values in time, within a tolerance.

Instead of a pairwise join, both sides are partitioned into time buckets, and one sorted pass per
bucket propagates each column's previous and next non-null value to the left-side rows. Values near
a boundary are replicated into the adjacent bucket. The cost is therefore linear regardless of the
tolerance and sampling rate, and the bucket width bounds how much data one task sorts.
"""

from collections.abc import Sequence
from datetime import timedelta
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import time_bucket_index, ticks, duration_to_ticks
from stationflow.operators.interpolation import with_anchors
from stationflow.operators.reshape import union_all, drop_null_rows
from stationflow.schemas import PER_STATION

DEFAULT_BUCKET_WIDTH = timedelta(days=30)

_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


class Direction(Enum):
    """The search direction in time. Exact timestamp matches are always allowed."""

    EARLIER = "earlier"
    LATER = "later"
    EITHER = "either"


def join_nearest(
    df: DataFrame,
    readings: DataFrame,
    columns: Sequence[str],
    tolerance: timedelta,
    direction: Direction = Direction.EITHER,
    keys: Sequence[str] = PER_STATION,
    bucket: timedelta | None = DEFAULT_BUCKET_WIDTH,
    rows_repeat: bool = True,
) -> DataFrame:
    """Add the nearest non-null reading of each of ``columns`` and its timestamp, ``<column>_ts``.

    ``readings`` must have at most one value per column, ``keys`` and timestamp. Matches are at most
    ``tolerance`` away, ties go to the earlier reading, and a reading may match many rows. All rows
    of ``df`` are kept, including duplicates. Unmatched rows, including those with a null key or
    timestamp, get nulls.

    If ``bucket`` is None, each time series is matched without bucketing. Set ``rows_repeat`` to
    False if ``df`` is unique by keys and timestamp: each row is then merged with the readings at
    that timestamp, which leaves far fewer rows to scan.
    """
    if tolerance < timedelta(0):
        raise ValueError("The tolerance must not be negative")
    lookback = 0 if direction is Direction.LATER else duration_to_ticks(tolerance)
    lookahead = 0 if direction is Direction.EARLIER else duration_to_ticks(tolerance)
    tick, partition_keys = ticks(F.col("ts")), list(keys)
    left_aliases = {
        name: f"own_{i}" for i, name in enumerate(df.drop(*keys, "ts").columns)
    }
    value_aliases = {name: f"value_{i}" for i, name in enumerate(columns)}
    left_df = df.selectExpr(
        *keys,
        "ts",
        "true AS is_asking",
        *(f"`{name}` AS {alias}" for name, alias in left_aliases.items()),
    )
    right_df = drop_null_rows(readings, [*keys, "ts"]).select(
        *keys,
        "ts",
        *(F.col(name).alias(alias) for name, alias in value_aliases.items()),
    )
    if bucket is None:
        combined_df = union_all([left_df, right_df])
    else:
        bucket, partition_keys = max(bucket, 4 * tolerance), [*keys, "bucket"]
        target_buckets = F.sequence(
            time_bucket_index(tick - lookahead, bucket),
            time_bucket_index(tick + lookback, bucket),
        )
        left_df = left_df.withColumn("bucket", time_bucket_index(tick, bucket))
        right_df = right_df.withColumn("bucket", F.explode(target_buckets))
        combined_df = union_all([left_df, right_df]).repartition(*partition_keys)
    if not rows_repeat:
        merge_exprs = [
            F.expr(f"max({name}) AS {name}")
            for name in combined_df.drop(*partition_keys, "ts").columns
        ]
        combined_df = combined_df.groupBy(*partition_keys, "ts").agg(*merge_exprs)

    anchor_columns = {}
    output_exprs = {name: left_aliases.get(name, f"`{name}`") for name in df.columns}
    for name, alias in value_aliases.items():
        prev_gap = f"tick - {alias}_t0"
        next_gap = f"{alias}_t1 - tick"
        max_prev_gap = (
            f"least({lookback}, if({next_gap} <= {lookahead}, {next_gap}, NULL))"
        )
        case_template = (
            f"CASE WHEN {alias} IS NOT NULL THEN {{}} WHEN {prev_gap} <= {max_prev_gap} THEN {{}}"
            f" WHEN {next_gap} <= {lookahead} THEN {{}} END"
        )
        anchor_columns[alias] = (alias, alias)
        output_exprs[name] = case_template.format(alias, f"{alias}_v0", f"{alias}_v1")
        output_exprs[f"{name}_ts"] = (
            f"ts + {case_template.format(0, f'-({prev_gap})', next_gap)} * {_ONE_MICROSECOND}"
        )
    # Readings sort before left-side rows with the same timestamp, so an exact match is always
    # found as the previous value, never the next.
    return (
        with_anchors(combined_df, anchor_columns, partition_keys, ["ts", "is_asking"])
        .filter("is_asking")
        .selectExpr(*(f"{expr} AS `{name}`" for name, expr in output_exprs.items()))
    )
