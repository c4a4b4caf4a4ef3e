"""Fill gaps of any length by linear interpolation over elapsed time.

Rows are first aggregated to a *timeline* with one row per pool and timestamp. The timeline is
partitioned into fixed-length time buckets (spans), which bounds the data that each task sorts.
A second, small window over one row per span finds the nearest known points outside each span.
Both steps reuse the same shuffle. Pass ``span=None`` to skip bucketing, but only for short series.

Per-column expressions are SQL strings, which are much faster to build than hundreds of ``Column``
objects.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import BUCKET_DURATION, time_bucket_index, ticks
from stationflow.functions.values import any_null
from stationflow.operators.lookup import Lookup
from stationflow.operators.pools import PoolPartitioner, join_timeline
from stationflow.operators.reshape import union_all, drop_null_rows
from stationflow.schemas import PER_STATION
from stationflow.sources.storage import materialize

# A row's anchors are the nearest non-null points before it, (t0, v0), and after it, (t1, v1).
_ANCHOR_FUNCTIONS = {"t0": "lag", "v0": "lag", "t1": "lead", "v1": "lead"}
_LINEAR_INTERPOLATION_SQL = "{v0} + ({v1} - {v0}) * ((tick - {t0}) / ({t1} - {t0}))"


class EdgeFillMode(Enum):
    """How to handle rows with only one anchor: leave null, forward fill, or fill both ways."""

    NONE = _LINEAR_INTERPOLATION_SQL
    FORWARD = "coalesce(" + _LINEAR_INTERPOLATION_SQL + ", {v0})"
    BOTH = "coalesce(" + _LINEAR_INTERPOLATION_SQL + ", {v0}, {v1})"


def interpolate_series(
    series: DataFrame,
    columns: Sequence[str],
    edge_mode: EdgeFillMode = EdgeFillMode.BOTH,
    span: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Interpolate nulls per station, and count the filled values in each row as ``n_filled``.

    ``series`` must have one row per station and timestamp.
    """
    estimated = estimate_gaps(series, dict.fromkeys(columns, edge_mode.value), span)
    count_sql = " + ".join(
        f"int({name} IS NULL AND {name}_estimate IS NOT NULL)" for name in columns
    )
    with_counts = estimated.withColumn("n_filled", F.expr(count_sql))
    return _fill_nulls(with_counts, columns, "estimate").selectExpr(
        *series.columns, "n_filled"
    )


def estimate_gaps(
    series: DataFrame,
    formulas: Mapping[str, str],
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """Add ``<column>_estimate`` for each column's nulls, using that column's formula.

    A formula is a SQL template that can reference the row's ``tick`` and its anchors ``{t0}``,
    ``{v0}``, ``{t1}`` and ``{v1}``.
    """
    endpoint_cols = {name: (name, name) for name in formulas}
    return _add_estimates(
        series, endpoint_cols, PER_STATION, any_null(series.columns), formulas, span
    )


def estimate_leave_one_out(
    series: DataFrame, columns: Sequence[str], span: timedelta = BUCKET_DURATION
) -> DataFrame:
    """Add ``<column>_estimate``, interpolated with the row's own value held out."""
    endpoint_cols = {name: (name, name) for name in columns}
    formulas = dict.fromkeys(columns, EdgeFillMode.NONE.value)
    return _add_estimates(
        series, endpoint_cols, PER_STATION, F.lit(True), formulas, span
    )


def interpolate_pooled(
    series: DataFrame,
    columns: Sequence[str],
    pool: Sequence[str],
    edge_mode: EdgeFillMode = EdgeFillMode.BOTH,
    span: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Fill nulls using values from all stations in the pool.

    ``series`` must have one row per station and timestamp. A pool's values are ordered by
    timestamp, then station. A null takes the last non-null value at the same timestamp, or is
    otherwise interpolated between the previous and next non-null values.
    """
    # Ordering min_by/max_by by a string forces a sort-based aggregation. A numeric rank allows
    # hash aggregation, which keeps only one row per timestamp.
    stations = series.select("station").distinct().orderBy("station")
    station_ranks = Lookup(
        stations.withColumn("station_rank", F.monotonically_increasing_id())
    )
    endpoint_aggs = [
        F.expr(
            f"{agg_func}({name}, if({name} IS NULL, NULL, station_rank)) AS {name}_{suffix}"
        )
        for name in columns
        for suffix, agg_func in (("first", "min_by"), ("last", "max_by"))
    ]

    def build_fill_values(
        df: DataFrame, group_cols: Sequence[str], null_check_cols: Sequence[str]
    ) -> DataFrame:
        has_gap = F.bool_or(any_null(null_check_cols)).alias("has_gap")
        timeline = (
            station_ranks.attach(df, "left")
            .groupBy(*group_cols, "ts")
            .agg(has_gap, *endpoint_aggs)
        )
        return compute_fill_values(
            timeline, columns, pool, F.col("has_gap"), edge_mode, span
        ).filter("has_gap")

    if pool:
        partitioned = PoolPartitioner(series, pool, span).deal(
            drop_null_rows(series, pool)
        )
        # Spark reuses the shuffle for both join sides only if both depend on all its columns.
        fill_values = build_fill_values(partitioned, [*pool, "span"], series.columns)
        joined = union_all(
            [
                join_timeline(partitioned, fill_values, pool),
                series.filter(any_null(pool)),
            ]
        )
    else:
        joined = Lookup(build_fill_values(series, pool, columns), ["ts"]).attach(
            series, "left"
        )
    return _fill_nulls(joined, columns, "fill").selectExpr(*series.columns)


def compute_fill_values(
    timeline: DataFrame,
    columns: Sequence[str],
    pool: Sequence[str],
    has_gap: Column,
    edge_mode: EdgeFillMode,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """Add ``<column>_fill``, the fill value for nulls in timeline rows where ``has_gap`` is true.

    It replaces ``<column>_first`` and ``<column>_last``, the first and last non-null values for
    the row's pool and timestamp.
    """
    endpoint_cols = {name: (f"{name}_first", f"{name}_last") for name in columns}
    passthrough_cols = [
        name
        for name in timeline.columns
        if not any(name in pair for pair in endpoint_cols.values())
    ]
    fill_exprs = [
        f"coalesce({name}_last, {name}_estimate) AS {name}_fill" for name in columns
    ]
    formulas = dict.fromkeys(columns, edge_mode.value)
    return _add_estimates(
        timeline, endpoint_cols, pool, has_gap, formulas, span
    ).selectExpr(*passthrough_cols, *fill_exprs)


def with_anchors(
    df: DataFrame,
    endpoint_cols: Mapping[str, tuple[str, str]],
    partition_cols: Sequence[str],
    order_cols: Sequence[str] = ("ts",),
) -> DataFrame:
    """Add each row's ``tick`` and its anchors (``<name>_t0`` etc.) within its window partition.

    ``endpoint_cols`` maps each name to the columns holding its first and last value per timestamp.
    """
    # Use lead to look ahead, because an aggregate over an UNBOUNDED FOLLOWING frame is quadratic.
    # Time and value share one lead via a struct: each lead generates three classes, and once a
    # stage exceeds Spark's codegen cache of 100 classes, every task recompiles them.
    window_sql = (
        f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"
    )
    preceding_sql = f"IGNORE NULLS OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    window_exprs, next_anchor_exprs = [], []
    for name, (first, last) in endpoint_cols.items():
        point = f"if({first} IS NULL, NULL, struct(tick, {first} AS value))"
        window_exprs += [
            f"last({_non_null_tick_sql(first)}) {preceding_sql} AS {name}_t0",
            f"last({last}) {preceding_sql} AS {name}_v0",
            f"lead({point}) IGNORE NULLS OVER ({window_sql}) AS {name}_next",
        ]
        next_anchor_exprs += [
            f"{name}_next.tick AS {name}_t1",
            f"{name}_next.value AS {name}_v1",
        ]
    # Sort first, so that the sort does not carry the columns derived for the window functions.
    sorted_df = df.sortWithinPartitions(*partition_cols, *order_cols).withColumn(
        "tick", ticks(F.col("ts"))
    )
    return sorted_df.selectExpr("*", *window_exprs).selectExpr("*", *next_anchor_exprs)


def _fill_nulls(df: DataFrame, columns: Sequence[str], suffix: str) -> DataFrame:
    return df.withColumns(
        {name: F.expr(f"coalesce({name}, {name}_{suffix})") for name in columns}
    )


def _add_estimates(
    timeline: DataFrame,
    endpoint_cols: Mapping[str, tuple[str, str]],
    pool: Sequence[str],
    needs_estimate: Column,
    formulas: Mapping[str, str],
    span: timedelta | None,
) -> DataFrame:
    """Add ``<name>_estimate`` from each row's anchors, valid only where ``needs_estimate`` is true.

    ``endpoint_cols`` maps each name to the columns holding its first and last value per timestamp.
    A timeline already partitioned by pool and a ``span`` column is not reshuffled.
    """
    partition_cols = [*pool, "span"]
    tick = ticks(F.col("ts"))
    df = drop_null_rows(timeline, pool)
    if span is None:
        anchored, anchor_template = with_anchors(df, endpoint_cols, pool), "{0}_{2}"
    else:
        if "span" not in df.columns:
            df = df.withColumn("span", time_bucket_index(tick, span))
        partitioned = df.repartition(*partition_cols).withColumn("tick", tick)
        cross_span_anchors = _find_cross_span_anchors(
            partitioned, endpoint_cols, pool, needs_estimate
        )
        anchored = with_anchors(partitioned, endpoint_cols, partition_cols).join(
            cross_span_anchors, partition_cols, "left"
        )
        anchor_template = "coalesce({0}_{2}, beyond[{1}].{2})"

    estimate_exprs = []
    for index, name in enumerate(endpoint_cols):
        anchors = {
            field: anchor_template.format(name, index, field)
            for field in _ANCHOR_FUNCTIONS
        }
        estimate_exprs.append(f"{formulas[name].format(**anchors)} AS {name}_estimate")
    return anchored.selectExpr(*timeline.columns, *estimate_exprs)


def _find_cross_span_anchors(
    partitioned: DataFrame,
    endpoint_cols: Mapping[str, tuple[str, str]],
    pool: Sequence[str],
    needs_estimate: Column,
) -> DataFrame:
    """Collect each column's anchors from other spans into ``beyond``, for spans that need them."""
    candidates_sql = ", ".join(
        f"struct(max({_non_null_tick_sql(first)}) AS t0, max_by({last}, {_non_null_tick_sql(first)}) AS v0,"
        f" min({_non_null_tick_sql(first)}) AS t1, min_by({first}, {_non_null_tick_sql(first)}) AS v1)"
        for first, last in endpoint_cols.values()
    )
    window_sql = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join([*pool, 'place'])} ORDER BY span)"
    )
    anchor_exprs = [
        f"{func}(offer.{field}) {window_sql} AS {field}"
        for field, func in _ANCHOR_FUNCTIONS.items()
    ]
    return (
        partitioned.groupBy(*pool, "span")
        .agg(
            F.bool_or(needs_estimate).alias("is_needed"),
            F.expr(f"array({candidates_sql}) AS offers"),
        )
        .selectExpr(*pool, "span", "is_needed", "posexplode(offers) AS (place, offer)")
        .selectExpr(*pool, "span", "is_needed", "place", *anchor_exprs)
        .filter("is_needed")
        .groupBy(*pool, "span")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, {', '.join(_ANCHOR_FUNCTIONS)}))) AS beyond"
            )
        )
    )


def _non_null_tick_sql(column: str) -> str:
    return f"if({column} IS NULL, NULL, tick)"
