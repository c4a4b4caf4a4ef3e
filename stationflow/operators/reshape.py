"""DataFrame reshaping helpers for aggregating by key and unpivoting columns."""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import BUCKET_DURATION, time_bucket_index, ticks
from stationflow.schemas import KEY


def average_by_key(
    df: DataFrame,
    columns: Iterable[str],
    *extra_aggs: Column,
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Return one row per key with any ``extra_aggs`` and the mean of each column.

    Means ignore nulls and include duplicates. Rows with a null in any key column are dropped.
    """
    mean_exprs = [F.expr(f"avg(`{name}`) AS `{name}`") for name in columns]
    return drop_null_rows(df, keys).groupBy(*keys).agg(*extra_aggs, *mean_exprs)


def average_in_spans(
    df: DataFrame,
    columns: Iterable[str],
    *extra_aggs: Column,
    keys: Sequence[str] = KEY,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """Apply :func:`average_by_key` within station and span partitions to preserve time locality.

    ``keys`` must include station and timestamp. Duplicates are rare, so partial aggregation before
    the shuffle only widens the rows, and scattered timestamps compress poorly and are slow to
    re-sort. A later join on the keys triggers another shuffle.
    """
    group_keys = [*keys, *span_key(span)]
    return average_by_key(
        repartition_by_span(df, span), columns, *extra_aggs, keys=group_keys
    ).drop("span")


def average_and_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Average two DataFrames by station and timestamp, keeping only the keys present in both.

    Uses a union within span partitions, since a join on the keys would lose time locality.
    """
    tagged_dfs = [
        repartition_by_span(df).withColumn("side", F.lit(i))
        for i, df in enumerate((left_df, right_df))
    ]
    columns = [
        name for df in (left_df, right_df) for name in df.columns if name not in KEY
    ]
    is_shared = (F.min("side") < F.max("side")).alias("is_shared")
    means = average_by_key(
        union_all(tagged_dfs), columns, is_shared, keys=[*KEY, "span"]
    )
    return means.filter("is_shared").select(*KEY, *columns)


def repartition_by_span(
    df: DataFrame, span: timedelta | None = BUCKET_DURATION
) -> DataFrame:
    """Apply :func:`with_span` and repartition by station and span.

    If ``span`` is None, return ``df`` unchanged.
    """
    return df if span is None else with_span(df, span).repartition("station", "span")


def span_key(span: timedelta | None) -> list[str]:
    """Return the column added by :func:`repartition_by_span`, if any, as a list."""
    return [] if span is None else ["span"]


def with_span(df: DataFrame, span: timedelta = BUCKET_DURATION) -> DataFrame:
    """Add a ``span`` column with each row's time bucket index."""
    return df.withColumn("span", time_bucket_index(ticks(F.col("ts")), span))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    ``dropna`` builds a single predicate over all the columns, which is never pushed down to the
    scan and, above a wide projection, can cost the optimizer exponential time and memory.
    """
    return (
        df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_groups(
    df: DataFrame,
    label_column: str,
    values: Iterable[str | int],
    keep: Iterable[str | Column],
    **column_builders: Callable[..., Column],
) -> DataFrame:
    """Unpivot several groups of columns at once.

    Each input row produces one row per entry of ``values``, which is stored in ``label_column``.
    Each of ``column_builders`` maps that entry to the expression for an output column.
    """
    structs = [
        F.struct(
            F.lit(value).alias(label_column),
            *(build(value).alias(name) for name, build in column_builders.items()),
        )
        for value in values
    ]
    return df.select(*keep, F.inline(F.array(*structs)))
