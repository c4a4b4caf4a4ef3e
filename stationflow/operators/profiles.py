"""Single-pass data profiling for raw ground files and typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.clock import month_start
from stationflow.functions.fields import is_missing
from stationflow.functions.metrics import percent
from stationflow.operators.reshape import unpivot_groups
from stationflow.sources import ground
from stationflow.sources.lines import data_lines, file_headers, split_lines

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_missing_cells(
    files: DataFrame, fields: Sequence[str] = ground.FIELDS[2:]
) -> DataFrame:
    """Return ``has_header`` and the total and missing cell counts for each ground file.

    Only lines with a valid timestamp are counted. By default, every field after the date and hour
    counts as a cell, including the trailing field, which is always empty.
    """
    has_timestamp = ground.line_time().isNotNull()
    missing_count = F.size(F.filter(ground.texts(fields), is_missing))
    return (
        split_lines(files, ground.FORMAT)
        .withColumn("missing", F.when(has_timestamp, missing_count))
        .groupBy("file_name", "has_header")
        .agg(
            (F.count("missing") * len(fields)).alias("total_cells"),
            F.zeroifnull(F.sum("missing")).alias("null_cells"),
        )
    )


def count_missing_by_column(files: DataFrame) -> DataFrame:
    """Count missing values per header column of each ground file with data, ranked descending."""
    headers = file_headers(files, ground.FORMAT)
    header_columns = headers.select(
        "file_name", F.posexplode("header").alias("place", "title")
    )
    field_counts = (
        data_lines(files, ground.FORMAT)
        .select("file_name", F.posexplode("fields").alias("place", "text"))
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~is_missing(F.trim("text"))).alias("values"),
        )
    )
    file_window = Window.partitionBy("file_name")
    fallback_name = F.format_string("Unnamed: %d", "place")
    return (
        header_columns.join(field_counts, ["file_name", "place"], "left")
        .withColumn("n_rows", F.max("lines").over(file_window))
        .filter(F.isnotnull("n_rows"))
        .withColumn("null_count", F.col("n_rows") - F.zeroifnull("values"))
        .select(
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            F.coalesce(F.nullif("title", F.lit("")), fallback_name).alias(
                "column_name"
            ),
            "n_rows",
            "null_count",
            percent(F.col("null_count"), F.col("n_rows")).alias("null_pct"),
            F.rank().over(file_window.orderBy(F.desc("null_count"))).alias("null_rank"),
        )
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of each column."""
    dtypes = dict(df.dtypes)
    counts = df.agg(
        F.count("*").alias("rows"), F.array(*map(F.count, dtypes)).alias("values")
    )
    return unpivot_groups(
        counts,
        "column_name",
        dtypes,
        keep=(),
        data_type=lambda name: F.lit(dtypes[name]),
        n_rows=lambda name: F.col("rows"),
        n_non_null=lambda name: F.col("values")[df.columns.index(name)],
    )


def sketch_quantiles(
    readings: DataFrame, columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles per station and non-empty column, with rank error ``1 / accuracy``."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    sketch_exprs = [
        f"struct(count({name}) AS n, percentile_approx({name}, array({probabilities}), {accuracy}) AS q)"
        f" AS {name}"
        for name in columns
    ]
    quantile_exprs = [f"sketch.q[{i}] AS {name}" for i, name in enumerate(QUANTILES)]
    return (
        readings.groupBy("station")
        .agg(*map(F.expr, sketch_exprs))
        .unpivot("station", list(columns), "column_name", "sketch")
        .filter("sketch.n > 0")
        .selectExpr("station", "column_name", "sketch.n AS n_values", *quantile_exprs)
    )


def sketch_coverage(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Return monthly row counts and approximate distinct station and station-timestamp counts.

    The default ``precision`` has a standard error of 0.8%.
    """
    distinct_keys = {
        "approx_stations": ["station"],
        "approx_station_times": ["station", "ts"],
    }
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*key), precision)).alias(name)
        for name, key in distinct_keys.items()
    ]
    return (
        readings.filter(F.isnotnull("ts"))
        .groupBy(month_start(F.col("ts")).alias("month_start"))
        .agg(F.count("*").alias("n_rows"), *estimates)
    )
