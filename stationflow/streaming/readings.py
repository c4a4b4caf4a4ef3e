"""Incremental aggregations over streaming readings. Late rows update the affected aggregates."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stationflow.functions.clock import HOUR, interval_literal
from stationflow.functions.metrics import percent
from stationflow.functions.values import count_true
from stationflow.operators.anomalies import DAYTIME_DROPOUT, FixedHoursRule
from stationflow.operators.fusion import impute
from stationflow.operators.reshape import union_all
from stationflow.schemas import SENSOR_TO_SATELLITE_COLUMN, KEY, SENSORS
from stationflow.sources.tables import Workspace
from stationflow.streaming.sinks import MIN_BUCKETS, aggregate_incrementally

DAILY_NULLS = "daily_nulls"
ANOMALY_EPISODES = "anomaly_episodes"
IMPUTED_HOURS = "imputed_hours"


def monitor_nulls(
    ground_df: DataFrame, workspace: Workspace, buckets: int = MIN_BUCKETS
) -> DataStreamWriter:
    """Maintain the daily percentage of null sensor values for each station."""
    cell_counts_df = ground_df.filter(F.isnotnull("ts")).select(
        "station",
        F.col("ts").cast("date").alias("obs_date"),
        F.lit(len(SENSORS)).alias("total_cells"),
        count_true(map(F.isnull, SENSORS)).alias("null_cells"),
        F.col("loaded_at").alias("last_loaded_at"),
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("station", "obs_date").agg(
            F.sum("total_cells").alias("total_cells"),
            F.sum("null_cells").alias("null_cells"),
            percent(F.sum("null_cells"), F.sum("total_cells")).alias("null_pct"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    return aggregate_incrementally(
        cell_counts_df, workspace, DAILY_NULLS, "obs_date", aggregate_daily, buckets
    )


def track_episodes(
    satellite_df: DataFrame,
    workspace: Workspace,
    buckets: int = MIN_BUCKETS,
    rule: FixedHoursRule = DAYTIME_DROPOUT,
    max_gap: timedelta = HOUR,
) -> DataStreamWriter:
    """Keep a table of episodes: a day's anomalies that follow each other within ``max_pause``.

    A new anomaly is an episode of one, which is merged with the stored ones that it touches.
    """
    new_episodes_df = satellite_df.filter(rule.matches()).selectExpr(
        "station",
        "ts AS first_ts",
        "ts AS last_ts",
        "1 AS n_anomalies",
        "ghi AS min_ghi",
    )
    agg_exprs = [
        F.max("last_ts").alias("last_ts"),
        F.sum("n_anomalies").alias("n_anomalies"),
        F.min("min_ghi").alias("min_ghi"),
    ]
    day_window = Window.partitionBy("station", "day").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def merge_episodes(episodes_df: DataFrame) -> DataFrame:
        return (
            episodes_df.groupBy("station", "first_ts")
            .agg(*agg_exprs)
            .withColumn("day", F.col("first_ts").cast("date"))
            .withColumn(
                "follows_pause",
                F.col("first_ts") > max_previous_end + interval_literal(max_gap),
            )
            .withColumn("episode", F.count_if("follows_pause").over(day_window))
            .groupBy("station", "day", "episode")
            .agg(F.min("first_ts").alias("first_ts"), *agg_exprs)
            .drop("day", "episode")
        )

    return aggregate_incrementally(
        new_episodes_df,
        workspace,
        ANOMALY_EPISODES,
        "first_ts",
        merge_episodes,
        buckets,
    )


def impute_hours(
    ground_df: DataFrame,
    satellite_df: DataFrame,
    workspace: Workspace,
    buckets: int = MIN_BUCKETS,
) -> DataStreamWriter:
    """Maintain a table of station-hours with null sensor values imputed from satellite data.

    Either source may arrive first. Rows where ``has_ground`` is not true hold only satellite
    values, because the matching ground reading has not arrived yet.
    """
    value_columns = [*SENSORS, *SENSOR_TO_SATELLITE_COLUMN.values()]
    combined_df = union_all(
        [ground_df.withColumn("has_ground", F.lit(True)), satellite_df]
    )
    n_imputed = count_true(
        F.isnull(sensor) & F.isnotnull(satellite_column)
        for sensor, satellite_column in SENSOR_TO_SATELLITE_COLUMN.items()
    )

    def aggregate_and_impute(df: DataFrame) -> DataFrame:
        means_df = merge_partial_aggregates(
            df, value_columns, "bool_or(has_ground) AS has_ground", keys=[*KEY, "part"]
        )
        return impute(means_df.withColumn("n_imputed", n_imputed)).drop(
            *SENSOR_TO_SATELLITE_COLUMN.values()
        )

    partials_df = to_partial_aggregates(combined_df, value_columns, "has_ground")
    return aggregate_incrementally(
        partials_df,
        workspace,
        IMPUTED_HOURS,
        "ts",
        aggregate_and_impute,
        buckets,
        in_parts=True,
    )


def to_partial_aggregates(
    readings_df: DataFrame, columns: Iterable[str], *passthrough_columns: str
) -> DataFrame:
    """Convert each timestamped reading to a sum and count per column, for incremental means."""
    expr_pairs = [
        (f"{c} AS {c}_sum", f"if({c} IS NULL, 0L, 1L) AS {c}_count") for c in columns
    ]
    timestamped_df = readings_df.filter(F.isnotnull("ts"))
    return timestamped_df.selectExpr(
        *KEY, *passthrough_columns, *(expr for pair in expr_pairs for expr in pair)
    )


def merge_partial_aggregates(
    df: DataFrame, columns: Iterable[str], *extra_exprs: str, keys: Sequence[str] = KEY
) -> DataFrame:
    """Merge the output of :func:`to_partial_aggregates` by ``keys`` and add each column's mean."""
    agg_exprs = list(extra_exprs)
    for name in columns:
        agg_exprs += [
            f"sum({name}_sum) AS {name}_sum",
            f"sum({name}_count) AS {name}_count",
            f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}",
        ]
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))
