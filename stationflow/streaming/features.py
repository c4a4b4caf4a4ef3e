"""Incrementally update lag and rolling features. A late reading shifts the lags of later rows.

A small auxiliary table stores row counts per station and month. Each batch uses it to find the
months to recompute because their lookback includes new readings, and the earlier months needed as
history for those, regardless of how many empty months lie in between.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stationflow.functions.clock import month_start
from stationflow.operators.features import HISTORY, add_row_history
from stationflow.operators.lookup import Lookup
from stationflow.operators.reshape import repartition_by_span
from stationflow.schemas import KEY
from stationflow.sources.monthly import MonthlyTable
from stationflow.sources.storage import scratch_scope
from stationflow.sources.tables import Workspace
from stationflow.streaming.readings import (
    merge_partial_aggregates,
    to_partial_aggregates,
)
from stationflow.streaming.sinks import (
    MIN_BUCKETS,
    create_checkpointed_writer,
    is_new_batch,
)

WEATHER_FEATURES = "weather_features"
WEATHER = ("air_temp", "humidity", "pressure")
WEATHER_HISTORY = HISTORY.only(WEATHER)

_STATION_MONTH_KEY = ["station", "month_start"]


def maintain_weather_features(
    ground_df: DataFrame, workspace: Workspace, buckets: int = MIN_BUCKETS
) -> DataStreamWriter:
    """Maintain a table of station-hour weather means with row-based lag and rolling features."""
    table = workspace.monthly(WEATHER_FEATURES, "ts", buckets)
    counts_table = workspace.monthly(
        f"{WEATHER_FEATURES}_sizes", "year_start", table.buckets
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = table.parts_of(batch_df)
        if not table.revision:
            table.replace(_with_history(batch_df), progress=batch_id)
        elif is_new_batch(table, batch_id):
            _update_features(
                table,
                counts_table.read(counts_table.parts_in_buckets_of(partitions)),
                batch_df,
                batch_id,
            )
        if is_new_batch(counts_table, batch_id):
            counts_df = (
                _with_month_start(table.read(partitions))
                .groupBy(_STATION_MONTH_KEY)
                .count()
            )
            counts_with_year_df = counts_df.withColumn(
                "year_start", F.trunc("month_start", "year")
            )
            counts_table.merge(counts_with_year_df, _upsert_counts, batch_id)

    return create_checkpointed_writer(
        to_partial_aggregates(ground_df, WEATHER), workspace, WEATHER_FEATURES
    ).foreachBatch(process_batch)


def _update_features(
    table: MonthlyTable, counts_df: DataFrame, batch_df: DataFrame, batch_id: int
) -> None:
    batch_months_df = _with_month_start(batch_df).select(_STATION_MONTH_KEY).distinct()
    month_lookup = Lookup(
        _find_months_to_read(counts_df, batch_months_df), _STATION_MONTH_KEY
    )
    revised_months_df = month_lookup.table.filter("is_revised")
    read_partitions, write_partitions = (
        table.parts_of(months_df, "month_start")
        for months_df in (month_lookup.table, revised_months_df)
    )

    history_df = month_lookup.attach(_with_month_start(table.read(read_partitions)))
    recomputed_df = _with_history(
        history_df.select(batch_df.columns).unionByName(batch_df)
    )
    updated_df = month_lookup.attach(_with_month_start(recomputed_df)).filter(
        "is_revised"
    )
    unchanged_df = month_lookup.attach(
        _with_month_start(table.read(write_partitions)), "left"
    ).filter("is_revised IS NOT TRUE")
    table.replace(
        updated_df.unionByName(unchanged_df).select(recomputed_df.columns),
        write_partitions,
        batch_id,
    )


def _find_months_to_read(counts_df: DataFrame, batch_months_df: DataFrame) -> DataFrame:
    """Return the station-months a batch must read; ``is_revised`` flags those that may change."""
    lookback_rows = WEATHER_HISTORY.reach
    asc_window = Window.partitionBy("station").orderBy("month_start")
    desc_window = Window.partitionBy("station").orderBy(F.desc("month_start"))
    end_offset = F.col("rows_through")
    start_offset = end_offset - F.col("count")
    last_changed_end = F.max(F.when(F.col("is_touched"), end_offset)).over(asc_window)
    next_revised_start = F.min(F.when(F.col("is_revised"), start_offset)).over(
        desc_window
    )
    return (
        counts_df.join(
            batch_months_df.withColumn("is_touched", F.lit(True)),
            _STATION_MONTH_KEY,
            "full",
        )
        .fillna(0, ["count"])
        .withColumn("rows_through", F.sum("count").over(asc_window))
        .withColumn("is_revised", start_offset - last_changed_end < lookback_rows)
        .withColumn("is_needed", next_revised_start - end_offset < lookback_rows)
        .filter("is_needed")
        .select(*_STATION_MONTH_KEY, "is_revised")
    )


def _with_month_start(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", month_start(F.col("ts")))


def _with_history(df: DataFrame) -> DataFrame:
    hourly_df = merge_partial_aggregates(
        repartition_by_span(df), WEATHER, keys=[*KEY, "span"]
    )
    return add_row_history(hourly_df, WEATHER_HISTORY).drop("span")


def _upsert_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    return stored.join(counts, _STATION_MONTH_KEY, "left_anti").unionByName(counts)
