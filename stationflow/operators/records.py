"""Partitioning by station alone when a station's time series fits in one task.

Partitioning by time span costs a shuffle and a second pass for every step that reads across a span
boundary. An unsplit series has no boundaries, so any number of steps can share one shuffle.
Operators process unsplit series when ``span`` is None.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import BUCKET_DURATION
from stationflow.operators.reshape import union_all, drop_null_rows
from stationflow.schemas import KEY

ROWS_PER_TASK = 500_000


def apply_per_station(
    transform: Callable[..., DataFrame], *sources: DataFrame
) -> DataFrame:
    """Apply ``transform(*sources, span)``, which must process each station independently.

    Stations that fit in one task are partitioned by station and processed without a ``span``.
    Oversized stations get a ``span`` so that they are split across tasks. Rows with a null station
    or timestamp are dropped.
    """
    sources, station = [drop_null_rows(source, KEY) for source in sources], F.col(
        "station"
    )
    counts = (
        union_all(source.select(station) for source in sources).groupBy(station).count()
    )
    # Group all small stations under null, so the driver collects no more rows than there are tasks.
    oversized_station = F.when(F.col("count") > ROWS_PER_TASK, station)
    oversized_counts = dict(counts.groupBy(oversized_station).sum("count").collect())
    n_unsplit_rows = oversized_counts.pop(None, 1)
    is_oversized = station.isin(sorted(oversized_counts))

    n_cores = counts.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_unsplit_rows / ROWS_PER_TASK / n_cores)
    unsplit_df = transform(
        *(
            df.filter(~is_oversized).repartition(n_partitions, station)
            for df in sources
        ),
        None,
    )
    if not oversized_counts:
        return unsplit_df
    return unsplit_df.unionByName(
        transform(*(df.filter(is_oversized) for df in sources), BUCKET_DURATION)
    )


def choose_partition_span(readings: DataFrame) -> timedelta | None:
    """Return the partition span, or None if each station's distinct timestamps fit in one task."""
    timestamp_counts = readings.groupBy("station").agg(
        F.approx_count_distinct("ts").alias("n_times")
    )
    return (
        None
        if timestamp_counts.filter(F.col("n_times") > ROWS_PER_TASK).isEmpty()
        else BUCKET_DURATION
    )
