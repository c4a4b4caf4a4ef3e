"""Partitioning that co-locates all rows of a pool and timestamp, regardless of pool size.

Rows partitioned by pool and time span can be aggregated by timestamp, interpolated and joined to
the result without another shuffle. Spans too large for one task are split into shorter ones.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import (
    BUCKET_DURATION,
    time_bucket_index,
    ticks,
    duration_to_ticks,
)
from stationflow.operators.reshape import union_all
from stationflow.sources.storage import materialize

MAX_ROWS_PER_SPAN = 250_000


class PoolPartitioner:
    """A partitioner with time spans sized to ``df``. Only the few oversized spans are broadcast."""

    def __init__(
        self, df: DataFrame, pool_keys: Sequence[str], span: timedelta = BUCKET_DURATION
    ) -> None:
        self._pool = list(pool_keys)
        self._length = duration_to_ticks(span)
        self._start = time_bucket_index(ticks(F.col("ts")), span) * self._length
        counts = df.groupBy(*pool_keys, self._start.alias("span")).count()
        subspan_length = F.ceil(
            self._length / F.ceil(F.col("count") / MAX_ROWS_PER_SPAN)
        ).alias("cut")
        oversized_spans = counts.filter(F.col("count") > MAX_ROWS_PER_SPAN).select(
            *pool_keys, "span", subspan_length
        )
        self._crowded = F.broadcast(materialize(oversized_spans, "crowded"))

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``span``, the start tick of each row's span, and repartition by pool and span."""
        partition_keys = [*self._pool, "span"]
        span_start = F.col("span")
        subspan_index = F.call_function(
            "div", ticks(F.col("ts")) - span_start, F.col("cut")
        )
        subspan_start = span_start + F.zeroifnull(F.col("cut") * subspan_index)
        joined_df = df.withColumn("span", self._start).join(
            self._crowded, partition_keys, "left"
        )
        return joined_df.select(*df.columns, subspan_start.alias("span")).repartition(
            *partition_keys
        )


def join_timeline(
    df: DataFrame, timeline: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``timeline`` to ``df`` on pool and timestamp.

    Both must be partitioned into the same spans. A union and a single window pass avoid the
    shuffle that a regular join would trigger.
    """
    partition_keys = [*pool_keys, "span"]
    value_columns = timeline.drop(*partition_keys, "ts").columns
    timeline_structs = timeline.select(
        *partition_keys, "ts", F.struct("ts", *value_columns).alias("offer")
    )
    window_sql = f"PARTITION BY {', '.join(partition_keys)} ORDER BY ts, offer IS NULL"
    return (
        union_all([df, timeline_structs])
        .selectExpr("*", f"lag(offer) IGNORE NULLS OVER ({window_sql}) AS met")
        .filter("offer IS NULL")
        .selectExpr(
            *df.columns,
            *(f"if(met.ts = ts, met.{c}, NULL) AS {c}" for c in value_columns),
        )
    )
