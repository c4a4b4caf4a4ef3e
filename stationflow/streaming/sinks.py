"""Exactly-once sinks for micro-batches, which Spark may replay after a restart."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stationflow.functions.clock import month_start
from stationflow.operators.lookup import Lookup
from stationflow.sources.monthly import MonthlyTable
from stationflow.sources.storage import scratch_scope
from stationflow.sources.tables import Workspace

# Minimum average stations and readings per partition, subject to the bucket count limits. Each
# partition is a directory, and a smaller one takes longer to create and list than to write.
_STATIONS_PER_BUCKET = 16
_READINGS_PER_PART = 100_000
MIN_BUCKETS, MAX_BUCKETS = 4, 1024


def estimate_bucket_count(
    readings_df: DataFrame, row_time: Column | None = None
) -> int:
    """Estimate a station bucket count that limits write amplification from late rows.

    Monthly row volume is also considered, since many stations may report only briefly. For an
    aggregate table with one row per station and ``row_time``, the aggregated row count is used.
    """
    distinct_counts = map(
        F.approx_count_distinct, ("station", month_start(F.col("ts")))
    )
    row_count_expr = F.count("ts")
    if row_time is not None:
        row_count_expr = F.approx_count_distinct(F.xxhash64("station", row_time))
    n_rows, n_stations, n_months = readings_df.agg(
        row_count_expr, *distinct_counts
    ).first()
    buckets_by_volume = n_rows // (max(n_months, 1) * _READINGS_PER_PART)
    return max(
        min(n_stations // _STATIONS_PER_BUCKET, buckets_by_volume, MAX_BUCKETS),
        MIN_BUCKETS,
    )


def create_checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Create a stream writer that resumes from the checkpoint for the table ``name``."""
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.path("checkpoints", name)
    )


def is_new_batch(table: MonthlyTable, batch_id: int) -> bool:
    """Return whether a batch is not yet applied. Tables commit the last batch ID with the data."""
    last_batch_id = table.progress
    if last_batch_id is not None and batch_id < last_batch_id:
        raise RuntimeError(
            f"The checkpoint is at batch {batch_id}, but its table at {last_batch_id}"
        )
    return last_batch_id is None or batch_id > last_batch_id


def aggregate_incrementally(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    time_column: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    buckets: int,
    in_parts: bool = False,
) -> DataStreamWriter:
    """Maintain the table ``name`` as the result of ``aggregate_fn`` over all rows received.

    ``aggregate_fn`` must accept its own output unioned with new stream rows, and must aggregate
    each station independently. Stations without new rows are carried over unchanged.

    Set ``in_parts`` when aggregation barely reduces the row count, so rows are shuffled only once.
    ``aggregate_fn`` then receives all rows of the affected partitions and must also group by ``part``.
    """
    table = workspace.monthly(name, time_column, buckets)

    def merge_batch(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        if in_parts:
            return aggregate_fn(
                table.deal(existing_df.select(batch_df.columns).unionByName(batch_df))
            )
        if not table.revision:
            return aggregate_fn(batch_df)
        batch_stations_df = (
            batch_df.select("station").distinct().withColumn("is_touched", F.lit(True))
        )
        flagged_df = Lookup(batch_stations_df).attach(existing_df, "left")
        updated_df = aggregate_fn(
            flagged_df.filter("is_touched")
            .select(batch_df.columns)
            .unionByName(batch_df)
        )
        return updated_df.unionByName(
            flagged_df.filter("is_touched IS NULL").drop("is_touched")
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.merge(batch_df, merge_batch, progress=batch_id)

    return create_checkpointed_writer(stream_df, workspace, name).foreachBatch(
        process_batch
    )
