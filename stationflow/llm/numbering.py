"""Distributed, consecutive row numbering in a global sort order, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.sources.storage import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 0-based global row number when sorted by ``order_by``.

    The sorted partitions are materialized first, so task retries cannot change the numbering. Only
    one summary row per shuffle partition is collected and broadcast.
    """
    id_columns = {
        "sorted_range": F.spark_partition_id(),
        "sorted_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns), "sorted")
    partition_stats = sorted_df.groupBy("sorted_range").agg(
        F.expr("count(*) n"), F.expr("min(sorted_id) id")
    )
    running_count = F.sum("n").over(Window.orderBy("sorted_range"))
    offsets = partition_stats.select(
        "sorted_range", (running_count - F.expr("n + id")).alias("sorted_shift")
    )
    with_offsets = sorted_df.join(F.broadcast(offsets), "sorted_range")
    return with_offsets.select(
        *df.columns, F.expr("sorted_id + sorted_shift").alias(output_col)
    )


def null_safe_join_key(col_name: str) -> Column:
    """Encode a column as a non-null string join key, so that nulls match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))
