"""Skew-aware joins against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.sources.storage import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32 << 20

# Hot key limit for tables that grow with the data: roughly the partition count of a large job.
BUSIEST_KEYS = 20_000


class Lookup:
    """A narrow table with one row per key, materialized and sized once for reuse across joins.

    A table within the row and text size limits is broadcast in full. Otherwise, only the entries
    for hot keys are broadcast, which avoids a skewed shuffle. Other keys use a regular join.

    If the table was aggregated from the DataFrame it will be joined to, ``counted_in`` can name a
    column with each key's row count. This avoids a recount; the column is excluded from the output.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str] = ("station",),
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
        counted_in: str | None = None,
    ) -> None:
        stored_df = materialize(table, "lookup")
        self._keys = list(keys)
        self.table = stored_df.drop(counted_in) if counted_in else stored_df
        self._counts = (
            stored_df.selectExpr(*keys, f"{counted_in} AS count")
            if counted_in
            else None
        )

        text_columns = (
            name for name, dtype in stored_df.dtypes if dtype in ("string", "binary")
        )
        row_bytes = sum(
            (F.zeroifnull(F.octet_length(f"`{name}`")) for name in text_columns),
            F.lit(0),
        )
        n_rows, n_bytes, max_row_bytes = stored_df.agg(
            F.count("*"), F.sum(row_bytes), F.max(row_bytes)
        ).first()
        self._is_small = (
            n_rows <= max_broadcast_rows and (n_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES
        )
        self._most_busy_keys = min(
            max_broadcast_rows, MAX_BROADCAST_TEXT_BYTES / (max_row_bytes or 1)
        )

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns to ``df`` using an ``inner`` or ``left`` join."""
        keys, counts = self._keys, self._counts
        if self._is_small:
            return df.join(F.broadcast(self.table), keys, how)

        if counts is None:
            counts = materialize(df.groupBy(keys).count(), "counts")
        (total_rows,) = counts.agg(F.zeroifnull(F.sum("count"))).first()
        # This threshold guarantees that the number of hot keys stays below the broadcast limit.
        hot_keys = F.broadcast(
            counts.filter(F.col("count") > total_rows / self._most_busy_keys)
        )
        hot_df, remaining_df = (
            df.join(hot_keys, keys, join_type)
            for join_type in ("left_semi", "left_anti")
        )
        hot_joined_df = hot_df.join(
            F.broadcast(self.table.join(hot_keys, keys, "left_semi")), keys, how
        )
        return hot_joined_df.unionByName(remaining_df.join(self.table, keys, how))
