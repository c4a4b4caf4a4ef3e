"""Read and write result tables and reports."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.sources import storage
from stationflow.sources.monthly import MonthlyTable

log = logging.getLogger(__name__)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(spark_schema))
    )
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array), spark_schema)


@dataclass(frozen=True)
class Workspace:
    """The output directory holding tables, reports and models for users and downstream jobs."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None = None) -> "Workspace":
        """Return the workspace at ``output_dir``, or a temporary one deleted on application exit."""
        return cls(spark, output_dir or storage.create_scratch_dir(spark, "output"))

    def path(self, *names: str) -> str:
        """Return a path under the workspace root."""
        return storage.join(self.root, *names)

    def has(self, name: str) -> bool:
        """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
        return storage.exists(self.spark, self.path(name, "_SUCCESS"))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, raising ``MissingInputError`` with its name if it does not exist."""
        storage.require_path(self.spark, self.path(name), f"the table '{name}'")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def describe(self, name: str, **metadata) -> None:
        """Save provenance metadata for a newly written table or model, marking it as complete."""
        storage.publish_note(
            self.spark, self.path(name, "_description"), json.dumps(metadata)
        )

    def description(self, name: str, label: str) -> dict:
        """Read the metadata saved by :meth:`describe`, or raise an error naming ``label``."""
        storage.require_path(self.spark, self.path(name), label)
        storage.require_path(
            self.spark, self.path(name, "_description"), f"a finished copy of {label}"
        )
        return json.loads(
            storage.read_text(self.spark, self.path(name, "_description"))
        )

    def journal(self, name: str) -> storage.Journal:
        """Return an append-only decision log, which may not exist yet."""
        return storage.Journal(self.spark, self.path(name))

    def monthly(
        self, name: str, time_column: str = "ts", buckets: int = 1
    ) -> MonthlyTable:
        """Return a table that supports partition-level updates. It may not exist yet."""
        return MonthlyTable(self.spark, self.path(name), time_column, buckets)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, df.schema).selectExpr(
            *(f"`{column}`" for column in df.columns)
        )

    def write_in_time_order(
        self, name: str, df: DataFrame, columns: Sequence[str], tie_breaker: Column
    ) -> DataFrame:
        """Write ``columns`` globally sorted by ``ts`` and station, in file name order.

        Null timestamps sort last. ``tie_breaker`` spreads a skewed station and timestamp key
        across multiple files; it must be deterministic across task retries.
        """
        sort_keys = [F.col("ts").asc_nulls_last(), F.col("station")]
        partitioned_df = df.repartitionByRange(*sort_keys, tie_breaker).select(*columns)
        return self.write(name, partitioned_df.sortWithinPartitions(*sort_keys))

    def report_figures(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write and log a metrics report with a small, fixed number of rows."""
        report_df = self.write(f"reports/{name}", metrics_df)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.collect():
                log.info(
                    "%s: %s",
                    name,
                    ", ".join(f"{k}={v}" for k, v in row.asDict().items()),
                )
        return report_df

    def report_problems(self, name: str, problems_df: DataFrame) -> DataFrame:
        """Write a problem report of any size and log a warning if it is not empty."""
        report_df = self.write(f"reports/{name}", problems_df)
        if count := report_df.count():
            log.warning("%s: %d, listed in %s", name, count, self.path("reports", name))
        return report_df
