"""Read corpus tables from a data directory and define the 20% holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.sources import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, raising an error with the table name if it is missing."""
    path = storage.join(data_dir, f"{name}.parquet")
    storage.require_path(spark, path, f"the table '{name}'")
    return spark.read.parquet(path)


def is_held_out() -> Column:
    """Flag rows held out for evaluation, based on a hash of ``doc_id``. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
