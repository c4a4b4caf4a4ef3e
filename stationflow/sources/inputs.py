"""Read the input tables of a data directory with their declared schemas.

Each input is a Parquet table, ``<name>.parquet``. The two deliveries may instead be folders of raw
files, ``ground_files/`` and ``satellite_files/``, and the three manually maintained reference
tables may be ``<name>.csv``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.values import finite
from stationflow.sources import ground, satellite, storage
from stationflow.sources.folders import FileFilter, read_folder
from stationflow.sources.lines import FileFormat


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of ground stations and their coordinates."""
    return _read_reference_table(spark, data_dir, "stations", schemas.STATIONS)


def satellite_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of satellite sites and their coordinates."""
    return _read_reference_table(
        spark, data_dir, "satellite_sites", schemas.SATELLITE_SITES
    )


def ground_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained manifest of ground files to load."""
    return _read_reference_table(
        spark, data_dir, "ground_manifest", schemas.GROUND_MANIFEST
    )


def ground_files(
    spark: SparkSession, data_dir: str, file_filter: FileFilter = ground.csv_files
) -> DataFrame:
    """Read the ground delivery (:mod:`lines`). Contents of filtered-out files may be skipped."""
    return _read_delivery(
        spark,
        data_dir,
        "ground_files",
        schemas.GROUND_FILES,
        ground.FORMAT,
        file_filter,
    )


def read_listed_ground_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ground delivery, loading the contents of the files in the manifest."""
    manifest = ground_manifest(spark, data_dir)
    return ground_files(
        spark, data_dir, lambda files: files.join(manifest, "file_name", "semi")
    )


def satellite_files(
    spark: SparkSession, data_dir: str, file_filter: FileFilter = satellite.csv_files
) -> DataFrame:
    """Read the satellite delivery (:mod:`lines`). Contents of filtered-out files may be skipped."""
    schema = schemas.SATELLITE_FILES
    file_format = satellite.FORMAT
    return _read_delivery(
        spark, data_dir, "satellite_files", schema, file_format, file_filter
    )


def read_known_site_satellite_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the satellite delivery, loading the contents of CSV files in known sites' folders."""
    sites = satellite_sites(spark, data_dir)
    return satellite_files(
        spark, data_dir, lambda files: satellite.files_of_sites(files, sites)
    )


def ground_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of ground readings."""
    raw_df = _table(spark, data_dir, "ground_readings", schemas.GROUND_READINGS)
    return nullify_non_finite(raw_df, schemas.SENSORS)


def satellite_readings(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> DataFrame:
    """Read the archive of satellite readings, optionally filtered by the predicate ``only``.

    The predicate should test non-missing values: it is applied after non-finite values are nulled,
    and also to the raw values to allow predicate pushdown.
    """
    raw_df = _table(spark, data_dir, "satellite_readings", schemas.SATELLITE_READINGS)
    if only is None:
        return nullify_non_finite(raw_df, schemas.MEASURES)
    return nullify_non_finite(raw_df.filter(only), schemas.MEASURES).filter(only)


def readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ground and satellite archives."""
    return ground_readings(spark, data_dir), satellite_readings(spark, data_dir)


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinity with null on read, so that missing values are always null."""
    return df.withColumns({name: finite(F.col(name)) for name in columns})


def _table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    path = storage.join(data_dir, f"{name}.parquet")
    storage.require_path(spark, path, f"the table '{name}'")
    return spark.read.schema(schema).parquet(path)


def _read_reference_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    path = storage.join(data_dir, f"{name}.csv")
    if storage.exists(spark, path):
        return spark.read.csv(
            path, schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
    return _table(spark, data_dir, name, schema)


def _read_delivery(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    file_format: FileFormat,
    file_filter: FileFilter,
) -> DataFrame:
    if storage.exists(spark, storage.join(data_dir, f"{name}.parquet")):
        return _table(spark, data_dir, name, schema)
    return read_folder(spark, storage.join(data_dir, name), file_format, file_filter)
