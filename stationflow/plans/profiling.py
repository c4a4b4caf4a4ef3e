"""Jobs that profile files and tables before downstream processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import names
from stationflow.functions.metrics import percent
from stationflow.operators import profiles
from stationflow.operators.ordering import first_rows
from stationflow.operators.reshape import union_all
from stationflow.plans.preparation import load_or_build_features
from stationflow.schemas import COORDINATES, IRRADIANCE, KEY, SENSORS
from stationflow.sources import ground, inputs
from stationflow.sources.lines import file_headers
from stationflow.sources.storage import MissingInputError, materialize
from stationflow.sources.tables import Workspace

_ARCHIVES = {
    "ground_readings": inputs.ground_readings,
    "satellite_readings": inputs.satellite_readings,
}


def profile_station_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the null rate of each ground CSV file, whether or not it is in the manifest.

    Only rows with a valid timestamp are counted. Files without a header are reported and skipped.
    """
    cell_counts = _count_cells_per_file(spark, data_dir)
    unreadable = cell_counts.filter("NOT has_header").select("file_name")
    Workspace.at(spark, output_dir).report_problems(
        "unreadable_ground_files", unreadable
    )
    stem = names.file_stem(F.col("file_name")).alias("file_stem")
    readable = cell_counts.filter("has_header")
    return readable.select("file_name", stem, "total_cells", "null_cells", _null_pct())


def profile_column_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count nulls per column for each ground file in the manifest, ranked by descending count.

    Manifest files that are missing, unreadable or empty are reported and skipped.
    """
    workspace = Workspace.at(spark, output_dir)
    manifest = inputs.ground_manifest(spark, data_dir).distinct()
    files = inputs.read_listed_ground_files(spark, data_dir)
    null_counts = profiles.count_missing_by_column(
        files.join(manifest, "file_name", "left_semi")
    )
    profile = workspace.write("reports/column_nulls", null_counts)

    unprofiled = manifest.join(profile, "file_name", "left_anti")
    headers = file_headers(
        files.join(unprofiled, "file_name", "left_semi"), ground.FORMAT
    )
    skip_reasons = headers.selectExpr(
        "file_name", "if(header IS NULL, 'unreadable', 'empty') AS status"
    )
    skipped_files = unprofiled.join(skip_reasons, "file_name", "left").fillna(
        "absent", ["status"]
    )
    workspace.report_problems("unprofiled_ground_files", skipped_files)
    return profile


def best_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Select the known stations with the lowest null rates and write a manifest of their files.

    The manifest is written as ``ground_manifest.parquet``, ready to copy into a data directory.
    """
    files = (
        _count_cells_per_file(spark, data_dir)
        .filter("has_header")
        .withColumn("station", names.station_code(F.col("file_name")))
        .join(inputs.read_stations(spark, data_dir), "station", "left_semi")
    )
    null_rates = (
        files.groupBy("station")
        .agg(*(F.sum(name).alias(name) for name in ("total_cells", "null_cells")))
        .filter("total_cells > 0")
        .select("*", _null_pct())
    )
    top_stations = first_rows(
        null_rates, ["null_pct", "station"], count, "station_rank"
    )
    manifest = files.join(top_stations, "station", "left_semi").select("file_name")
    Workspace.at(spark, output_dir).write("ground_manifest.parquet", manifest)
    return top_stations.select(
        "station", "station_rank", "total_cells", "null_cells", "null_pct"
    )


def reconcile_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stations to satellite sites by code, ignoring case, and compare their coordinates."""
    stations = inputs.read_stations(spark, data_dir)
    sites = inputs.satellite_sites(spark, data_dir)
    status = (
        F.when(F.isnull("site"), "ground_only")
        .when(F.isnull("station"), "satellite_only")
        .otherwise("both")
    )
    return stations.join(sites, F.upper("station") == F.upper("site"), "full").select(
        "station",
        "site",
        status.alias("status"),
        *((sites[name] - stations[name]).alias(f"{name}_diff") for name in COORDINATES),
    )


def table_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(_ARCHIVES),
) -> DataFrame:
    """Return each table's row count, with the data type and non-null count of each column.

    Supported tables are ``ground_readings``, ``satellite_readings`` and ``features``.
    """
    tables_by_name = {
        name: _table(spark, data_dir, output_dir, name) for name in tables
    }
    return _profile_tables(tables_by_name, profiles.summarize_columns)


def preview_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 5,
    table: str = "ground_readings",
) -> DataFrame:
    """Return the earliest rows of ``ground_readings``, ``satellite_readings`` or ``features``.

    Ties are broken by station, then by the value columns.
    """
    df = _table(spark, data_dir, output_dir, table).drop(*COORDINATES, "loaded_at")
    return first_rows(df, ["ts", "station", *df.drop(*KEY).columns], count, "row_no")


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw sensor and irradiance values for each station."""
    ground_readings, satellite_readings = inputs.readings(spark, data_dir)
    sensor_quantiles = profiles.sketch_quantiles(ground_readings, SENSORS)
    return sensor_quantiles.unionByName(
        profiles.sketch_quantiles(satellite_readings, IRRADIANCE)
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and (station, timestamp) keys per archive and month.

    The counts indicate the extent of gaps and duplicates.
    """
    archives = {name: reader(spark, data_dir) for name, reader in _ARCHIVES.items()}
    return _profile_tables(archives, profiles.sketch_coverage)


def _count_cells_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    files = ground.csv_files(inputs.ground_files(spark, data_dir))
    return materialize(profiles.count_missing_cells(files), "cells")


def _null_pct() -> Column:
    return percent(F.col("null_cells"), F.col("total_cells")).alias("null_pct")


def _table(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    if name == "features":
        return load_or_build_features(
            Workspace.at(spark, output_dir), output_dir, data_dir
        ).drop("split")
    if name not in _ARCHIVES:
        raise MissingInputError(f"There is no table '{name}'")
    return _ARCHIVES[name](spark, data_dir)


def _profile_tables(
    tables: dict[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
