"""Read a folder of delivered files from any file system that Spark is configured for.

The folder is listed through Hadoop because Spark's readers skip empty and hidden files, and every
file in a delivery must be accounted for. Files are filtered by name, and only the selected ones
are opened. As in Spark's own scans, the driver holds one entry per file.
"""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.lookup import Lookup
from stationflow.operators.reshape import union_all
from stationflow.sources import storage
from stationflow.sources.byte_ranges import normalize_path, read_blocks
from stationflow.sources.lines import FileFormat
from stationflow.sources.tables import create_local_dataframe

# Filters a file listing by name, keeping the files whose contents should be read.
FileFilter = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def read_folder(
    spark: SparkSession,
    folder: str,
    file_format: FileFormat,
    file_filter: FileFilter | None = None,
) -> DataFrame:
    """Read a folder's files as blocks (:mod:`lines`), with their relative name and ``arrived_at``.

    A file that ``file_filter`` excludes, or that cannot be read or decoded, yields a single block
    with a null header.
    """
    listing = _list_files(spark, folder, file_format)
    return _read_files(
        folder, listing, file_filter(listing) if file_filter else listing, file_format
    )


@storage.scratch_scope()
def collect_arrivals(
    spark: SparkSession, folder: str, file_format: FileFormat, inbox: str
) -> None:
    """Append the blocks of the folder's new files to the ``inbox`` table for a stream to consume.

    Call this whenever files may have landed. Each file name is ingested once, even across restarts.
    """
    new_files = _list_files(spark, folder, file_format)
    name_column = file_format.name_column
    if storage.exists(spark, inbox):
        ingested = (
            spark.read.schema(file_format.block_schema)
            .parquet(inbox)
            .filter("is_first")
        )
        new_files = storage.materialize(
            new_files.join(ingested, name_column, "left_anti"), "arrivals"
        )
    blocks = _read_files(folder, new_files, new_files, file_format)
    blocks.write.mode("append").parquet(inbox)


def _list_files(spark: SparkSession, folder: str, file_format: FileFormat) -> DataFrame:
    storage.require_path(spark, folder, "the delivery folder")
    files = storage.list_files(spark, folder, recursive=file_format.has_subfolders)
    return create_local_dataframe(
        spark, files, f"{file_format.name_column} string, arrived_at timestamp_ntz"
    )


def _read_files(
    folder: str, listing: DataFrame, selected: DataFrame, file_format: FileFormat
) -> DataFrame:
    spark = listing.sparkSession
    name_column = file_format.name_column
    blocks = create_local_dataframe(spark, [], file_format.block_schema)
    if paths := _readable_paths(
        spark, folder, [name for (name,) in selected.select(name_column).collect()]
    ):
        paths_df = create_local_dataframe(
            spark, paths.items(), f"{name_column} string, path string"
        )
        files = paths_df.withColumn("path", normalize_path(F.col("path"))).join(
            listing, name_column
        )
        raw_blocks = read_blocks(spark, list(paths.values()), file_format)
        blocks = Lookup(files, ["path"]).attach(raw_blocks).select(blocks.columns)
    unread_files = listing.join(blocks.filter("is_first"), name_column, "left_anti")
    return union_all([blocks, unread_files.withColumn("is_first", F.lit(True))])


def _readable_paths(
    spark: SparkSession, folder: str, names: list[str]
) -> dict[str, str]:
    """Map file names to paths that Spark can read, copying hidden files to a scratch directory."""
    root = storage.qualify_path(spark, folder)
    # Hadoop cannot open names containing a colon, so skip them; they are reported as unreadable.
    paths = {name: storage.join(root, name) for name in names if ":" not in name}
    if hidden := [name for name in paths if _is_hidden(posixpath.basename(name))]:
        log.warning(
            "Copying %d files with names that Spark hides, as %s",
            len(hidden),
            hidden[0],
        )
        scratch_dir = storage.create_scratch_dir(spark, "unhidden")
        for index, name in enumerate(hidden):
            paths[name] = storage.copy_file(
                spark, paths[name], storage.join(scratch_dir, str(index))
            )
    return paths


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")
