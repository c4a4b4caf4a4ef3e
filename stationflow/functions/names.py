"""Column expressions that extract metadata from source file names and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def station_code(file_name: Column) -> Column:
    """Return the second ``_``-delimited token of a ground-station file name, or null if absent."""
    return F.get(F.split(file_name, "_"), 1)


def file_stem(file_name: Column) -> Column:
    """Return the part of a file name before the first dot."""
    return F.substring_index(file_name, ".", 1)


def is_csv(name: Column, *, any_case: bool = False) -> Column:
    """Check whether a name ends in ``.csv``, ignoring case if ``any_case`` is set."""
    return (F.lower(name) if any_case else name).endswith(".csv")


def parent_folder(path: Column) -> Column:
    """Return the parent directory of a relative path, or null if it has no directory."""
    return F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*\z", ""))


def top_folder(path: Column) -> Column:
    """Return the top-level directory of a relative path, or null if it has no directory."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))
