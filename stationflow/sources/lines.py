"""Split delivered files into numbered lines and fields.

Spark's CSV reader cannot skip a preamble, number lines or resolve columns from each file's own
header, and the deliveries need all three.

A delivery is a DataFrame of either each file's full ``file_text`` or, when read from a folder,
*blocks*. A ``block`` holds consecutive lines after the header, beginning at line ``start``, and
comes with the trimmed column names in ``header``. Every file, even an empty one, has exactly one
block marked ``is_first``. Its header is null if the header line is missing or blank.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.fields import to_numbers

LINES_PER_BLOCK = 2000

_LINE_END = "\r?\n"


@dataclass(frozen=True)
class FileFormat:
    """Folder layout and delimited text format of one supplier's delivery."""

    name_column: str
    encoding: str
    separator: str
    header_line: int
    has_subfolders: bool

    @property
    def block_schema(self) -> str:
        """The DDL schema of a delivery split into blocks."""
        return f"""{self.name_column} string, arrived_at timestamp_ntz, header array<string>,
            is_first boolean, start long, block array<string>"""


def parse_header(line: Column, file_format: FileFormat) -> Column:
    """Split a header line into trimmed column names; null if the line is missing or blank."""
    return F.transform(
        _fields(_null_if_blank(line), file_format), lambda name: F.trim(name)
    )


def file_headers(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return one row per delivered file, with its ``header``."""
    name_column = file_format.name_column
    header_line = file_format.header_line
    if "block" in files.columns:
        return files.filter("is_first").select(name_column, "header")
    line = F.get(F.split("file_text", _LINE_END, header_line + 1), header_line - 1)
    return files.select(name_column, parse_header(line, file_format).alias("header"))


def mask_unselected_files(files: DataFrame, is_selected: Column) -> DataFrame:
    """Null out the contents of unselected files to avoid shuffling them."""
    content_columns = (
        ("header", "block") if "block" in files.columns else ("file_text",)
    )
    return files.withColumns(
        {name: F.when(is_selected, F.col(name)) for name in content_columns}
    )


def split_into_blocks(
    files: DataFrame, file_format: FileFormat, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split any ``file_text`` into blocks and repartition, so large files parse in parallel."""
    if "block" in files.columns:
        return files
    passthrough_columns = [name for name in files.columns if name != "file_text"]
    lines = F.col("lines")
    first_data_line = file_format.header_line + 1

    def build_block(start: Column) -> Column:
        return F.struct(
            start.cast("long").alias("start"),
            F.slice(lines, start, lines_per_block).alias("block"),
        )

    block_starts = F.when(
        F.isnotnull("header") & (F.size(lines) >= first_data_line),
        F.sequence(F.lit(first_data_line), F.size(lines), F.lit(lines_per_block)),
    )
    return (
        files.select(
            *passthrough_columns, F.split("file_text", _LINE_END).alias("lines")
        )
        .withColumn(
            "header",
            parse_header(F.get(lines, file_format.header_line - 1), file_format),
        )
        .select(
            *passthrough_columns,
            "header",
            F.inline_outer(F.transform(block_starts, build_block)),
        )
        .repartition(file_format.name_column, "start")
        .withColumn("is_first", F.isnull("start") | (F.col("start") == first_data_line))
    )


def split_lines(
    files: DataFrame, file_format: FileFormat, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Explode file contents into ``has_header``, ``line_no``, ``line_text`` and ``fields``.

    Returns one row per line after the header, and at least one per file, so a single pass yields
    both the data and a per-file audit. ``is_data`` is false for blank lines and for the
    placeholder row of a file without lines.
    """

    def parse_line(text: Column) -> Column:
        return F.struct(text.alias("text"), _fields(text, file_format).alias("fields"))

    blocks = split_into_blocks(files, file_format, lines_per_block)
    blocks = blocks.withColumn("has_header", F.isnotnull("header")).drop(
        "header", "is_first"
    )
    exploded_lines = F.posexplode_outer(F.transform("block", parse_line)).alias(
        "place", "line"
    )
    return blocks.select("*", exploded_lines).select(
        *blocks.drop("start", "block").columns,
        _null_if_blank(F.col("line.text")).isNotNull().alias("is_data"),
        (F.col("start") + F.col("place")).alias("line_no"),
        F.col("line.text").alias("line_text"),
        F.col("line.fields").alias("fields"),
    )


def data_lines(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the non-blank lines after the header, as parsed by :func:`split_lines`."""
    return (
        split_lines(files, file_format).filter("is_data").drop("has_header", "is_data")
    )


def with_numeric_columns(
    lines: DataFrame, names: Sequence[str], raw_values: Column
) -> DataFrame:
    """Parse the ``raw_values`` array into numeric columns, matched to ``names`` by position."""
    columns = [f"numbers[{index}] AS {name}" for index, name in enumerate(names)]
    return lines.withColumn("numbers", to_numbers(raw_values)).selectExpr(
        *lines.columns, *columns
    )


def _fields(line: Column, file_format: FileFormat) -> Column:
    return F.split(line, re.escape(file_format.separator))


def _null_if_blank(line: Column) -> Column:
    return F.when(F.trim(line) != "", line)
