"""Read files of any size with Spark's text source while preserving line numbers.

Spark splits a file into byte ranges, and a task does not know how many lines precede its range.
The lines are materialized in blocks, so each file is scanned only once. Prefix sums of the line
counts per range then give each block its line numbers and locate the block with the file's header.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.lookup import Lookup
from stationflow.sources.lines import LINES_PER_BLOCK, FileFormat, parse_header
from stationflow.sources.storage import materialize

_RANGE_KEY = ["path", "range_start"]

# The reader strips a leading UTF-8 byte order mark.
_BOM_LENGTH = 3


def read_blocks(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Read files as blocks (:mod:`lines`), keyed by normalized ``path`` (:func:`normalize_path`).

    A file yields no blocks if it has no header, has any decoding error or disappears mid-read.
    """
    header_line = file_format.header_line
    blocks = materialize(_read_unnumbered_blocks(spark, paths, file_format), "blocks")
    offsets = materialize(_compute_line_offsets(blocks), "ranges")
    start = F.col("first_id") + F.col("shift")

    def strip_carriage_return(line: Column, index: Column) -> Column:
        has_crlf = line.endswith("\r") & (start + index <= F.col("n_ended_lines"))
        return F.when(has_crlf, F.left(line, F.length(line) - 1)).otherwise(line)

    is_first = (start <= header_line) & (header_line < start + F.col("n_lines"))
    line = F.get(
        F.transform("opening", strip_carriage_return), (header_line - start).cast("int")
    )
    header = F.when(is_first, parse_header(line, file_format)).alias("header")
    headers = (
        blocks.join(offsets, _RANGE_KEY)
        .select("path", header)
        .filter("header IS NOT NULL")
    )
    range_lookup = Lookup(offsets.join(headers, "path"), _RANGE_KEY)

    n_skipped = F.greatest(header_line + 1 - start, F.lit(0)).cast("int")
    block = F.slice(
        F.transform("lines", strip_carriage_return), n_skipped + 1, LINES_PER_BLOCK
    )
    return (
        range_lookup.attach(blocks)
        .filter(start + F.col("n_lines") > header_line)
        .select(
            normalize_path(
                F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
            ).alias("path"),
            "header",
            is_first.alias("is_first"),
            (start + n_skipped).alias("start"),
            block.alias("block"),
        )
    )


def normalize_path(path: Column) -> Column:
    """Strip the URI scheme and the one or more slashes that follow it from an absolute path."""
    return F.regexp_replace(path, r"^[^/]*/+", "")


def _read_unnumbered_blocks(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat
) -> DataFrame:
    """Read each byte range as blocks of ``lines``. Line IDs are consecutive within a range."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    reader = spark.read.option("ignoreMissingFiles", True)
    if file_format.encoding == "UTF-8":
        text = F.try_validate_utf8("value")
    else:
        text = F.decode(F.col("value").cast("binary"), file_format.encoding)
    lines = reader.text(escaped_paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("id"),
        (F.octet_length("value") + 1).alias("n_bytes"),
        text.alias("text"),
    )
    sorted_lines = F.expr("sort_array(collect_list(struct(id, text))).text AS lines")
    return (
        lines.groupBy(*_RANGE_KEY, "size", F.expr(f"id div {LINES_PER_BLOCK} AS run"))
        .agg(*_line_aggregates("id", F.count("*"), F.count("text")), sorted_lines)
        .withColumn("opening", F.slice("lines", 1, file_format.header_line))
    )


def _compute_line_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the ``shift`` from line IDs to line numbers for each byte range of a valid file."""
    file_window = Window.partitionBy("path")
    cumulative_lines = F.sum("n_lines").over(file_window.orderBy("range_start"))
    n_lines, n_decoded, n_bytes = (
        F.sum(name).over(file_window) for name in ("n_lines", "n_decoded", "n_bytes")
    )
    # The byte count assumes a line feed after every line, but the last line may not have one.
    excess_bytes = n_bytes - F.col("size")
    lacks_final_newline = excess_bytes.isin(1, 1 - _BOM_LENGTH)
    return (
        blocks.groupBy(*_RANGE_KEY, "size")
        .agg(*_line_aggregates("first_id", F.sum("n_lines"), F.sum("n_decoded")))
        .select(
            *_RANGE_KEY,
            (cumulative_lines - F.col("n_lines") + 1 - F.col("first_id")).alias(
                "shift"
            ),
            (n_lines - lacks_final_newline.cast("int")).alias("n_ended_lines"),
            ((n_decoded == n_lines) & (excess_bytes >= -_BOM_LENGTH)).alias("is_sound"),
        )
        .filter("is_sound")
    )


def _line_aggregates(
    id_column: str, n_lines: Column, n_decoded: Column
) -> list[Column]:
    aggregates = {"first_id": F.min(id_column), "n_bytes": F.sum("n_bytes")}
    aggregates |= {"n_lines": n_lines, "n_decoded": n_decoded}
    return [expr.alias(name) for name, expr in aggregates.items()]
