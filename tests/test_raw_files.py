"""Test loading and profiling real directories of raw files. The malformed files are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stationflow.plans import profiling
from stationflow.sources import folders
from stationflow.sources.storage import MissingInputError
from tests.builders import (
    START,
    at,
    write_tables,
)


def read_sort_keys(table_dir: str) -> list[list[tuple]]:
    """Return the sort keys in each of a table's Parquet files, in file name order."""
    tables = map(pq.read_table, sorted(Path(table_dir).glob("*.parquet")))
    return [
        [(not r["ts"], r["ts"] or START, r["station"]) for r in t.to_pylist()]
        for t in tables
    ]


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="delivery folder.*ground_files"):
        profiling.profile_station_nulls(spark, str(tmp_path))
