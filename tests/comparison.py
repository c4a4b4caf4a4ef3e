"""Compare job output with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "stations",
    "satellite_sites",
    "ground_manifest",
    "ground_files",
    "satellite_files",
    "ground_readings",
    "satellite_readings",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert _null_counts(actual) == _null_counts(expected)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-10, atol=1e-8
    )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _null_counts(table: pa.Table) -> dict[str, int]:
    """Count nulls per column in Arrow, since pandas does not distinguish null from NaN."""
    return {name: table[name].null_count for name in table.column_names}


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas()
    float_columns = list(pdf.select_dtypes("float"))
    # The offset moves short decimals away from rounding boundaries, keeping sort keys consistent.
    sort_keys = pdf.drop(columns=float_columns).join(
        (pdf[float_columns] + 0.123456789e-5).round(5)
    )
    return pdf.loc[sort_keys.sort_values(list(sort_keys)).index].reset_index(drop=True)
