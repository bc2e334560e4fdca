"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

# Ratios and fractional sums may differ by floating-point error. Monetary values must match exactly.
_APPROX_COLUMN_SUFFIXES = (
    "_pct",
    "correlation",
    "units",
    "units_sold",
    "days_of_cover",
    "lift",
    "score",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` matches the query's column names, types and rows, ignoring row order."""
    with connect(folder) as connection:
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    assert df.dtypes == expected_dtypes
    columns = df.columns
    is_approx = [name.endswith(_APPROX_COLUMN_SUFFIXES) for name in columns]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(is_approx, row, strict=True), key=lambda cell: cell[0])
        return [(value is None, value) for _, value in cells]

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected, key=sort_key), strict=True):
        if row != expected_row:
            cells = dict(zip(columns, row, strict=True))
            # In a long-format table, `measure` names the metric stored in `value`.
            metric_names = [
                cells.get("measure", c) if c.endswith("value") else c for c in columns
            ]
            assert all(
                map(_values_match, row, expected_row, metric_names)
            ), f"{row} != {expected_row}"


def _values_match(value, wanted, meaning: str) -> bool:
    if meaning.endswith(_APPROX_COLUMN_SUFFIXES) and None not in (value, wanted):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
