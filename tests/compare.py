"""Helpers for comparing DataFrames with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from linkloom.sources import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.SCHEMAS_BY_TABLE:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column order and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        actual = zip(*(column.to_pylist() for column in df.toArrow().columns))
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (index, value) for index, value in enumerate(row) if _is_exact(value)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_exact(value) -> bool:
    return value is not None and not isinstance(value, float)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
