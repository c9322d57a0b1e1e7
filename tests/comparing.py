"""Helpers for comparing Spark results with DuckDB query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.statements import PACKAGE_FOLDER, read_statements


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow with timezone-naive UTC timestamps, to match DuckDB."""
    table = df.toArrow()
    types = {field.name: field.type for field in table.schema}
    naive_types = {
        name: pa.timestamp("us")
        for name, dtype in types.items()
        if pa.types.is_timestamp(dtype)
    }
    return table.cast(pa.schema(types | naive_types))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_arrow(df).columns)))


def run_reference_sql(
    data_dir: str, name: str, query: str = "FROM stated"
) -> list[tuple]:
    """Return the rows of the named library SQL statement, or of a `query` that reads it as the CTE `stated`."""
    with open_tables(data_dir) as connection:
        return connection.sql(
            f"WITH stated AS ({read_statements(PACKAGE_FOLDER)[name]}) {query}"
        ).fetchall()


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, collect_tuples(expected))


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    with open_tables(data_dir) as connection:
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row: tuple) -> tuple:
    rounded = (round(value, 9) if isinstance(value, float) else value for value in row)
    return tuple((0, 0) if value is None else (1, value) for value in rounded)
