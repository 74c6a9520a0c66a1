"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from rookery.sources.tables import SCHEMAS


def parametrize_query(query: str, table_sets: Sequence[str] = ("sample", "odd")):
    """Parametrize a test so the `result` fixture provides the named query's output on each table set."""
    return pytest.mark.parametrize(
        ("query", "table_set"), [(query, name) for name in table_sets]
    )


def connect_duckdb(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `tables_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = tables_dir / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(actual: pa.Table, sql: str, tables_dir: Path) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB result of `sql`."""
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_rows(actual), _rows(expected))


def select(tables_dir: Path, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `tables_dir` and return all rows."""
    return connect_duckdb(tables_dir).sql(sql).fetchall()
