"""Helpers for running DuckDB SQL over a directory of Parquet tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL query over the tables in ``data_dir`` and any additional Arrow ``tables``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str, **tables: pa.Table) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(data_dir, sql, **tables).to_pylist()]


def _split_exact_and_inexact(
    table: pa.Table, float_columns: list[str]
) -> list[tuple[tuple, tuple]]:
    def normalize(value):
        return value.timestamp() if hasattr(value, "timestamp") else value

    rows = [
        (
            tuple(
                normalize(value)
                for name, value in row.items()
                if name not in float_columns
            ),
            tuple(
                math.inf if row[name] is None else row[name] for name in float_columns
            ),
        )
        for row in table.to_pylist()
    ]
    return sorted(rows, key=repr)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = _split_exact_and_inexact(actual, float_columns)
    expected_rows = _split_exact_and_inexact(expected, float_columns)
    assert [exact for exact, _ in actual_rows] == [exact for exact, _ in expected_rows]
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-12), key
