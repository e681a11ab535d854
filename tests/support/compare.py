"""Assertion helpers that compare results regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.support.datasets import TABLE_SCHEMAS


def assert_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, ignoring order and comparing floats approximately.

    Expected rows are tuples, or mappings that contain at least the DataFrame's columns.
    """
    columns = actual.columns if isinstance(actual, DataFrame) else None
    actual_rows = _sort_rows(actual.collect() if columns else actual)
    expected_rows = _sort_rows(
        [row[name] for name in columns] if isinstance(row, Mapping) else row
        for row in expected
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB result for ``sql``."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(
        *[[row.values() for row in table.to_pylist()] for table in (actual, expected)]
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(
            f"create view {table} as select * from '{data_dir}/{table}.parquet'"
        )
    return connection


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [round(value, 6) if isinstance(value, float) else value for value in row]
        )

    return sorted(map(tuple, rows), key=sort_key)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
