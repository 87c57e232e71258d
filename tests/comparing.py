"""Helpers for comparing Spark results against DuckDB reference queries."""

import json
import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa

from reelmart.schemas import INPUT_TABLES, STORE_TABLES


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in STORE_TABLES | INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    if (
        actual != expected
        and isinstance(actual, str)
        and isinstance(expected, str)
        and "\\u" in actual
    ):
        # Spark and DuckDB escape different characters when serializing JSON.
        return json.loads(actual) == json.loads(expected)
    return actual == expected


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query, ignoring row order."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    assert result.schema.names == expected.schema.names
    assert (
        result.schema.types == expected.schema.types
    ), f"{result.schema.types} != {expected.schema.types}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_to_sorted_rows(result), _to_sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
