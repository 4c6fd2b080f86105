"""Helpers for comparing a DataFrame with a DuckDB query over the same snapshot."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, snapshot: str) -> pa.Table:
    """Run a DuckDB query with each snapshot table registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(snapshot).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [table[name] for name in sorted(table.column_names)]
    normalized = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    ]
    rows = zip(*(column.to_pylist() for column in normalized), strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_matches_sql(df: DataFrame, sql: str, snapshot: str) -> int:
    """Assert that column names, types and rows match, ignoring order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, snapshot)
    assert {field.name: _type_name(field.type) for field in actual.schema} == {
        field.name: _type_name(field.type) for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    return actual.num_rows
