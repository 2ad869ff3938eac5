"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and floating-point rounding error."""
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the ``explain()`` output, which shows the final executed plan once ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_match(got: object, wanted: object) -> bool:
    both_doubles = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-12) if both_doubles else got == wanted
