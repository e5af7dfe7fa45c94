"""Assertion helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dockside.catalog import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    assert_same_table(
        actual.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, with a relative tolerance of 1e-9 for floats."""
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    extra = _find_unmatched_rows(actual, expected)
    missing = _find_unmatched_rows(expected, actual)
    assert len(extra) == len(missing), f"extra: {extra[:3]}\nmissing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got:    {actual_row}\nwanted: {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else _get_type_name(f))
        for f in table.schema
    ]


def _get_type_name(field: pa.Field) -> str:
    is_tz_aware = pa.types.is_timestamp(field.type) and field.type.tz
    return "instant" if is_tz_aware else str(field.type)


def _find_unmatched_rows(left: pa.Table, right: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("these", left).register("those", right)
        unmatched = connection.sql("FROM these EXCEPT ALL FROM those").to_arrow_table()
    return sorted((tuple(row.values()) for row in unmatched.to_pylist()), key=_sort_key)


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
