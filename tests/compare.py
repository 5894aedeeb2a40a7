"""Helpers for comparing Spark results with equivalent DuckDB queries."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes regardless of the system time zone."""
    columns = []
    for column in df.toArrow().columns:
        timezone = getattr(column.type, "tz", None)
        columns.append(
            (column.cast("timestamp[us]") if timezone else column).to_pylist()
        )
    return list(zip(*columns, strict=True))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match as multisets, with a tolerance for floating-point summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query."""
    sql_schema = fetch_sql_rows(f"DESCRIBE {sql}", data_dir)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert_same_rows(collect_rows(df), fetch_sql_rows(sql, data_dir))


def run_subtests(subtests, check: Callable[..., None], cases: dict[str, tuple]) -> None:
    """Run ``check`` on each case as a subtest. Cases run concurrently because small Spark jobs are mostly idle."""
    assert cases
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check, *args) for name, args in cases.items()}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def utc(text: str) -> datetime:
    """Parse an ISO timestamp for comparison with the naive UTC datetimes from ``collect_rows``."""
    return datetime.fromisoformat(text)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding differences cannot misalign rows."""
    values = [
        item
        for field in row
        for item in (field if isinstance(field, list) else [field])
    ]
    non_float_key = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in values
        if isinstance(value, float)
    ]
