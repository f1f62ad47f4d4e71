"""Compare a Spark result with expected rows or a DuckDB query, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (2, tuple(_sort_key(item) for item in value))
    if isinstance(value, float):
        return (3,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain nested tuples, preserving row order."""
    return [_normalize_value(row) for row in df.collect()]


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that a DataFrame contains exactly the expected rows, including duplicates."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(_normalize_value, expected)
    )
    expected_rows = sorted(rows, key=_sort_key)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and wanted: {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows) :]}, lost: {expected_rows[len(actual_rows) :]}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_rows(actual, rows)


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
