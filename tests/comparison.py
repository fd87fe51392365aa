"""Helpers for comparing Spark results with DuckDB SQL over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the data folder's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(
    result: DataFrame, folder: str, sql: str, ordered: bool = False
) -> list[str]:
    """Assert that the SQL's columns match in type and value; return the unchecked column names."""
    expected = run_sql(folder, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    actual = result.select(
        [name for name in result.columns if name in expected.columns]
    )
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual.collect(), expected.fetchall(), ordered)
    return [name for name in result.columns if name not in expected.columns]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two lists contain the same rows, within floating-point tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
        assert len(actual_row) == len(expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(expected)
        )
    return got == expected
