"""Test helpers for collecting rows, reading output files and comparing results with DuckDB."""

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        scan_sql = f"read_parquet('{file_pattern}', hive_partitioning = false)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan_sql}")
    return connection


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string with one operator per line."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def read_json_lines(directory: Path) -> list:
    """Read the UTF-8 JSON Lines files in ``directory`` without Spark. The directory must exist."""
    part_files = sorted(path for path in directory.iterdir() if path.suffix == ".json")
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result. Return the row count."""
    result = connect(data_dir).execute(sql)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes
    expected = sorted(result.fetchall(), key=_sort_key)
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)
