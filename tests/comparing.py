"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math

import duckdb
import pyarrow.parquet as pq

from meteoseries.sources.datasets import DATASETS, dataset_path

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        repr(round(value, 5) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows in any order. Each may be a DataFrame or a list of tuples."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        matches = len(got) == len(want) and all(
            _values_equal(a, b, tolerance) for a, b in zip(got, want)
        )
        assert (
            matches
        ), f"got {got}, expected {want} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with one view per dataset in `data_dir`."""
    connection = duckdb.connect()
    for name in DATASETS:
        connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(actual_df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(actual_df, expected.fetchall())


def read_dataset_rows(data_dir, name):
    """Read a dataset as a list of dicts without using Spark."""
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()
