"""Helpers to fetch results and compare them regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def rows_of(frame):
    return frame.toArrow().to_pylist()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql)).to_pylist()


def _is_close(actual, expected):
    if isinstance(expected, list):
        return (
            isinstance(actual, list)
            and len(actual) == len(expected)
            and all(map(_is_close, actual, expected))
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that two lists of dicts contain the same rows in any order, within floating-point tolerance."""

    def sort_key(row):
        return [
            repr(row[name])
            for name in sorted(row)
            if not isinstance(row[name], float | list)
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), (actual_row, expected_row)
