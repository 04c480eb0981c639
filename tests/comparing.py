"""Helpers for comparing DataFrames with DuckDB query results or expected rows."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from stallbook.sources.deliveries import FEED_FILES, FEED_LINES
from stallbook.sources.feeds import FEEDS

INPUT_TABLES = {
    table.name: table for table in (*FEEDS.values(), FEED_FILES, FEED_LINES)
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_same_rows(result_df.collect(), expected.fetchall())


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().rpartition("== Initial Plan ==")[0] or output.getvalue()


def grid_search_min_mean_distance(points: np.ndarray) -> float:
    """Approximate the mean distance from the points to their geometric median by coarse-to-fine grid search."""
    offsets = np.linspace(-1, 1, 9)
    grid = np.array([(dx, dy) for dx in offsets for dy in offsets])
    best = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    for _ in range(40):
        costs = np.linalg.norm(points - (best + radius * grid)[:, None], axis=2).mean(
            axis=1
        )
        best = best + radius * grid[costs.argmin()]
        radius = radius * 0.6
    return costs.min()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
