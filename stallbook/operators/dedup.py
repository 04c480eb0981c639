"""Choosing one row per key.

These are aggregations rather than windows: each task reduces its own rows before the shuffle, so a
key with a billion rows costs no more than one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, key: str, order: Column | str = "line_no"
) -> DataFrame:
    """The row of each ``key`` that comes first by ``order``, which must not tie within a key."""
    return _select_per_key(rows, key, order, F.min_by)


def last_per_key(
    rows: DataFrame, key: str, order: Column | str = "line_no"
) -> DataFrame:
    """The row of each ``key`` that comes last by ``order``, which must not tie within a key."""
    return _select_per_key(rows, key, order, F.max_by)


def _select_per_key(
    rows: DataFrame, key: str, order: Column | str, choose: Callable[..., Column]
) -> DataFrame:
    # One aggregate per column, so that columns the caller never uses are not even read.
    return rows.groupBy(key).agg(
        *[choose(name, order).alias(name) for name in rows.columns if name != key]
    )
