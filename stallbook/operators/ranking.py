"""Composite sort keys and top-N row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascending(name: str, nulls_first: bool = False) -> tuple[Column, Column]:
    """Return an ascending sort term for ``sort_key``."""
    return _null_flag(name, nulls_first), F.col(name)


def descending(name: str, nulls_first: bool = False) -> tuple[Column, Column]:
    """Return a descending sort term for ``sort_key``. The column must be numeric."""
    return _null_flag(name, nulls_first), -F.col(name)


def _null_flag(name: str, nulls_first: bool) -> Column:
    return F.isnotnull(name) if nulls_first else F.isnull(name)


def sort_key(*terms: tuple[Column, Column]) -> Column:
    """Build a struct that sorts rows lexicographically by ``terms``."""
    fields = [field for term in terms for field in term]
    return F.struct(*[field.alias(f"k{index}") for index, field in enumerate(fields)])


def unpack_sort_key(key: str, names: Sequence[str]) -> list[Column]:
    """Extract the original values from a ``sort_key`` column built from ascending terms."""
    return [
        F.col(key)[f"k{2 * index + 1}"].alias(name) for index, name in enumerate(names)
    ]


def get_top_rows(df: DataFrame, limit: int, key: Column) -> DataFrame:
    """Return the first ``limit`` rows by ``key``, with a leading 1-based ``row_no`` column."""
    top_rows = (
        df.select(key.alias("key"), F.struct(*df.columns).alias("row"))
        .orderBy("key")
        .limit(limit)
    )
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(F.struct("key", "row"))).alias("leaders")
    )
    return sorted_rows.select(F.posexplode("leaders")).select(
        (F.col("pos") + 1).alias("row_no"), "col.row.*"
    )
