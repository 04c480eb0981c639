"""Read exported files, normalise their column names and conform them to a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    normalize_column_name,
    null_if_missing,
)
from stallbook.sources.csv_files import read_csv
from stallbook.sources.records import field_errors, require_no_errors
from stallbook.sources.tables import SchemaMismatchError, Table

_INTEGER_TYPES = ("smallint", "int", "bigint")


def read_parquet_export(spark: SparkSession, path: str, feed: Table) -> DataFrame:
    """Read a Parquet feed, matching columns by normalised name and casting them to the declared types."""
    return conform_to_schema(spark.read.parquet(path), feed, path)


def conform_to_schema(raw_df: DataFrame, feed: Table, path: str) -> DataFrame:
    """Conform a batch or streaming DataFrame to the feed's schema. Missing columns raise ``SchemaMismatchError``."""
    if raw_df.dtypes == list(feed.columns.items()):
        return raw_df
    positions = _get_column_positions(
        [normalize_column_name(name) for name in raw_df.columns], feed.columns, path
    )
    positional_df = raw_df.toDF(*[f"c{index}" for index in range(len(raw_df.columns))])
    return positional_df.select(
        *[
            F.col(f"c{positions[name]}").cast(data_type).alias(name)
            for name, data_type in feed.columns.items()
        ]
    )


def read_csv_export(spark: SparkSession, path: str, feed: Table) -> DataFrame:
    """Read a CSV feed (one file, or a folder of files that share a header) and cast it to the declared types.

    Columns are matched by normalised name and extra columns are ignored. Null markers become null. Invalid quoting,
    a field count that differs from the header or an unparseable number raises ``BadRecordsError``. If the feed
    declares ``line_no`` and the files lack it, records are numbered in file name order.
    """
    column_names, records = read_csv(spark, path, numbered="line_no" in feed.columns)
    expected_types = {
        name: data_type
        for name, data_type in feed.columns.items()
        if name != "line_no" or name in column_names
    }
    column_specs = [
        (index, name, expected_types[name])
        for name, index in _get_column_positions(
            column_names, expected_types, path
        ).items()
    ]
    require_no_errors(
        records,
        field_errors(len(column_names), column_specs, _cast_error_reason),
        feed.name,
    )
    cast_columns = {
        name: _cast_field(F.get("fields", index), data_type)
        for index, name, data_type in column_specs
    }
    return records.select(
        *[
            cast_columns.get(name, F.col("record_no")).alias(name)
            for name in feed.columns
        ]
    )


def _get_column_positions(
    column_names: Sequence[str], required_columns: Iterable[str], path: str
) -> dict[str, int]:
    """Map each required column to its index, using the first occurrence of a duplicate name."""
    if missing := [name for name in required_columns if name not in column_names]:
        raise SchemaMismatchError(f"{path}: missing columns {missing}")
    return {name: column_names.index(name) for name in required_columns}


def _cast_field(field: Column, data_type: str) -> Column:
    return _strip_zero_fraction(null_if_missing(field), data_type).try_cast(data_type)


def _cast_error_reason(field: Column, data_type: str) -> Column:
    pattern = INTEGER_PATTERN if data_type in _INTEGER_TYPES else NUMBER_PATTERN
    reason = F.when(
        _strip_zero_fraction(field, data_type).rlike(pattern), "overflow"
    ).otherwise("invalid number")
    return F.when(
        null_if_missing(field).isNotNull() & _cast_field(field, data_type).isNull(),
        reason,
    )


def _strip_zero_fraction(field: Column, data_type: str) -> Column:
    """Strip a trailing ".0" from integer fields, since some tools export nullable integers as floats."""
    return (
        F.regexp_replace(field, r"\.0*\z", "") if data_type in _INTEGER_TYPES else field
    )
