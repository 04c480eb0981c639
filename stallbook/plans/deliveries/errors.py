"""Detect the errors that a bulk load of the delivered files would encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.deliveries import (
    line_errors,
    read_files,
    read_lines,
    split_lines,
)
from stallbook.sources.tables import TIME, Table
from stallbook.sources.warehouse import Warehouse

LOAD_ERRORS = Table(
    "load_errors",
    {
        "line_id": "bigint",
        "field_position": "int",
        "starttime": TIME,
        "err_reason": "string",
        "raw_line": "string",
        "raw_field_value": "string",
        "colname": "string",
        "col_type": "string",
    },
)


def find_load_errors(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """One row per malformed line (at position 0) and per invalid or overflowing number."""
    errors_df = split_lines(lines_df, files_df).select(
        "line_id",
        "raw_line",
        F.col("received_at").alias("starttime"),
        F.inline(line_errors()),
    )
    return LOAD_ERRORS.project(errors_df)


def load_errors(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return every delivered line and field that a bulk load would reject, with the rejection reason."""
    errors_df = find_load_errors(
        read_lines(spark, feed_dir), read_files(spark, feed_dir)
    )
    return Warehouse(spark, warehouse_dir).replace(LOAD_ERRORS, errors_df)


def latest_load_error(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the most recent load error as a starting point for diagnosing a failed load."""
    errors_df = find_load_errors(
        read_lines(spark, feed_dir), read_files(spark, feed_dir)
    )
    return errors_df.orderBy(
        F.desc("starttime"), F.desc("line_id"), "field_position"
    ).limit(1)
