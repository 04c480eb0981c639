"""Checks for values that the load silently truncates or sets to null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.times import parse_timestamp
from stallbook.sources.feeds import FEEDS, ORDER_TIMES, REVIEW_TIMES, Feeds
from stallbook.sources.tables import TEXT_WIDTHS

# Feeds whose string values are loaded into the warehouse.
CHECKED_FEEDS = ("orders", "reviews", "customers", "sellers", "payments", "products")


def find_lossy_values(df: DataFrame) -> DataFrame:
    """Return each distinct unparseable timestamp and over-length string in a raw feed, with its row count."""
    checks = [
        _build_value_check(name)
        for name in df.columns
        if name in (*ORDER_TIMES, *REVIEW_TIMES, *TEXT_WIDTHS)
    ]
    invalid_rows = df.filter(
        reduce(Column.__or__, [is_invalid for is_invalid, _ in checks])
    )
    errors = invalid_rows.select(
        F.inline(F.array(*[F.when(is_invalid, error) for is_invalid, error in checks]))
    )
    return (
        errors.filter(F.isnotnull("colname"))
        .groupBy(*errors.columns)
        .agg(F.count("*").alias("row_count"))
    )


def _build_value_check(col_name: str) -> tuple[Column, Column]:
    """Return a predicate for whether the load would modify the column's value, and the error struct to report."""
    value = F.col(col_name)
    max_length = TEXT_WIDTHS.get(col_name)
    is_invalid = (
        F.length(value) > max_length
        if max_length
        else (value != "") & parse_timestamp(value).isNull()
    )
    error = F.struct(
        F.lit(col_name).alias("colname"),
        value.alias("raw_field_value"),
        F.lit("too wide" if max_length else "invalid timestamp").alias("err_reason"),
        F.lit(max_length).cast("int").alias("col_length"),
    )
    return is_invalid, error


def rejected_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report timestamps that the load sets to null and strings that it truncates to the declared column width."""
    feeds = Feeds(spark, feed_dir)
    audits = [
        find_lossy_values(feeds[feed]).select(
            F.lit(FEEDS[feed].name).alias("table_name"), "*"
        )
        for feed in CHECKED_FEEDS
    ]
    return reduce(DataFrame.union, audits)
