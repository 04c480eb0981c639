"""Ingest delivered CSV records into typed tables and quarantine those that fail to parse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import numeric_parse_error
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.scratch import materialize
from stallbook.sources import deliveries
from stallbook.sources.feeds import with_parsed_times
from stallbook.sources.records import MALFORMED
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse


def parse_feed_records(
    lines_df: DataFrame, files_df: DataFrame, feed: str
) -> DataFrame:
    """Parse all delivered lines of a feed, mapping fields to the feed's columns by header name.

    ``reason`` and ``raw_line`` are populated only for rejected lines. Missing columns and unparseable
    timestamps become null without rejecting the line; an invalid or overflowing number rejects it.
    """
    columns = deliveries.get_expected_columns(feed)
    split_df = deliveries.split_lines(lines_df, files_df.filter(F.col("feed") == feed))
    fields_df = split_df.withColumns(
        {name: deliveries.get_field_by_name(name) for name in columns}
    )
    reasons = [F.when(~deliveries.is_well_formed(), MALFORMED)]
    reasons += [
        _rejection_reason(name, data_type)
        for name, data_type in columns.items()
        if data_type != "string"
    ]
    records_df = fields_df.withColumn("reason", F.coalesce(*reasons)).select(
        "line_id",
        *[
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in columns.items()
        ],
        "file_id",
        "delivery_id",
        "received_at",
        "reason",
        F.when(F.isnotnull("reason"), F.col("raw_line")).alias("raw_line"),
    )
    return with_parsed_times(with_pushdown_barrier(records_df))


def _rejection_reason(name: str, data_type: str) -> Column:
    raw_value = F.col(name)
    cast_error = F.when(
        raw_value.isNotNull() & raw_value.try_cast(data_type).isNull(), "invalid number"
    )
    error = F.coalesce(
        numeric_parse_error(raw_value, deliveries.validation_type(F.lit(name))),
        cast_error,
    )
    return F.concat(error, F.lit(f" in {name}"))


def ingest_feed(
    spark: SparkSession, feed_dir: str, feed: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid records to ``delivered_<feed>`` and rejected ones to ``quarantined_<feed>``; return the valid ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines_df = deliveries.read_lines(spark, feed_dir)
    files_df = deliveries.read_files(spark, feed_dir)
    records_df = materialize(parse_feed_records(lines_df, files_df, feed))
    rejected_df = records_df.filter(F.isnotnull("reason")).select(
        "line_id", "file_id", "received_at", "reason", "raw_line"
    )
    valid_df = records_df.filter(F.isnull("reason")).select(
        "line_id", *deliveries.get_expected_columns(feed)
    )
    warehouse.replace(Table.like(f"quarantined_{feed}", rejected_df), rejected_df)
    return warehouse.replace(Table.like(f"delivered_{feed}", valid_df), valid_df)


def csv_orders_ingest(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest delivered order files as typed rows, handling inconsistent headers, null markers and invalid timestamps."""
    return ingest_feed(spark, feed_dir, "orders", warehouse_dir)


def csv_items_ingest(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest delivered order item files using the declared numeric types, quarantining invalid lines."""
    return ingest_feed(spark, feed_dir, "order_items", warehouse_dir)
