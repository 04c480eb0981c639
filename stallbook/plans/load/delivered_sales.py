"""Incrementally load sales from CSV deliveries received between full exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.deliveries.ingest import parse_feed_records
from stallbook.plans.deliveries.inspection import filter_complete_deliveries
from stallbook.plans.deliveries.resent import find_duplicate_files
from stallbook.plans.star.sales import build_fact_rows, build_order_attributes
from stallbook.scratch import materialize
from stallbook.session import run_concurrently
from stallbook.sources.deliveries import get_expected_columns, read_files, read_lines
from stallbook.sources.file_log import (
    define_file_log,
    filter_lines_by_files,
    mark_files_loaded,
    find_unloaded_files,
)
from stallbook.sources.tables import FACT_ORDER_ITEMS, Table
from stallbook.sources.warehouse import Warehouse

# Stored separately from the fact table because the next full export will contain the same sales.
DELIVERED_SALES = Table(
    "delivered_sales",
    {"delivery_id": "bigint", **FACT_ORDER_ITEMS.columns},
    primary_key="delivery_id",
)
SALES_FILES = define_file_log("delivered_sales_files")

SALES_FEEDS = ("orders", "customers", "order_items", "payments", "reviews")


def load_new_deliveries(
    lines: DataFrame, files: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert sales for each delivery that has all nine feeds and at least one sales file not yet loaded.

    Joins are scoped to a single delivery, so a late-arriving file causes its whole delivery to be
    reprocessed. Duplicate files and invalid lines are skipped.
    """
    files = filter_complete_deliveries(files).filter(F.col("feed").isin(*SALES_FEEDS))
    new_files = find_unloaded_files(warehouse, SALES_FILES, lines, files)
    if new_files.isEmpty():
        return
    files = materialize(files.join(new_files, "delivery_id", "left_semi"))
    lines = filter_lines_by_files(lines, files)
    files = materialize(
        files.join(find_duplicate_files(lines, files), "file_id", "left_anti")
    )
    lines_by_feed = materialize(
        lines.join(files.select("file_id", "feed"), "file_id"), partition_by="feed"
    )
    readers = [
        partial(_get_delivery_scoped_records, lines_by_feed, files, feed)
        for feed in SALES_FEEDS
    ]
    orders, customers, items, payments, reviews = run_concurrently(
        warehouse.spark, readers
    )
    sales = build_fact_rows(
        orders.join(customers, "customer_id").join(items, "order_id"),
        build_order_attributes(payments, reviews),
    )
    flattened_keys = {
        "delivery_id": F.col("order_id.delivery_id"),
        "order_id": F.col("order_id.order_id"),
    }
    warehouse.upsert(DELIVERED_SALES, sales.withColumns(flattened_keys))
    mark_files_loaded(warehouse, SALES_FILES, new_files)


def _get_delivery_scoped_records(
    lines_by_feed: DataFrame, files: DataFrame, feed: str
) -> DataFrame:
    """Return a feed's valid records, with each non-null join key wrapped in a struct with its ``delivery_id``."""
    columns = get_expected_columns(feed)
    join_keys = [name for name in ("order_id", "customer_id") if name in columns]
    scoped_keys = {
        name: F.when(F.isnotnull(name), F.struct("delivery_id", name))
        for name in join_keys
    }
    records = parse_feed_records(
        lines_by_feed.filter(F.col("feed") == feed).drop("feed"), files, feed
    )
    return materialize(
        records.filter(F.isnull("reason")).withColumns(scoped_keys).select(*columns)
    )


def delivered_sales_load(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently load each complete delivery as fact rows and return the full delivered sales table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_new_deliveries(
        read_lines(spark, feed_dir), read_files(spark, feed_dir), warehouse
    )
    return warehouse.read_or_empty(DELIVERED_SALES)
