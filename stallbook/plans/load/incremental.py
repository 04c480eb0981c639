"""Incremental loads of the fact table and customer measures from new lines of the orders feed.

Each table commits its ``line_no`` high-water mark atomically with its rows, so reruns and restarts after a
failure are idempotent. A full refresh may renumber the lines, so the customer measures are rebuilt from
scratch after one.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import TOTAL_TYPE, item_revenue, sum_amount
from stallbook.functions.times import date_of, month_of
from stallbook.plans.customers.rfm import with_recency
from stallbook.plans.load.refresh import ORDERS_LINE, get_max_line_no, refresh_table
from stallbook.plans.star.sales import (
    build_fact,
    build_customer_sales,
    filter_feeds_by_lines,
)
from stallbook.scratch import materialize
from stallbook.sources.feeds import FeedFrames, Feeds, with_parsed_times
from stallbook.sources.journal import filter_after_step, append_with_new_key_flag
from stallbook.sources.tables import FACT_ORDER_ITEMS, Table
from stallbook.sources.warehouse import Warehouse

# Totals per customer and order for each increment, used to distinguish new orders from previously seen ones.
CUSTOMER_ORDER_JOURNAL = Table(
    "customer_order_journal",
    {
        "customer_unique_id": "string",
        "order_id": "string",
        "last_purchase": "date",
        "monetary": TOTAL_TYPE,
        "is_new": "boolean",
        ORDERS_LINE: "bigint",
    },
    lookup_by="order_id",
    belongs_to=FACT_ORDER_ITEMS.name,
)

# Store the last purchase date instead of recency, which would change for every customer every day.
CUSTOMER_MEASURES = Table(
    "customer_measures",
    {
        "customer_unique_id": "string",
        "last_purchase": "date",
        "frequency": "bigint",
        "monetary": TOTAL_TYPE,
        "first_merged": "bigint",
        "last_merged": "bigint",
    },
    primary_key="customer_unique_id",
    lookup_by="customer_unique_id",
    belongs_to=FACT_ORDER_ITEMS.name,
)


def filter_closed_months(feeds: FeedFrames) -> FeedFrames:
    """Return the feeds with orders cut off before the first line of the latest purchase month."""
    orders = feeds["orders"]
    orders_by_month = with_parsed_times(orders).groupBy(
        month_of("order_purchase_timestamp").alias("month")
    )
    cutoff_line_no = (
        orders_by_month.agg(F.min("line_no").alias("line_no"))
        .agg(F.max_by("line_no", "month"))
        .first()[0]
    )
    return ChainMap(
        {"orders": orders.filter(F.col("line_no") < F.lit(cutoff_line_no))}, feeds
    )


def append_new_sales(feeds: FeedFrames, warehouse: Warehouse) -> None:
    """Append sales for the order lines above the fact table's high-water mark.

    Filtering by ``line_no`` rather than date also picks up late-arriving lines. Existing files are not rewritten.
    """
    progress = warehouse.progress(FACT_ORDER_ITEMS)
    if (
        ORDERS_LINE not in progress
        and not warehouse.read_or_empty(FACT_ORDER_ITEMS).isEmpty()
    ):
        raise ValueError(
            "the stored fact table does not record how far the orders feed is loaded; refresh it first"
        )
    new_lines = materialize(
        filter_after_step(feeds["orders"], "line_no", progress.get(ORDERS_LINE))
    )
    max_line_no = get_max_line_no(new_lines)
    if max_line_no is not None:
        sales = build_fact(
            filter_feeds_by_lines(feeds, new_lines, "payments", "reviews")
        )
        warehouse.append(FACT_ORDER_ITEMS, sales, {ORDERS_LINE: max_line_no})


def fact_incremental_load(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new order lines into the fact table and return before/after row counts and revenue per purchase month.

    If the fact table does not exist, it is initialized with a full load of the closed months.
    """
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(FACT_ORDER_ITEMS):
        refresh_table(filter_closed_months(feeds), warehouse, FACT_ORDER_ITEMS)
    is_prior_load = F.col("load") <= warehouse.last_load(FACT_ORDER_ITEMS)
    append_new_sales(feeds, warehouse)
    return (
        warehouse.read_by_load(FACT_ORDER_ITEMS)
        .groupBy(month_of("order_purchase_timestamp").alias("purchase_month"))
        .agg(
            F.count_if(is_prior_load).alias("rows_before"),
            F.count("*").alias("rows_after"),
            sum_amount(item_revenue()).alias("revenue"),
        )
    )


def upsert_customer_measures(feeds: FeedFrames, warehouse: Warehouse) -> None:
    """Upsert the customer measures, writing only customers with new sales."""
    _append_new_lines_to_journal(feeds, warehouse)
    journal_line_no = warehouse.progress(CUSTOMER_ORDER_JOURNAL).get(ORDERS_LINE)
    merged_line_no = warehouse.progress(CUSTOMER_MEASURES).get(ORDERS_LINE)
    if merged_line_no == journal_line_no:
        return
    new_measures = filter_after_step(
        warehouse.read(CUSTOMER_ORDER_JOURNAL), ORDERS_LINE, merged_line_no
    ).select(
        "customer_unique_id",
        "last_purchase",
        F.col("is_new").cast("bigint").alias("frequency"),
        "monetary",
        F.col(ORDERS_LINE).alias("first_merged"),
        F.col(ORDERS_LINE).alias("last_merged"),
    )
    existing_measures = warehouse.lookup(CUSTOMER_MEASURES, new_measures)
    updated_measures = (
        existing_measures.unionByName(new_measures)
        .groupBy("customer_unique_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            sum_amount("monetary").alias("monetary"),
            F.min("first_merged").alias("first_merged"),
            F.max("last_merged").alias("last_merged"),
        )
    )
    warehouse.upsert(
        CUSTOMER_MEASURES, updated_measures, {ORDERS_LINE: journal_line_no}
    )


def _append_new_lines_to_journal(feeds: FeedFrames, warehouse: Warehouse) -> None:
    journal_line_no = warehouse.progress(CUSTOMER_ORDER_JOURNAL).get(ORDERS_LINE)
    if journal_line_no is not None:
        feeds = filter_feeds_by_lines(
            feeds,
            materialize(filter_after_step(feeds["orders"], "line_no", journal_line_no)),
        )
    max_line_no = get_max_line_no(feeds["orders"])
    if max_line_no is None:
        return
    keys = ["customer_unique_id", "order_id"]
    purchases = (
        build_customer_sales(feeds)
        .groupBy(*keys)
        .agg(
            F.max(date_of("order_purchase_timestamp")).alias("last_purchase"),
            sum_amount("revenue").alias("monetary"),
        )
    )
    append_with_new_key_flag(
        warehouse, CUSTOMER_ORDER_JOURNAL, purchases, keys, ORDERS_LINE, max_line_no
    )


def rfm_incremental_refresh(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge new order lines into the RFM measures and return them with each customer's change type in the latest merge.

    If the measures table does not exist, it is initialized from the closed months.
    """
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(CUSTOMER_MEASURES):
        upsert_customer_measures(filter_closed_months(feeds), warehouse)
    upsert_customer_measures(feeds, warehouse)
    latest_merge = F.lit(warehouse.progress(CUSTOMER_MEASURES).get(ORDERS_LINE))
    change_type = (
        F.when(F.col("first_merged") == latest_merge, "inserted")
        .when(F.col("last_merged") == latest_merge, "updated")
        .otherwise("kept")
    )
    return (
        with_recency(warehouse.read_or_empty(CUSTOMER_MEASURES))
        .filter(F.isnotnull("customer_unique_id"))
        .select(
            "customer_unique_id",
            "recency",
            "frequency",
            "monetary",
            change_type.alias("change_type"),
        )
    )
