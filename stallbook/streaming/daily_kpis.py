"""Streaming aggregation of revenue, order count and average order value by purchase date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import TOTAL_TYPE, average_order_value, sum_amount
from stallbook.functions.times import date_of
from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize
from stallbook.sources.feeds import FEEDS, Feeds, with_parsed_times
from stallbook.sources.journal import filter_after_step, append_with_new_key_flag
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.lookups import ITEM_TOTALS_LOOKUP, CUSTOMER_LOOKUP
from stallbook.streaming.runner import BATCH, Pace, is_batch_committed, read_stream, run

# Revenue per batch, date and order. ``is_new`` flags an order's first occurrence for a date so it is counted once.
DAILY_ORDER_JOURNAL = Table(
    "daily_order_journal",
    {
        "purchase_date": "date",
        "order_id": "string",
        "revenue": TOTAL_TYPE,
        "is_new": "boolean",
        BATCH: "bigint",
    },
    lookup_by="order_id",
)
DAILY_KPIS = Table(
    "daily_kpis",
    {
        "purchase_date": "date",
        "revenue": TOTAL_TYPE,
        "total_orders": "bigint",
        "average_order_value": "double",
    },
    primary_key="purchase_date",
)


def _aggregate_daily_orders(
    lines: DataFrame, feeds: Feeds, warehouse: Warehouse
) -> DataFrame:
    """Compute revenue by purchase date and order. Duplicates are pre-aggregated into counts before joining."""
    dated_lines = with_parsed_times(lines).withColumn(
        "purchase_date", date_of("order_purchase_timestamp")
    )
    line_counts = dated_lines.groupBy("purchase_date", "order_id", "customer_id").agg(
        F.count("*").alias("lines")
    )
    line_counts = materialize(line_counts.filter(F.isnotnull("purchase_date")))
    customer_counts = (
        CUSTOMER_LOOKUP.rows_for(line_counts, feeds, warehouse)
        .groupBy("customer_id")
        .agg(F.sum("count").alias("buyers"))
    )
    return (
        lookup_join(line_counts, customer_counts, "customer_id")
        .groupBy("purchase_date", "order_id")
        .agg(F.sum(F.col("lines") * F.col("buyers")).alias("copies"))
        .join(ITEM_TOTALS_LOOKUP.rows_for(line_counts, feeds, warehouse), "order_id")
        .select(
            "purchase_date",
            "order_id",
            (F.col("revenue") * F.col("copies")).cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def add_order_lines(
    feed_dir: str, warehouse: Warehouse, lines: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch of order lines into the KPIs for their purchase dates."""
    if not is_batch_committed(warehouse, DAILY_ORDER_JOURNAL, batch_id):
        orders = _aggregate_daily_orders(
            lines, Feeds(warehouse.spark, feed_dir), warehouse
        )
        append_with_new_key_flag(
            warehouse,
            DAILY_ORDER_JOURNAL,
            orders,
            ["purchase_date", "order_id"],
            BATCH,
            batch_id,
        )
    if is_batch_committed(warehouse, DAILY_KPIS, batch_id):
        return
    new_entries = filter_after_step(
        warehouse.read(DAILY_ORDER_JOURNAL),
        BATCH,
        warehouse.progress(DAILY_KPIS).get(BATCH),
    )
    daily_totals = (
        new_entries.select(
            "purchase_date",
            "revenue",
            F.col("is_new").cast("bigint").alias("total_orders"),
        )
        .unionByName(warehouse.read_or_empty(DAILY_KPIS).drop("average_order_value"))
        .groupBy("purchase_date")
        .agg(
            sum_amount("revenue").alias("revenue"),
            F.sum("total_orders").alias("total_orders"),
        )
    )
    warehouse.replace(
        DAILY_KPIS, daily_totals.select("*", average_order_value()), {BATCH: batch_id}
    )


def stream_daily_kpis(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return a table of revenue, exact distinct orders and average order value by purchase date."""
    warehouse = Warehouse(spark, warehouse_dir)
    orders = read_stream(spark, feed_dir, FEEDS["orders"], pace)
    lines = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    run(
        lines,
        partial(add_order_lines, feed_dir, warehouse),
        warehouse,
        "daily_kpis",
        pace,
    )
    return warehouse.read_or_empty(DAILY_KPIS)
