"""Sales by order status, computed with a bucketed join of the fact table and order dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import item_revenue, sum_amount
from stallbook.functions.times import month_of
from stallbook.plans.load.refresh import refresh_table
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import DIM_ORDERS, FACT_ORDER_ITEMS
from stallbook.sources.warehouse import Warehouse


def monthly_sales_by_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Aggregate items, orders and revenue by purchase month and order status from a loaded warehouse.

    Both tables are bucketed by ``order_id``, so the per-order aggregation and the join need no shuffle;
    only the small set of monthly totals is shuffled.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    per_order_df = (
        warehouse.read_bucketed(FACT_ORDER_ITEMS)
        .groupBy(
            "order_id", month_of("order_purchase_timestamp").alias("purchase_month")
        )
        .agg(F.count("*").alias("item_rows"), F.sum(item_revenue()).alias("revenue"))
    )
    return (
        per_order_df.join(warehouse.read_bucketed(DIM_ORDERS), "order_id")
        .groupBy("purchase_month", "order_status")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.count("*").alias("total_orders"),
            sum_amount("revenue").alias("revenue"),
        )
    )


def fact_orders_colocated(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the co-bucketed fact table and order dimension, then return monthly sales by status."""
    feeds = Feeds(spark, feed_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    refresh_table(feeds, warehouse, FACT_ORDER_ITEMS)
    refresh_table(feeds, warehouse, DIM_ORDERS)
    return monthly_sales_by_status(spark, warehouse.location)
