"""Seller performance metrics: scorecards and rolling revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.delivery import PURCHASED_AT_COL, is_delayed
from stallbook.functions.money import (
    TOTAL_TYPE,
    average_order_value,
    sum_amount,
    sum_amount_or_zero,
)
from stallbook.functions.times import date_of
from stallbook.operators.joins import lookup_join
from stallbook.plans.star.dimensions import CUSTOMER, build_dim_orders
from stallbook.plans.star.sales import (
    count_order_lines,
    build_item_sales,
    aggregate_reviews_by_order,
    join_items_with_line_counts,
)
from stallbook.sources.feeds import FeedFrames, Feeds


def get_seller_sales(feeds: FeedFrames, *line_columns: str) -> DataFrame:
    """Return the ``build_item_sales`` rows with a non-null seller ID."""
    return build_item_sales(feeds, *line_columns).filter(F.isnotnull("seller_id"))


def build_scorecards(items: DataFrame, feeds: FeedFrames, by: str) -> DataFrame:
    """Aggregate sales, orders, customers, revenue, late orders and mean order review score by an ``items`` column.

    Grouping sets aggregate the sales per (``by``, order) and per (``by``, customer) in one pass;
    the distinct counts and per-order metrics are then simple aggregates of those rows.
    """
    delays = build_dim_orders(feeds).select("order_id", is_delayed().alias("delayed"))
    order_metrics = delays.join(
        aggregate_reviews_by_order(feeds["reviews"]), "order_id", "left"
    )
    sales = join_items_with_line_counts(
        items,
        lookup_join(count_order_lines(feeds, CUSTOMER), order_metrics, "order_id"),
    )
    preaggregated = sales.groupingSets(
        [[by, "order_id"], [by, CUSTOMER]], by, "order_id", CUSTOMER
    ).agg(
        F.sum("item_rows").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.max("delayed").alias("delayed"),
        F.max("mean_score").alias("mean_score"),
    )

    def order_level_value(col_name: str) -> Column:
        return F.when(F.isnotnull("order_id"), F.col(col_name))

    scorecards = preaggregated.groupBy(by).agg(
        F.sum(order_level_value("items")).alias("item_rows"),
        F.count("order_id").alias("total_orders"),
        F.count(CUSTOMER).alias("customer_count"),
        sum_amount(order_level_value("revenue")).alias("revenue"),
        F.count_if(order_level_value("delayed")).alias("delayed_orders"),
        F.avg(order_level_value("mean_score")).alias("mean_review"),
    )
    metric_cols = ("item_rows", "total_orders", "customer_count", "revenue")
    return scorecards.select(
        by, *metric_cols, average_order_value(), "delayed_orders", "mean_review"
    )


def seller_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report each seller's sales KPIs, late deliveries and mean review score."""
    feeds = Feeds(spark, feed_dir)
    return build_scorecards(
        feeds["order_items"].filter(F.isnotnull("seller_id")), feeds, by="seller_id"
    )


def compute_rolling_revenue(sales: DataFrame, days: int = 30) -> DataFrame:
    """Compute daily revenue, plus rolling revenue and distinct orders over ``days`` days, per seller and sale date.

    Each order emits +1 when it enters the rolling window and -1 when it leaves, so the distinct count
    is a running sum over days. This avoids collecting or duplicating sets of orders.
    """
    daily_order_revenue = (
        sales.filter(F.isnotnull("order_purchase_timestamp"))
        .groupBy(
            "order_id",
            "seller_id",
            F.unix_date(date_of("order_purchase_timestamp")).alias("day"),
        )
        .agg(F.sum("revenue").alias("revenue"))
    )
    day = F.col("day")
    # An order with multiple dates is counted again only after its previous date has left the window.
    entry_day = F.greatest(
        day,
        F.lag(day).over(Window.partitionBy("order_id", "seller_id").orderBy(day))
        + days,
    )

    def build_event(event_day: Column, delta: int) -> Column:
        return F.struct(event_day.alias("day"), F.lit(delta).alias("change"))

    events = daily_order_revenue.withColumn("enters", entry_day).select(
        "seller_id",
        "revenue",
        F.inline(
            F.array(
                build_event(day, 0),
                build_event(F.col("enters"), 1),
                build_event(day + days, -1),
            )
        ),
    )
    is_sale = F.col("change") == 0
    daily_totals = events.groupBy("seller_id", "day").agg(
        F.bool_or(is_sale).alias("has_sales"),
        sum_amount_or_zero(F.when(is_sale, F.col("revenue"))).alias("revenue"),
        F.sum("change").alias("change"),
    )
    # Each window partition has at most one row per calendar day, regardless of the seller's sales volume.
    seller_window = Window.partitionBy("seller_id").orderBy(day)
    return (
        daily_totals.select(
            "seller_id",
            F.date_from_unix_date(day).alias("purchase_date"),
            "revenue",
            F.sum("revenue")
            .over(seller_window.rangeBetween(1 - days, 0))
            .cast(TOTAL_TYPE)
            .alias(f"revenue_{days}d"),
            F.sum("change").over(seller_window).alias(f"orders_{days}d"),
            "has_sales",
        )
        .filter("has_sales")
        .drop("has_sales")
    )


def seller_rolling_revenue(
    spark: SparkSession, feed_dir: str, days: int = 30
) -> DataFrame:
    """Report each seller's daily revenue, with rolling revenue and order counts over the last ``days`` days."""
    return compute_rolling_revenue(
        get_seller_sales(Feeds(spark, feed_dir), PURCHASED_AT_COL), days
    )
