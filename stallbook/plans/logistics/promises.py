"""Causes of late deliveries and recommended delivery lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
    is_delayed,
)
from stallbook.functions.money import safe_divide
from stallbook.functions.times import (
    SECONDS_PER_DAY,
    date_of,
    days_between,
    seconds_between,
)
from stallbook.operators.joins import lookup_join
from stallbook.plans.logistics.times import (
    LANE,
    build_order_lanes,
    filter_orders_with_timestamps,
)
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import TIME


def recommend_promised_days(
    order_lanes: DataFrame, on_time_percent: int = 95
) -> DataFrame:
    """Return each lane's mean promised lead time and the shortest one that ``on_time_percent`` of its orders would meet.

    Delivery estimates fall at midnight, so days are counted from the start of the purchase date. Orders are
    pre-aggregated by lead time in days, so window size is bounded by the date range rather than order volume.
    """
    lead_time_stats = (
        order_lanes.withColumn("start", date_of(PURCHASED_AT_COL).cast(TIME))
        .groupBy(
            *LANE, F.ceil(days_between("start", DELIVERED_AT_COL)).alias("needed_days")
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~is_delayed()).alias("on_time"),
            F.sum(days_between("start", ESTIMATED_DELIVERY_COL)).alias("promised_days"),
        )
    )
    lane_window = Window.partitionBy(*LANE)
    order_count = F.sum("orders")
    meets_target = 100 * order_count.over(
        lane_window.orderBy("needed_days")
    ) >= on_time_percent * order_count.over(lane_window)
    return (
        lead_time_stats.withColumn(
            "sufficient_days", F.when(meets_target, F.col("needed_days"))
        )
        .groupBy(*LANE)
        .agg(
            order_count.alias("order_count"),
            safe_divide(F.sum("on_time"), order_count).alias("on_time_share"),
            safe_divide(F.sum("promised_days"), order_count).alias(
                "mean_promised_days"
            ),
            F.min("sufficient_days").alias("advised_days"),
        )
    )


def delivery_promise_advice(
    spark: SparkSession, feed_dir: str, on_time_percent: int = 95
) -> DataFrame:
    """Compare each lane's promised lead time with the lead time needed to meet the on-time target."""
    return recommend_promised_days(
        build_order_lanes(
            Feeds(spark, feed_dir),
            [PURCHASED_AT_COL, DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL],
        ),
        on_time_percent,
    )


def late_delivery_causes(
    spark: SparkSession, feed_dir: str, handling_days: int = 3
) -> DataFrame:
    """Count each seller's late orders by cause: seller handling, carrier transit or unknown.

    A late order is attributed to handling if it would have been on time had it shipped within ``handling_days``.
    The cause is unknown if the purchase or shipping timestamp is missing or invalid.
    """
    feeds = Feeds(spark, feed_dir)
    excess_handling_seconds = (
        seconds_between(PURCHASED_AT_COL, SHIPPED_AT_COL)
        - handling_days * SECONDS_PER_DAY
    )
    orders = filter_orders_with_timestamps(
        feeds, [DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL]
    ).select(
        "order_id",
        is_delayed().alias("is_late"),
        F.when(
            is_delayed(),
            seconds_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL)
            <= excess_handling_seconds,
        ).alias("by_handling"),
    )
    order_sellers = (
        feeds["order_items"].select("order_id", "seller_id").dropna().distinct()
    )
    return (
        lookup_join(order_sellers, orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_late").alias("late_orders"),
            F.count_if("by_handling").alias("late_by_handling"),
            F.count_if(~F.col("by_handling")).alias("late_in_transit"),
            F.count_if(F.col("is_late") & F.isnull("by_handling")).alias(
                "late_for_unknown_cause"
            ),
        )
    )
