"""Delivery times by shipping lane and seller, and their relationship to review scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
    delivery_delay_days,
    is_delayed,
)
from stallbook.functions.times import days_between, seconds_between
from stallbook.operators.correlation import correlate
from stallbook.operators.joins import lookup_join
from stallbook.plans.star.dimensions import build_dim_orders
from stallbook.plans.star.sales import aggregate_reviews_by_order
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.tables import truncate_to_width

LANE = ("seller_state", "customer_state")

DURATION_QUANTILES = {
    "p25_seconds": 0.25,
    "p50_seconds": 0.5,
    "p75_seconds": 0.75,
    "p95_seconds": 0.95,
}

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the seller's order count.
QUANTILE_ACCURACY = 1000

# The highest mean score that counts as a poor review.
LOW_SCORE_THRESHOLD = 2


def filter_orders_with_timestamps(
    feeds: FeedFrames, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Return the orders where all ``timestamp_cols`` are non-null."""
    return build_dim_orders(feeds).dropna(subset=list(timestamp_cols))


def build_order_lanes(
    feeds: FeedFrames,
    timestamp_cols: Sequence[str] = (
        PURCHASED_AT_COL,
        SHIPPED_AT_COL,
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
    ),
) -> DataFrame:
    """Return one row per order and lane (seller state to customer state) where all ``timestamp_cols`` are non-null."""
    customer_states = (
        feeds["customers"]
        .select("customer_id", truncate_to_width("customer_state"))
        .dropna()
        .distinct()
    )
    seller_states = (
        feeds["sellers"]
        .select("seller_id", truncate_to_width("seller_state"))
        .dropna()
        .distinct()
    )
    origins = lookup_join(feeds["order_items"], seller_states, "seller_id").select(
        "order_id", "seller_state"
    )
    destinations = lookup_join(
        filter_orders_with_timestamps(feeds, timestamp_cols),
        customer_states,
        "customer_id",
    )
    return destinations.join(origins.distinct(), "order_id")


def delivery_lane_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the mean handling time, mean transit time and late delivery rate per seller and customer state."""
    return (
        build_order_lanes(Feeds(spark, feed_dir))
        .groupBy(*LANE)
        .agg(
            F.count("*").alias("order_count"),
            F.avg(days_between(PURCHASED_AT_COL, SHIPPED_AT_COL)).alias(
                "mean_handling_days"
            ),
            F.avg(days_between(SHIPPED_AT_COL, DELIVERED_AT_COL)).alias(
                "mean_transit_days"
            ),
            F.avg(is_delayed().cast("int")).alias("delayed_share"),
        )
    )


def compute_duration_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of purchase-to-delivery time per seller, in seconds."""
    durations = orders.select(
        "order_id", seconds_between(PURCHASED_AT_COL, DELIVERED_AT_COL).alias("seconds")
    ).dropna()
    seller_stats = (
        items.select("order_id", "seller_id")
        .dropna()
        .distinct()
        .transform(lookup_join, durations, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("seconds").alias("min_seconds"),
            F.percentile_approx(
                "seconds", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DURATION_QUANTILES)
    ]
    return seller_stats.select(
        "seller_id", "order_count", "min_seconds", *quantile_cols, "max_seconds"
    )


def approx_delivery_quartiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the approximate quartiles and 95th percentile of each seller's delivery times, with the min and max."""
    feeds = Feeds(spark, feed_dir)
    return compute_duration_quantiles(build_dim_orders(feeds), feeds["order_items"])


def get_reviewed_order_delays(feeds: FeedFrames) -> DataFrame:
    """Return the mean score and delivery delay in whole days for each order with a review score."""
    scores = aggregate_reviews_by_order(feeds["reviews"]).filter(
        F.isnotnull("mean_score")
    )
    return (
        build_dim_orders(feeds)
        .select("order_id", delivery_delay_days())
        .join(scores, "order_id")
    )


def delay_score_correlation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the correlation between an order's delivery delay in whole days and its mean review score."""
    correlation_stats = correlate(
        get_reviewed_order_delays(Feeds(spark, feed_dir)),
        "delivery_delay",
        "mean_score",
    )
    return correlation_stats.withColumnRenamed("pair_count", "order_count")


def review_score_by_delay(
    spark: SparkSession, feed_dir: str, band_days: int = 3
) -> DataFrame:
    """Return the mean review score and share of poor reviews per delay band. Undelivered orders have a null band."""
    band = (F.floor(F.col("delivery_delay") / band_days) * band_days).cast("int")
    return (
        get_reviewed_order_delays(Feeds(spark, feed_dir))
        .groupBy(band.alias("days_late_from"))
        .agg(
            F.count("*").alias("order_count"),
            F.avg("mean_score").alias("mean_review"),
            F.avg((F.col("mean_score") <= LOW_SCORE_THRESHOLD).cast("int")).alias(
                "poor_review_share"
            ),
        )
    )
