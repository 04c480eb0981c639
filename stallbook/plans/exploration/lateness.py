"""Analysis of the relationship between delivery delays and review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.delivery import delivery_delay_days, delivery_timeliness
from stallbook.operators.joins import lookup_join
from stallbook.operators.quantiles import compute_box_plot_stats
from stallbook.sources.feeds import FeedFrames, Feeds, with_parsed_times


def join_reviews_with_delays(feeds: FeedFrames) -> DataFrame:
    """Return one row per matching order row and review, with the delay in whole days and a timeliness label."""
    delays_df = with_parsed_times(feeds["orders"]).select(
        "order_id", delivery_delay_days(), delivery_timeliness()
    )
    return delays_df.join(feeds["reviews"], "order_id").select(
        "order_id", "review_score", "delivery_delay", "delivery_timeliness"
    )


def score_boxes(feeds: FeedFrames) -> DataFrame:
    """Compute box plot statistics of review scores by delivery timeliness.

    Equivalent to aggregating ``join_reviews_with_delays``, but uses order row counts as weights to avoid join fan-out.
    """
    order_counts_df = (
        with_parsed_times(feeds["orders"])
        .groupBy("order_id", delivery_timeliness())
        .count()
    )
    stats_df = compute_box_plot_stats(
        lookup_join(feeds["reviews"], order_counts_df, "order_id"),
        "delivery_timeliness",
        "review_score",
        "count",
    )
    return stats_df.withColumnRenamed("value_count", "review_count")


def review_delivery_delays(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join each review with its order's delivery delay in whole days and a timeliness label."""
    return join_reviews_with_delays(Feeds(spark, feed_dir))


def review_box_by_timeliness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return box plot statistics of review scores for delayed and on-time deliveries."""
    return score_boxes(Feeds(spark, feed_dir))
