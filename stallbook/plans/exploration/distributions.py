"""Distributions of order statuses, review scores, product categories and customer states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import sum_amount_or_zero
from stallbook.operators.joins import lookup_join
from stallbook.operators.profile import value_counts
from stallbook.operators.ranking import ascending, descending, sort_key, get_top_rows
from stallbook.sources.feeds import FeedFrames, Feeds

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"


def status_counts(feeds: FeedFrames) -> DataFrame:
    return value_counts(feeds["orders"], "order_status", "order_count")


def score_counts(feeds: FeedFrames) -> DataFrame:
    return value_counts(feeds["reviews"], "review_score", "review_count")


def largest_categories(feeds: FeedFrames, count: int = 10) -> DataFrame:
    return _top_n(value_counts(feeds["products"], CATEGORY, "product_count"), count)


def largest_states(feeds: FeedFrames, count: int = 15) -> DataFrame:
    return _top_n(
        value_counts(feeds["customers"], "customer_state", "customer_count"), count
    )


def best_earning_categories(feeds: FeedFrames, count: int = 10) -> DataFrame:
    """Return the top English category names by total item price.

    Untranslated categories are dropped, and duplicate listings are each counted. Prices are pre-aggregated
    before each join to avoid skew from best-selling products or large categories.
    """
    per_product_df = (
        feeds["order_items"].groupBy("product_id").agg(F.sum("price").alias("price"))
    )
    per_category_df = (
        lookup_join(feeds["products"], per_product_df, "product_id")
        .groupBy(CATEGORY)
        .agg(F.sum("price").alias("price"))
    )
    translated_df = per_category_df.join(
        feeds["category_translation"].filter(F.isnotnull(ENGLISH_CATEGORY)), CATEGORY
    )
    return _top_n(
        translated_df.groupBy(ENGLISH_CATEGORY).agg(
            sum_amount_or_zero("price").alias("revenue")
        ),
        count,
    )


def _top_n(df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows of a (label, metric) DataFrame by metric, breaking ties by ascending label."""
    label_col, metric_col = df.columns
    return get_top_rows(
        df, count, sort_key(descending(metric_col), ascending(label_col))
    )


def order_status_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count rows in the orders feed by status, treating spelling variants as distinct values."""
    return status_counts(Feeds(spark, feed_dir))


def review_score_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count reviews by score, including scores outside the range 1 to 5."""
    return score_counts(Feeds(spark, feed_dir))


def top_product_categories(
    spark: SparkSession, feed_dir: str, count: int = 10
) -> DataFrame:
    """Return the categories with the most catalogue entries, using their untranslated names."""
    return largest_categories(Feeds(spark, feed_dir), count)


def top_customer_states(
    spark: SparkSession, feed_dir: str, count: int = 15
) -> DataFrame:
    """Return the states with the most customer records."""
    return largest_states(Feeds(spark, feed_dir), count)


def top_category_revenue(
    spark: SparkSession, feed_dir: str, count: int = 10
) -> DataFrame:
    """Return the product categories with the highest revenue from item prices, using their English names."""
    return best_earning_categories(Feeds(spark, feed_dir), count)
