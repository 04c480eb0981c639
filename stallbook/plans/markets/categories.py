"""Performance metrics by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.plans.sellers.performance import build_scorecards
from stallbook.plans.star.sales import with_products
from stallbook.sources.feeds import Feeds


def category_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each category's KPIs, late deliveries and mean review score as a benchmark for sellers."""
    feeds = Feeds(spark, feed_dir)
    return build_scorecards(
        with_products(feeds["order_items"], feeds), feeds, by="product_category_name"
    )
