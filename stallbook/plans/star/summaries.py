"""Feeds aggregated to one row per order or per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.star.dimensions import (
    unpack_address_key,
    address_key,
    get_customer_addresses,
)
from stallbook.plans.star.sales import (
    aggregate_payments_by_order,
    aggregate_reviews_by_order,
)
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.tables import with_cut_text


def get_primary_addresses(feeds: FeedFrames) -> DataFrame:
    """Return the address that sorts first and the address count for each non-null ``customer_unique_id``."""
    return (
        get_customer_addresses(feeds)
        .filter(F.isnotnull("customer_unique_id"))
        .groupBy("customer_unique_id")
        .agg(F.min(address_key()).alias("address"), F.count("*").alias("address_count"))
        .select("customer_unique_id", *unpack_address_key("address"), "address_count")
        .transform(with_cut_text)
    )


def dim_customers_one_per_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a customer dimension with a unique key, so joins cannot fan out and inflate revenue."""
    return get_primary_addresses(Feeds(spark, feed_dir))


def payments_per_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each order's payment total, maximum installment count and primary payment type."""
    return aggregate_payments_by_order(Feeds(spark, feed_dir)["payments"])


def reviews_per_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each order's mean review score and the integer score stored in the fact table."""
    return aggregate_reviews_by_order(Feeds(spark, feed_dir)["reviews"])
