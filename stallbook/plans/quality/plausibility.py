"""Plausibility checks for values that load successfully but are likely incorrect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
)
from stallbook.functions.times import seconds_between
from stallbook.operators.joins import lookup_join
from stallbook.operators.quantiles import counts_with_quartiles
from stallbook.plans.star.dimensions import build_dim_orders
from stallbook.scratch import materialize
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import truncate_to_width

# Order lifecycle timestamp columns, in their expected chronological order.
ORDER_STEPS = (PURCHASED_AT_COL, APPROVED_AT_COL, SHIPPED_AT_COL, DELIVERED_AT_COL)

# Case- and accent-insensitive Unicode collation; handles both composed and decomposed accents.
INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def find_out_of_order_steps(orders: DataFrame) -> DataFrame:
    """Return the order steps whose timestamp is earlier than the latest timestamp of the preceding steps."""
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.col(step).alias("step_time"),
            F.array_max(F.array(*ORDER_STEPS[:index])).alias("earlier_step_time"),
        )
        for index, step in enumerate(ORDER_STEPS[1:], 1)
    ]
    return (
        orders.select("order_id", F.inline(F.array(*steps)))
        .withColumn(
            "seconds_too_early", seconds_between("step_time", "earlier_step_time")
        )
        .filter(F.col("seconds_too_early") > 0)
    )


def order_sequence_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report out-of-sequence order timestamps, which cause negative handling and transit times."""
    return find_out_of_order_steps(build_dim_orders(Feeds(spark, feed_dir)))


def find_price_outliers(items: DataFrame, factor: int = 10) -> DataFrame:
    """Return prices that are non-positive or more than ``factor`` times above or below the product's median.

    Items with a null product ID have no median, so they are only checked for non-positive prices.
    """
    product_id = F.col("product.product_id")
    price = F.col("price")
    median = F.when(product_id.isNotNull(), F.col("median").cast("decimal(11,3)"))
    problem = (
        F.when(price <= 0, "not positive")
        .when((median > 0) & (price > factor * median), "too high")
        .when(factor * price < median, "too low")
    )
    return (
        counts_with_quartiles(
            items.withColumn("product", F.struct("product_id")), "product", "price"
        )
        .select(product_id, price, median, problem, "count")
        .toDF("product_id", "price", "median_price", "problem", "item_rows")
        .filter(F.isnotnull("problem"))
    )


def price_outliers(spark: SparkSession, feed_dir: str, factor: int = 10) -> DataFrame:
    """Report price outliers per product, such as a misplaced decimal point that inflates revenue."""
    return find_price_outliers(Feeds(spark, feed_dir)["order_items"], factor)


def find_spelling_variants(customers: DataFrame) -> DataFrame:
    """Return city spellings that differ from their state's most frequent form only in case, accents or padding."""
    spellings = materialize(
        customers.dropna(subset=["customer_state", "customer_city"])
        .groupBy(truncate_to_width("customer_state"), "customer_city")
        .agg(F.count("*").alias("row_count"))
    )
    city_key = F.struct(
        "customer_state",
        F.collate(F.trim("customer_city"), INSENSITIVE_COLLATION).alias("name"),
    ).alias("place")
    most_frequent_spelling = F.min(
        F.struct((-F.col("row_count")).alias("rarity"), "customer_city")
    )["customer_city"]
    canonical_cities = spellings.groupBy(city_key).agg(
        most_frequent_spelling.alias("standard_city")
    )
    matched = lookup_join(
        spellings.select("*", city_key), canonical_cities, "place"
    ).drop("place")
    return matched.filter(F.col("customer_city") != F.col("standard_city"))


def city_spelling_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Map customer city variants to their canonical spelling. Variants cause marks on the sales map to show ``*``."""
    return find_spelling_variants(Feeds(spark, feed_dir)["customers"])
