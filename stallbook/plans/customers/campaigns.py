"""Campaign audience selection and product category targeting."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import sum_amount
from stallbook.operators.dedup import first_per_key
from stallbook.operators.ranking import ascending, descending, sort_key
from stallbook.plans.customers.rfm import MEASURES
from stallbook.plans.customers.segments import SEGMENT_LABELS, segment_customers
from stallbook.plans.star.dimensions import CUSTOMER
from stallbook.plans.star.sales import (
    build_customer_sales,
    build_item_sales,
    with_products,
)
from stallbook.scratch import materialize
from stallbook.sources.feeds import Feeds

TARGET_SEGMENT_LABELS = tuple(dict.fromkeys(SEGMENT_LABELS.values()))


def get_top_category_per_customer(sales: DataFrame) -> DataFrame:
    """Return each customer's highest-revenue category and its revenue, breaking ties by category name ascending."""
    category_revenue = (
        sales.dropna(subset=["product_category_name", "revenue"])
        .groupBy(CUSTOMER, F.col("product_category_name").alias("favourite_category"))
        .agg(sum_amount("revenue").alias("category_revenue"))
    )
    return first_per_key(
        category_revenue,
        CUSTOMER,
        sort_key(descending("category_revenue"), ascending("favourite_category")),
    )


def campaign_audience(
    spark: SparkSession, feed_dir: str, labels: Sequence[str] = TARGET_SEGMENT_LABELS
) -> DataFrame:
    """Return the target customers (champions, at-risk and new by default), each with a category to advertise."""
    feeds = Feeds(spark, feed_dir)
    target_customers = segment_customers(build_customer_sales(feeds)).filter(
        F.col("segment_label").isin(list(labels))
    )
    audience = materialize(
        target_customers.select(CUSTOMER, "segment_label", *MEASURES)
    )
    accounts = feeds["customers"].join(audience, CUSTOMER, "left_semi")
    purchases = with_products(
        build_item_sales(ChainMap({"customers": accounts}, feeds), CUSTOMER), feeds
    )
    return audience.join(get_top_category_per_customer(purchases), CUSTOMER, "left")
