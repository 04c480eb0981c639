"""Cohort retention by month of first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.money import safe_divide, sum_amount
from stallbook.functions.times import month_of
from stallbook.plans.star.sales import build_customer_sales
from stallbook.sources.feeds import Feeds


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by cohort and months since first purchase.

    Sales are first aggregated to one row per customer and month, so the partition size of both windows
    is bounded by the number of months.
    """
    monthly_activity = (
        sales.dropna(subset=["customer_unique_id", "order_purchase_timestamp"])
        .groupBy(
            "customer_unique_id", month_of("order_purchase_timestamp").alias("month")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    cohort_metrics = monthly_activity.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(
        F.count("*").alias("active_customers"), sum_amount("revenue").alias("revenue")
    )
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort from the feeds."""
    return retention_by_cohort(build_customer_sales(Feeds(spark, feed_dir)))
