"""Order metrics by payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import zero_if_null, sum_amount_or_zero
from stallbook.operators.shares import with_share_of_total
from stallbook.plans.star.sales import aggregate_payments_by_order, order_sales
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import truncate_to_width


def compute_payment_mix(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the order count, amount paid, mean installments and order share per primary payment type."""
    payment_type_stats = (
        sales.select("order_id")
        .distinct()
        .join(aggregate_payments_by_order(payments), "order_id", "left")
        .groupBy(truncate_to_width("payment_type"))
        .agg(
            F.count("*").alias("order_count"),
            sum_amount_or_zero("payment_value").alias("paid"),
            F.avg(zero_if_null("payment_installments")).alias("mean_installments"),
        )
    )
    return with_share_of_total(payment_type_stats, "order_count", "order_share")


def payment_type_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarize orders, amounts and installments by payment type, counting each order once rather than per item."""
    feeds = Feeds(spark, feed_dir)
    return compute_payment_mix(order_sales(feeds), feeds["payments"])
