"""Reconciliation checks that measure discrepancies between metrics that should match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import delivery_timeline, delivery_timeliness
from stallbook.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    sum_amount,
    sum_amount_or_zero,
)
from stallbook.operators.joins import lookup_join
from stallbook.plans.star.dimensions import (
    CUSTOMER,
    address_key,
    build_dim_orders,
    get_customer_addresses,
)
from stallbook.plans.star.sales import build_customer_sales
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import truncate_to_width


def find_unreconciled_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no items, no payments, or payments that differ from price plus freight by a cent or more."""
    billed_amounts = items.select(
        "order_id",
        (zero_if_null("price") + zero_if_null("freight_value")).alias("billed"),
    )
    paid_amounts = payments.select(
        "order_id", zero_if_null("payment_value").alias("paid")
    )
    balances = (
        billed_amounts.unionByName(paid_amounts, allowMissingColumns=True)
        .filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(sum_amount("billed").alias("billed"), sum_amount("paid").alias("paid"))
        .withColumn(
            "difference",
            (zero_if_null("paid") - zero_if_null("billed")).cast(TOTAL_TYPE),
        )
    )
    problem = (
        F.when(F.isnull("billed"), "no items")
        .when(F.isnull("paid"), "no payments")
        .when(F.col("difference") > 0, "overpaid")
        .when(F.col("difference") < 0, "underpaid")
    )
    classified_orders = balances.select(
        "order_id", problem.alias("problem"), "billed", "paid", "difference"
    )
    return classified_orders.filter(F.isnotnull("problem"))


def payment_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report orders whose payments don't reconcile with their item prices and freight."""
    feeds = Feeds(spark, feed_dir)
    return find_unreconciled_orders(feeds["order_items"], feeds["payments"])


def state_revenue_overcount(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare state revenue counted once per address (as in reports) with once per customer at their main address."""
    feeds = Feeds(spark, feed_dir)
    customer_revenue = (
        build_customer_sales(feeds)
        .groupBy(CUSTOMER)
        .agg(F.sum("revenue").alias("revenue"))
    )
    main_addresses = (
        feeds["customers"]
        .groupBy(CUSTOMER)
        .agg(F.min(address_key()).alias("main_address"))
    )
    main_address_revenue = F.when(
        address_key() == F.col("main_address"), F.col("revenue")
    )
    return (
        lookup_join(
            get_customer_addresses(feeds),
            customer_revenue.join(main_addresses, CUSTOMER),
            CUSTOMER,
        )
        .groupBy(truncate_to_width("customer_state"))
        .agg(
            sum_amount_or_zero("revenue").alias("reported_revenue"),
            sum_amount_or_zero(main_address_revenue).alias("single_revenue"),
        )
        .withColumn(
            "overcount",
            (F.col("reported_revenue") - F.col("single_revenue")).cast(TOTAL_TYPE),
        )
    )


def timeliness_rule_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count orders per pair of labels assigned by the dashboard and study definitions of late delivery."""
    orders = build_dim_orders(Feeds(spark, feed_dir))
    return orders.groupBy(delivery_timeline(), delivery_timeliness()).agg(
        F.count("*").alias("order_count")
    )
