"""Customer address history and identity resolution."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup_join
from stallbook.operators.periods import validity_periods
from stallbook.plans.customers.segments import segment_customers
from stallbook.plans.star.dimensions import CUSTOMER, unpack_address_key, address_key
from stallbook.plans.star.sales import build_customer_sales
from stallbook.sources.feeds import Feeds, with_parsed_times


def build_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build each customer's address history as contiguous, non-overlapping validity periods (SCD Type 2).

    Ties on purchase timestamp resolve to the lowest address key.
    """
    purchase_addresses = (
        lookup_join(with_parsed_times(orders), customers.distinct(), "customer_id")
        .dropna(subset=[CUSTOMER, "order_purchase_timestamp"])
        .groupBy(CUSTOMER, "order_purchase_timestamp")
        .agg(F.min(address_key()).alias("address"))
    )
    periods = validity_periods(
        purchase_addresses, CUSTOMER, "order_purchase_timestamp", "address"
    )
    return periods.select(
        CUSTOMER, "valid_from", "valid_to", *unpack_address_key("address")
    )


def customer_address_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build customer address history from the feeds, so that a sale can be joined to exactly one address."""
    feeds = Feeds(spark, feed_dir)
    return build_address_history(feeds["orders"], feeds["customers"])


def find_linked_customers(customers: DataFrame) -> DataFrame:
    """Return customers linked by shared ``customer_id`` values, with each group's minimum unique id as ``group_id``.

    Customers sharing a ``customer_id`` are linked to their minimum unique id rather than pairwise. Only
    linked customers, a small minority, are included in the connected components computation.
    """
    accounts = customers.select("customer_id", CUSTOMER).filter(F.isnotnull(CUSTOMER))
    shared_accounts = (
        accounts.groupBy("customer_id")
        .agg(
            F.min(CUSTOMER).alias("first_person"), F.max(CUSTOMER).alias("last_person")
        )
        .filter(F.col("first_person") != F.col("last_person"))
    )
    edges = lookup_join(accounts, shared_accounts, "customer_id")
    return connected_components(edges, CUSTOMER, "first_person").toDF(
        CUSTOMER, "group_id"
    )


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Return the group id and size for every known customer. Unlinked customers form singleton groups."""
    members = find_linked_customers(customers)
    members_with_size = lookup_join(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )
    return (
        customers.select(CUSTOMER)
        .dropna()
        .distinct()
        .join(members_with_size, CUSTOMER, "left")
        .select(
            CUSTOMER,
            F.coalesce("group_id", CUSTOMER).alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def customer_identity_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Group customer ids linked by merged accounts, so that value can be aggregated per resolved buyer."""
    return build_identity_groups(Feeds(spark, feed_dir)["customers"])


def buyer_rfm(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute RFM scores (5 is best) and labels per identity group. Orders shared within a group count once."""
    feeds = Feeds(spark, feed_dir)
    customers_with_group = feeds["customers"].join(
        find_linked_customers(feeds["customers"]), CUSTOMER, "left"
    )
    buyers = customers_with_group.select(
        "customer_id", F.coalesce("group_id", CUSTOMER).alias(CUSTOMER)
    ).distinct()
    segments = segment_customers(
        build_customer_sales(ChainMap({"customers": buyers}, feeds))
    )
    return segments.withColumnRenamed(CUSTOMER, "group_id")
