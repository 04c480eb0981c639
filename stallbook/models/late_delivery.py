"""Predict at purchase time whether an order will arrive after its estimated delivery date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
    is_delayed,
)
from stallbook.functions.times import date_of, days_between
from stallbook.models.training import (
    HOLDOUT_DAYS,
    ModelDataset,
    fit_logistic_regression,
    get_training_cutoff,
    with_target_encoding,
)
from stallbook.operators.joins import lookup_join
from stallbook.plans.logistics.places import with_distance
from stallbook.plans.star.dimensions import build_dim_orders
from stallbook.scratch import materialize
from stallbook.sources.feeds import FeedFrames, Feeds


def predict_delays(feeds: FeedFrames, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return the actual outcome and predicted delay probability for each delivered order in the last ``holdout_days``.

    Features are the promised lead time, the shipping distance, the sellers' historical handling time,
    and the historical transit time to the customer's state.
    """
    orders = _get_delivered_orders(feeds, holdout_days)
    order_sellers = feeds["order_items"].select("order_id", "seller_id").distinct()
    shipments = with_distance(order_sellers.join(orders, "order_id"), feeds)
    shipments = materialize(
        shipments.select("order_id", "seller_id", "handling_days", "distance_km")
    )
    # Take the maximum per order, since the slowest shipment determines the delay.
    shipment_features = (
        with_target_encoding(shipments, "seller_id", "handling_days", "slow_seller")
        .groupBy("order_id")
        .agg(
            F.max("slow_seller").alias("slow_seller"),
            F.max("distance_km").alias("distance_km"),
        )
    )
    order_features = with_target_encoding(
        orders, "state", "transit_days", "slow_state"
    ).join(shipment_features, "order_id", "left")
    # Log-transform the distance so outliers from badly geocoded zip codes don't dominate.
    log_distance = F.log1p("distance_km")
    features = {
        "promised_days": F.col("promised_days"),
        "log_distance": log_distance,
        "unknown_distance": log_distance.isNull(),
        "slow_seller": F.col("slow_seller"),
        "slow_state": F.col("slow_state"),
    }
    label = F.when(F.col("is_past"), F.col("is_delayed"))
    dataset = ModelDataset.of(
        order_features, ["order_id", "is_delayed"], label, features
    )
    return dataset.held_out.select(
        "order_id",
        "is_delayed",
        fit_logistic_regression(dataset).alias("delay_probability"),
    )


def _get_delivered_orders(feeds: FeedFrames, holdout_days: int) -> DataFrame:
    """Return orders with a known outcome and their destinations. Only training rows get handling and transit times."""
    destinations = (
        feeds["customers"]
        .groupBy("customer_id")
        .agg(F.min("customer_zip_code_prefix"), F.min("customer_state"))
        .toDF("customer_id", "customer_zip_code_prefix", "state")
    )
    orders = lookup_join(build_dim_orders(feeds), destinations, "customer_id", "left")
    orders = materialize(orders.drop("customer_id", "order_status", APPROVED_AT_COL))
    is_training = date_of(PURCHASED_AT_COL) <= F.lit(
        get_training_cutoff(orders, holdout_days)
    )
    return orders.dropna(
        subset=[PURCHASED_AT_COL, DELIVERED_AT_COL, ESTIMATED_DELIVERY_COL]
    ).select(
        "order_id",
        "customer_zip_code_prefix",
        "state",
        is_training.alias("is_past"),
        is_delayed().alias("is_delayed"),
        days_between(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL).alias("promised_days"),
        F.when(is_training, days_between(PURCHASED_AT_COL, SHIPPED_AT_COL)).alias(
            "handling_days"
        ),
        F.when(is_training, days_between(SHIPPED_AT_COL, DELIVERED_AT_COL)).alias(
            "transit_days"
        ),
    )


def late_delivery_model(
    spark: SparkSession, feed_dir: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train a late delivery classifier on features known at purchase time and score the holdout orders."""
    return predict_delays(Feeds(spark, feed_dir), holdout_days)
