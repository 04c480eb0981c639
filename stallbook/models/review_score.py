"""Predict an order's review score from delivery, basket and seller features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    is_delayed,
)
from stallbook.functions.times import date_of, days_between
from stallbook.models.training import (
    HOLDOUT_DAYS,
    ModelDataset,
    fit_ridge_regression,
    get_training_cutoff,
    with_target_encoding,
)
from stallbook.plans.star.dimensions import build_dim_orders
from stallbook.plans.star.sales import aggregate_reviews_by_order
from stallbook.scratch import materialize
from stallbook.sources.feeds import FeedFrames, Feeds

WORST_SCORE = 1.0
MIDDLE_SCORE = 3.0
BEST_SCORE = 5.0

# The statuses of orders that have not reached the customer.
OPEN_STATUSES = ("created", "processing", "shipped", "canceled", "unavailable")


def build_review_dataset(
    feeds: FeedFrames, holdout_days: int = HOLDOUT_DAYS
) -> ModelDataset:
    """Build the features and mean score of each reviewed order, holding out the last ``holdout_days``."""
    scores = aggregate_reviews_by_order(feeds["reviews"]).select(
        "order_id", F.col("mean_score").alias("actual_score")
    )
    orders = build_dim_orders(feeds).select(
        "order_id",
        "order_status",
        PURCHASED_AT_COL,
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
    )
    orders = materialize(orders.join(scores, "order_id", "left"))
    training_label = F.when(
        date_of(PURCHASED_AT_COL) <= F.lit(get_training_cutoff(orders, holdout_days)),
        F.col("actual_score"),
    )
    reviewed_orders = orders.dropna(
        subset=[PURCHASED_AT_COL, "actual_score"]
    ).withColumn("past_score", training_label)
    order_sellers = (
        feeds["order_items"]
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("items"))
    )
    order_sellers = materialize(
        order_sellers.join(reviewed_orders.select("order_id", "past_score"), "order_id")
    )
    basket_features = (
        with_target_encoding(order_sellers, "seller_id", "past_score", "seller_record")
        .groupBy("order_id")
        .agg(
            F.sum("items").alias("items"),
            F.count("seller_id").alias("sellers"),
            F.avg("seller_record").alias("seller_record"),
        )
    )
    features = {
        "is_late": is_delayed(),
        "log_days_late": F.log1p(
            F.greatest(days_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL), F.lit(0))
        ),
        "log_delivery_days": F.log1p(
            F.greatest(days_between(PURCHASED_AT_COL, DELIVERED_AT_COL), F.lit(0))
        ),
        **{f"is_{status}": F.col("order_status") == status for status in OPEN_STATUSES},
        "log_items": F.log1p("items"),
        "has_several_sellers": F.col("sellers") > 1,
        "seller_record": F.col("seller_record"),
    }
    enriched_orders = reviewed_orders.join(basket_features, "order_id", "left")
    return ModelDataset.of(
        enriched_orders, ["order_id", "actual_score"], F.col("past_score"), features
    )


def predict_scores(feeds: FeedFrames, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return the actual mean score and predicted score of each reviewed order in the last ``holdout_days``."""
    dataset = build_review_dataset(feeds, holdout_days)
    score = fit_ridge_regression(dataset, MIDDLE_SCORE).score()
    clipped_score = F.least(F.greatest(score, F.lit(WORST_SCORE)), F.lit(BEST_SCORE))
    return dataset.held_out.select(
        "order_id", "actual_score", clipped_score.alias("predicted_score")
    )


def review_score_model(
    spark: SparkSession, feed_dir: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on delivery, basket and seller features, and predict review scores for recent orders."""
    return predict_scores(Feeds(spark, feed_dir), holdout_days)


def review_score_factors(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate each feature's effect on review scores, training on all orders.

    Returns each feature's coefficient (points per unit), mean, and effect per standard deviation.
    """
    dataset = build_review_dataset(Feeds(spark, feed_dir), holdout_days=0)
    factors = [
        F.struct(
            F.lit(name).alias("factor"),
            F.lit(weight).alias("points_per_unit"),
            F.avg(name).alias("mean_value"),
            (weight * F.stddev_pop(name)).alias("points_per_deviation"),
        )
        for name, weight in fit_ridge_regression(dataset, MIDDLE_SCORE).weights.items()
    ]
    return dataset.training.agg(F.array(*factors).alias("factors")).select(
        F.inline("factors")
    )
