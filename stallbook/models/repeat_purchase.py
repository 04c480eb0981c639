"""Predict which customers will make a repeat purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import PURCHASED_AT_COL
from stallbook.functions.times import date_of
from stallbook.models.training import (
    HOLDOUT_DAYS,
    ModelDataset,
    fit_logistic_regression,
    get_training_cutoff,
)
from stallbook.plans.star.dimensions import CUSTOMER
from stallbook.plans.star.sales import build_customer_sales
from stallbook.scratch import materialize
from stallbook.sources.feeds import Feeds


def predict_repeat_purchases(
    sales: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each customer's repeat purchase probability as of ``holdout_days`` ago, along with the actual outcome.

    The model trains on a snapshot taken another ``holdout_days`` earlier, so all training labels are known
    by the cutoff. Sales after the cutoff are used only to report ``bought_again``.
    """
    sales = materialize(
        sales.filter(F.isnotnull(PURCHASED_AT_COL)).select(
            CUSTOMER, "order_id", PURCHASED_AT_COL, "revenue"
        )
    )
    days_before_cutoff = F.datediff(
        F.lit(get_training_cutoff(sales, holdout_days)), date_of(PURCHASED_AT_COL)
    )
    age_days = F.col("age")
    is_history = age_days >= 0
    customers = (
        sales.filter(F.isnotnull(CUSTOMER))
        .withColumn("for_training", F.explode(F.lit([True, False])))
        .filter(~F.col("for_training") | (days_before_cutoff >= 0))
        .withColumn(
            "age",
            days_before_cutoff
            - F.when(F.col("for_training"), holdout_days).otherwise(0),
        )
        .groupBy(CUSTOMER, "for_training")
        .agg(
            F.min(F.when(is_history, age_days)).alias("recency"),
            F.max(F.when(is_history, age_days)).alias("tenure"),
            F.count_distinct(F.when(is_history, F.col("order_id"))).alias("frequency"),
            F.sum(F.when(is_history, F.col("revenue"))).alias("monetary"),
            F.bool_or(~is_history).alias("bought_again"),
        )
        .filter(F.isnotnull("recency"))
    )
    features = {
        "days_away": F.col("recency"),
        "log_days_away": F.log1p("recency"),
        "log_days_active": F.log1p(F.col("tenure") - F.col("recency")),
        "log_orders": F.log("frequency"),
        "has_returned_before": F.col("frequency") > 1,
        "log_order_value": F.log1p(
            F.greatest(F.col("monetary") / F.col("frequency"), F.lit(0))
        ),
    }
    output_cols = [CUSTOMER, "recency", "frequency", "bought_again"]
    dataset = ModelDataset.of(
        customers,
        output_cols,
        F.when(F.col("for_training"), F.col("bought_again")),
        features,
    )
    return dataset.held_out.select(
        *output_cols, fit_logistic_regression(dataset).alias("repeat_probability")
    )


def repeat_purchase_model(
    spark: SparkSession, feed_dir: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train a repeat purchase classifier on purchase history to identify customers at risk of churn."""
    return predict_repeat_purchases(
        build_customer_sales(Feeds(spark, feed_dir)), holdout_days
    )
