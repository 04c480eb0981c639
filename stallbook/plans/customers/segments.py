"""Marketing segmentation based on RFM scores (5 is best)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import TOTAL_TYPE, sum_amount_or_zero
from stallbook.functions.times import date_of
from stallbook.operators.ranking import ascending, descending, sort_key, get_top_rows
from stallbook.operators.shares import with_share_of_total
from stallbook.operators.tiles import with_ntiles
from stallbook.plans.customers import rfm
from stallbook.plans.star.dimensions import CUSTOMER
from stallbook.plans.star.sales import build_customer_sales
from stallbook.scratch import materialize
from stallbook.session import run_concurrently
from stallbook.sources.feeds import Feeds

# Segments targeted by marketing; all others are labelled 'Other'.
SEGMENT_LABELS = {"555": "Champions", "155": "At-Risk", "255": "At-Risk", "511": "New"}


def segment_customers(sales: DataFrame) -> DataFrame:
    """Compute RFM measures, scores (5 is best), segment and label for every known customer."""
    scored = rfm.with_segment(
        with_ntiles(
            rfm.compute_known_customer_measures(sales),
            rfm.best_last_orderings(),
            rfm.NUM_TILES,
        )
    )
    label_map = F.map_from_arrays(
        F.lit(list(SEGMENT_LABELS)), F.lit(list(SEGMENT_LABELS.values()))
    )
    return scored.withColumn(
        "segment_label",
        F.coalesce(F.try_element_at(label_map, "rfm_segment"), F.lit("Other")),
    )


def rfm_segment_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score every customer (5 is best) and label the champion, at-risk and new segments."""
    return segment_customers(build_customer_sales(Feeds(spark, feed_dir)))


def rfm_best_customers(
    spark: SparkSession, feed_dir: str, count: int = 10
) -> DataFrame:
    """Return the most valuable customers, ranked by monetary, frequency and recency score, then by total spend."""
    scored = rfm_segment_labels(spark, feed_dir).select(
        CUSTOMER, *rfm.MEASURES, *rfm.SCORES
    )
    key = sort_key(
        *map(descending, reversed(rfm.SCORES)),
        descending("monetary"),
        ascending(CUSTOMER),
    )
    return get_top_rows(scored, count, key)


def rfm_segment_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute customer count, revenue, revenue share, and mean recency and frequency per segment."""
    segment_metrics = (
        rfm_segment_labels(spark, feed_dir)
        .groupBy("rfm_segment", "segment_label")
        .agg(
            F.count("*").alias("customer_count"),
            sum_amount_or_zero("monetary").alias("revenue"),
            F.avg("recency").alias("mean_recency"),
            F.avg("frequency").alias("mean_frequency"),
        )
    )
    return with_share_of_total(segment_metrics, "revenue", "revenue_share").select(
        "rfm_segment",
        "segment_label",
        "customer_count",
        "revenue",
        "revenue_share",
        "mean_recency",
        "mean_frequency",
    )


def rfm_score_ranges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the value range per measure and score. Ties are broken by customer id, so adjacent scores can share a value."""
    score_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.col(score).alias("score"),
            F.col(name).cast(TOTAL_TYPE).alias("value"),
        )
        for name, score in zip(rfm.MEASURES, rfm.SCORES, strict=True)
    ]
    return (
        rfm_segment_labels(spark, feed_dir)
        .select(F.inline(F.array(*score_structs)))
        .groupBy("measure", "score")
        .agg(
            F.count("*").alias("customer_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def rfm_segment_migration(
    spark: SparkSession, feed_dir: str, days: int = 90
) -> DataFrame:
    """Count customer transitions between segments over the last ``days`` days.

    Previous segments are scored as of the cutoff date; ``none`` marks customers acquired after it.
    """
    sales = build_customer_sales(Feeds(spark, feed_dir)).select(
        CUSTOMER, "order_id", "order_purchase_timestamp", "revenue"
    )
    sales = materialize(sales)
    purchase_date = date_of("order_purchase_timestamp")
    cutoff_date = sales.agg(F.date_sub(F.max(purchase_date), days)).first()[0]
    snapshots = (sales.filter(purchase_date <= F.lit(cutoff_date)), sales)
    previous, current = run_concurrently(
        spark, [partial(segment_customers, snapshot) for snapshot in snapshots]
    )
    return (
        current.select(CUSTOMER, F.col("rfm_segment").alias("to_segment"))
        .join(previous.select(CUSTOMER, "rfm_segment"), CUSTOMER, "left")
        .groupBy(
            F.coalesce("rfm_segment", F.lit("none")).alias("from_segment"), "to_segment"
        )
        .agg(F.count("*").alias("customer_count"))
    )
