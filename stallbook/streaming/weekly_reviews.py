"""Streaming aggregation of weekly review scores by delivery timeline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import safe_divide
from stallbook.functions.times import week_start
from stallbook.scratch import materialize
from stallbook.sources.feeds import FEEDS, Feeds, with_parsed_times
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.lookups import TIMELINE_LOOKUP
from stallbook.streaming.runner import (
    BATCH,
    Pace,
    discard,
    is_batch_committed,
    read_stream,
    run,
)

WEEKLY_REVIEWS = Table(
    "weekly_reviews",
    {
        "week_start": "date",
        "delivery_timeline": "string",
        "review_count": "bigint",
        "score_sum": "bigint",
    },
)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews across micro-batches, dropping those without an order ID, score or creation date.

    In update mode, each review is emitted only in the micro-batch where it first appears. An aggregation
    is used instead of ``dropDuplicates`` so that duplicates are combined before the shuffle and a heavily
    resent review cannot become a hot key. The state stores a SHA-256 digest rather than the comment text.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*reviews.columns)), 256))
    return (
        with_parsed_times(reviews.withColumn("digest", digest))
        .dropna(subset=["order_id", "review_score", "review_creation_date"])
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            "digest",
            "order_id",
            "review_score",
            week_start("review_creation_date").alias("week_start"),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def add_reviews(
    feed_dir: str, warehouse: Warehouse, reviews: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch of new reviews into the weekly review counts and score sums."""
    if is_batch_committed(warehouse, WEEKLY_REVIEWS, batch_id):
        discard(reviews)
        return
    # Materialize the batch so its size is known and the streaming state is fully updated however the join runs.
    batch_df = materialize(reviews.select("order_id", "week_start", "review_score"))
    timelines_df = TIMELINE_LOOKUP.rows_for(
        batch_df, Feeds(warehouse.spark, feed_dir), warehouse
    )
    increments_df = timelines_df.join(batch_df, "order_id").select(
        "week_start",
        "delivery_timeline",
        F.lit(1).alias("review_count"),
        F.col("review_score").alias("score_sum"),
    )
    weekly_totals_df = (
        increments_df.unionByName(warehouse.read_or_empty(WEEKLY_REVIEWS))
        .groupBy("week_start", "delivery_timeline")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("score_sum").alias("score_sum"),
        )
    )
    warehouse.replace(WEEKLY_REVIEWS, weekly_totals_df, {BATCH: batch_id})


def stream_review_by_timeliness(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update and return weekly mean scores of deduplicated reviews for delayed, on-time and undelivered orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    reviews = deduplicate_reviews(read_stream(spark, feed_dir, FEEDS["reviews"], pace))
    run(
        reviews,
        partial(add_reviews, feed_dir, warehouse),
        warehouse,
        "weekly_reviews",
        pace,
    )
    mean_score = safe_divide(F.col("score_sum"), F.col("review_count"))
    return (
        warehouse.read_or_empty(WEEKLY_REVIEWS)
        .withColumn("mean_score", mean_score)
        .drop("score_sum")
    )
