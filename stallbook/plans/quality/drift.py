"""Drift between the stored fact table and the result of a full refresh.

Incremental loads append the sales of new order lines. They don't reprocess existing orders, so
late-arriving items, payments and reviews are missing until the next full refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import item_revenue, sum_amount_or_zero
from stallbook.functions.times import month_of
from stallbook.plans.star.sales import build_fact
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import FACT_ORDER_ITEMS
from stallbook.sources.warehouse import Warehouse


def compute_monthly_drift(stored_fact: DataFrame, rebuilt_fact: DataFrame) -> DataFrame:
    """Count matching, missing and stale fact rows per purchase month, with the revenue change from a refresh.

    A row with a changed value counts as both missing and stale. Both tables are counted in one aggregation.
    """
    combined = stored_fact.withColumn("is_stored", F.lit(True)).unionByName(
        rebuilt_fact.withColumn("is_stored", F.lit(False))
    )
    row_counts = combined.groupBy(*stored_fact.columns).agg(
        F.count_if("is_stored").alias("stored"),
        F.count_if(~F.col("is_stored")).alias("fresh"),
    )
    match_count = F.least("stored", "fresh")
    return row_counts.groupBy(
        month_of("order_purchase_timestamp").alias("purchase_month")
    ).agg(
        F.sum(match_count).alias("matching_rows"),
        F.sum(F.col("fresh") - match_count).alias("missing_rows"),
        F.sum(F.col("stored") - match_count).alias("stale_rows"),
        sum_amount_or_zero((F.col("fresh") - F.col("stored")) * item_revenue()).alias(
            "revenue_change"
        ),
    )


def fact_drift_audit(
    spark: SparkSession, feed_dir: str, warehouse_dir: str
) -> DataFrame:
    """Compare the stored fact table with the source feeds by month to determine when a full refresh is needed."""
    return compute_monthly_drift(
        Warehouse(spark, warehouse_dir).read(FACT_ORDER_ITEMS),
        build_fact(Feeds(spark, feed_dir)),
    )
