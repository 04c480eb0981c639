"""Recency, frequency and monetary value (RFM) measures and quintile scores per customer.

There are two scoring conventions: 1 is best in the warehouse and its reports, while 5 is best in the
marketing segments (``plans.customers.segments``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import sum_amount
from stallbook.functions.times import date_of
from stallbook.operators.ranking import ascending, descending, sort_key
from stallbook.operators.tiles import with_ntiles
from stallbook.plans.star.dimensions import CUSTOMER, build_dim_customers
from stallbook.plans.star.sales import build_customer_sales, with_revenue
from stallbook.scratch import materialize
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import CUSTOMER_RFM, DIM_CUSTOMERS, FACT_ORDER_ITEMS
from stallbook.sources.warehouse import Warehouse

MEASURES = ("recency", "frequency", "monetary")
SCORES = ("recency_score", "frequency_score", "monetary_score")
NUM_TILES = 5


def aggregate_purchases(
    sales: DataFrame, group_cols: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Compute the last purchase date, distinct order count and revenue per group (per customer by default)."""
    return sales.groupBy(*group_cols).agg(
        F.max(date_of("order_purchase_timestamp")).alias("last_purchase"),
        F.count_distinct("order_id").alias("frequency"),
        sum_amount("revenue").alias("monetary"),
    )


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency``, the days from each row's ``last_purchase`` to the latest overall. ``totals`` is read twice."""
    reference_date = totals.agg(F.max("last_purchase")).first()[0]
    return totals.withColumn(
        "recency", F.datediff(F.lit(reference_date), "last_purchase")
    )


def rfm_measures(
    sales: DataFrame, group_cols: Sequence[str] = (CUSTOMER,)
) -> DataFrame:
    """Compute the RFM measures, materializing the aggregate because scoring takes multiple passes.

    Sales with a null customer id are grouped as one customer.
    """
    return with_recency(materialize(aggregate_purchases(sales, group_cols))).select(
        *group_cols, *MEASURES
    )


def compute_known_customer_measures(sales: DataFrame) -> DataFrame:
    """Compute RFM measures and drop null customers, whose purchases still count toward the recency reference date."""
    return rfm_measures(sales).filter(F.isnotnull(CUSTOMER))


def best_first_orderings() -> dict[str, Column]:
    """Return the sort key for each score where 1 is best. As in SQL, nulls sort as larger than any value."""
    terms = (
        ascending("recency"),
        descending("frequency"),
        descending("monetary", nulls_first=True),
    )
    return {
        score: sort_key(term, ascending(CUSTOMER))
        for score, term in zip(SCORES, terms, strict=True)
    }


def best_last_orderings() -> dict[str, Column]:
    """Return the sort key for each score where 5 is best. Null measures rank worst."""
    terms = (
        descending("recency", nulls_first=True),
        ascending("frequency"),
        ascending("monetary", nulls_first=True),
    )
    return {
        score: sort_key(term, ascending(CUSTOMER))
        for score, term in zip(SCORES, terms, strict=True)
    }


def with_segment(scored: DataFrame) -> DataFrame:
    """Add ``rfm_segment`` by concatenating the three scores."""
    return scored.withColumn(
        "rfm_segment", F.concat(*[F.col(score).cast("string") for score in SCORES])
    )


def with_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add the scores (1 is best) and segment to the output of ``rfm_measures``."""
    return with_segment(with_ntiles(measures, best_first_orderings(), NUM_TILES))


def build_customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the RFM table, repeating a customer's scores for each of their rows in the customer dimension."""
    return CUSTOMER_RFM.project(
        with_rfm_scores(rfm_measures(sales)).join(customers, CUSTOMER)
    )


def refresh_stored_rfm(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rebuild the RFM table from the stored fact table and customer dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    customer_rfm = build_customer_rfm(
        with_revenue(warehouse.read(FACT_ORDER_ITEMS)), warehouse.read(DIM_CUSTOMERS)
    )
    return warehouse.replace(CUSTOMER_RFM, customer_rfm)


def customer_rfm_refresh(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored RFM table (measures, scores, segment and address) directly from the feeds."""
    feeds = Feeds(spark, feed_dir)
    customer_rfm = build_customer_rfm(
        build_customer_sales(feeds), build_dim_customers(feeds)
    )
    return Warehouse(spark, warehouse_dir).replace(CUSTOMER_RFM, customer_rfm)


def approx_rfm_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score customers (1 is best) against approximate quintile boundaries, so equal measures get equal scores.

    Uses single-pass quantile sketches instead of ranking; each boundary's rank error is at most 0.01% of customers.
    """
    measures = compute_known_customer_measures(
        build_customer_sales(Feeds(spark, feed_dir))
    )
    signed_measures = [
        sign * F.col(name).cast("double")
        for name, sign in zip(MEASURES, (1, -1, -1), strict=True)
    ]
    probabilities = [tile / NUM_TILES for tile in range(1, NUM_TILES)]
    boundaries = measures.agg(
        *[
            F.percentile_approx(value, probabilities, 10_000)
            for value in signed_measures
        ]
    ).first()
    return measures.withColumns(
        {
            score: F.when(
                value.isNotNull(),
                sum((value > cutoff).cast("int") for cutoff in cutoffs or []) + 1,
            ).cast("bigint")
            for score, value, cutoffs in zip(
                SCORES, signed_measures, boundaries, strict=True
            )
        }
    )
