"""Rankings of sellers, and of each seller's categories and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.delivery import PURCHASED_AT_COL
from stallbook.functions.money import (
    TOTAL_TYPE,
    safe_divide,
    sum_amount,
    sum_amount_or_zero,
)
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import ascending, descending, sort_key
from stallbook.operators.running_totals import with_running_totals
from stallbook.operators.tiles import with_group_ntiles
from stallbook.plans.customers import rfm
from stallbook.plans.sellers.performance import get_seller_sales
from stallbook.plans.star.dimensions import CUSTOMER, build_dim_products
from stallbook.plans.star.sales import build_item_sales
from stallbook.scratch import materialize
from stallbook.sources.feeds import Feeds


def get_top_categories(
    sales: DataFrame, products: DataFrame, count: int = 3
) -> DataFrame:
    """Return each seller's top categories by revenue, excluding sales with null revenue or no product category."""
    product_totals = (
        sales.filter(F.isnotnull("revenue"))
        .groupBy("seller_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("item_rows").alias("item_rows"))
    )
    category_totals = (
        lookup_join(
            product_totals,
            products.filter(F.isnotnull("product_category_name")),
            "product_id",
        )
        .groupBy("seller_id", "product_category_name")
        .agg(
            sum_amount("revenue").alias("revenue"),
            F.sum("item_rows").alias("item_rows"),
        )
    )
    # Spark applies the limit within each task before the shuffle, so no seller's partition can be large.
    rank = F.row_number().over(
        Window.partitionBy("seller_id").orderBy(
            F.desc("revenue"), "product_category_name"
        )
    )
    ranked = category_totals.select(
        "seller_id",
        rank.alias("row_no"),
        "product_category_name",
        "revenue",
        "item_rows",
    )
    return ranked.filter(F.col("row_no") <= count)


def seller_top_categories(
    spark: SparkSession, feed_dir: str, count: int = 3
) -> DataFrame:
    """Report each seller's top product categories by revenue."""
    feeds = Feeds(spark, feed_dir)
    return get_top_categories(get_seller_sales(feeds), build_dim_products(feeds), count)


def rank_sellers_by_state(sales: DataFrame) -> DataFrame:
    """Compute revenue, orders, market share and rank per seller and customer state. Tied sellers share a rank."""
    seller_totals = materialize(
        sales.filter(F.isnotnull("revenue"))
        .groupBy("seller_id", "customer_state")
        .agg(
            sum_amount("revenue").alias("revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )
    # Rank distinct revenue values rather than sellers, so any number of ties collapses to a single row.
    revenue_groups = seller_totals.groupBy("customer_state", "revenue").agg(
        F.count("*").alias("tied"), F.sum("revenue").alias("tied_revenue")
    )
    weights = {"sellers": F.col("tied"), "market": F.col("tied_revenue")}
    join_key = F.struct("customer_state", "revenue").alias("level")
    ranks = with_running_totals(
        revenue_groups, -F.col("revenue"), weights, ["customer_state"]
    ).select(
        join_key,
        safe_divide(F.col("revenue"), F.col("market_total")).alias("market_share"),
        (F.col("sellers") - F.col("tied") + 1).alias("state_rank"),
    )
    return lookup_join(seller_totals.select("*", join_key), ranks, "level").drop(
        "level"
    )


def seller_sales_by_state(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report each seller's revenue, market share and rank in each customer state."""
    return rank_sellers_by_state(
        get_seller_sales(Feeds(spark, feed_dir), "customer_state")
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank sellers by descending revenue, with cumulative revenue and cumulative revenue share."""
    seller_revenue = sales.groupBy("seller_id").agg(
        sum_amount_or_zero("revenue").alias("revenue")
    )
    key = sort_key(descending("revenue"), ascending("seller_id"))
    return with_running_totals(
        seller_revenue, key, {"seller_rank": F.lit(1), "running": F.col("revenue")}
    ).select(
        "seller_id",
        "seller_rank",
        "revenue",
        F.col("running").cast(TOTAL_TYPE).alias("cumulative_revenue"),
        safe_divide(F.col("running"), F.col("running_total")).alias("cumulative_share"),
    )


def seller_revenue_concentration(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank all sellers by revenue and report the top sellers' cumulative share of the marketplace."""
    return compute_revenue_concentration(get_seller_sales(Feeds(spark, feed_dir)))


def compute_rfm_by_seller(sales: DataFrame) -> DataFrame:
    """Compute customer RFM measures and scores (1 is best) per seller. Recency is relative to the latest sale overall."""
    group_cols = ["seller_id", CUSTOMER]
    measures = rfm.rfm_measures(sales, group_cols).dropna(subset=group_cols)
    return rfm.with_segment(
        with_group_ntiles(
            measures, rfm.best_first_orderings(), rfm.NUM_TILES, "seller_id"
        )
    )


def seller_customer_rfm(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score each seller's customers by recency, frequency and monetary value."""
    return compute_rfm_by_seller(
        build_item_sales(Feeds(spark, feed_dir), CUSTOMER, PURCHASED_AT_COL)
    )
