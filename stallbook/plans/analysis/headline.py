"""The three standard analyses. Each works on sales from either the feeds or the stored fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import average_order_value, sum_amount
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import ascending, descending, sort_key, get_top_rows
from stallbook.plans.customers.rfm import (
    MEASURES,
    SCORES,
    rfm_measures,
    with_rfm_scores,
)
from stallbook.plans.star.dimensions import CUSTOMER, build_dim_customers
from stallbook.plans.star.sales import build_customer_sales, aggregate_sales_by_order
from stallbook.sources.feeds import Feeds

# Analysis titles used in reports.
KPIS = "KPIs"
SALES_BY_STATE = "Sales by State"
TOP_RFM_CUSTOMERS = "Top RFM Customers"


def compute_kpis(sales: DataFrame) -> DataFrame:
    """Return a single row with total revenue, distinct order count and average order value."""
    totals = sales.agg(
        sum_amount("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return _with_analysis_type(
        KPIS, totals.select("*", average_order_value("total_revenue"))
    )


def sales_by_state(
    sales: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top states by revenue, counting a customer's revenue once per matching row in ``customers``.

    The customer dimension has one row per address; pass the result of ``get_primary_addresses`` to avoid
    double counting.
    """
    customer_revenue = sales.groupBy(CUSTOMER).agg(F.sum("revenue").alias("revenue"))
    state_revenue = (
        lookup_join(customers, customer_revenue, CUSTOMER)
        .groupBy("customer_state")
        .agg(sum_amount("revenue").alias("total_revenue"))
    )
    key = sort_key(
        descending("total_revenue", nulls_first=True), ascending("customer_state")
    )
    return _with_analysis_type(SALES_BY_STATE, get_top_rows(state_revenue, count, key))


def highest_rfm_scores(measures: DataFrame, count: int = 10) -> DataFrame:
    """Return the customers with the numerically highest monetary, frequency and recency scores.

    Since 1 is the best score, these are the least valuable customers; see ``rfm_best_customers`` for the most valuable.
    """
    scored = with_rfm_scores(measures).select(CUSTOMER, *MEASURES, *SCORES)
    key = sort_key(*map(descending, reversed(SCORES)), ascending(CUSTOMER))
    return _with_analysis_type(TOP_RFM_CUSTOMERS, get_top_rows(scored, count, key))


def _with_analysis_type(title: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(title).alias("analysis_type"), "*")


def kpi_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute total revenue, order count and average order value from the feeds."""
    return compute_kpis(aggregate_sales_by_order(Feeds(spark, feed_dir)))


def top_states_by_revenue(
    spark: SparkSession, feed_dir: str, count: int = 10
) -> DataFrame:
    """Return the top customer states by revenue."""
    feeds = Feeds(spark, feed_dir)
    return sales_by_state(
        build_customer_sales(feeds), build_dim_customers(feeds), count
    )


def rfm_top_customers(spark: SparkSession, feed_dir: str, count: int = 10) -> DataFrame:
    """Return the customers with the numerically highest RFM scores (1 is best)."""
    return highest_rfm_scores(
        rfm_measures(build_customer_sales(Feeds(spark, feed_dir))), count
    )
