"""Sheet datasets for the three dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions import money
from stallbook.functions.delivery import DELAYED, ON_TIME, delivery_timeline
from stallbook.functions.geo import format_zip_prefix
from stallbook.operators.joins import lookup_join
from stallbook.plans.customers.rfm import MEASURES, SCORES, build_customer_rfm
from stallbook.plans.star.dimensions import (
    CUSTOMER,
    build_dim_customers,
    build_dim_geolocation,
)
from stallbook.plans.star.sales import (
    build_customer_sales,
    aggregate_reviews_by_order,
    aggregate_sales_by_order,
    stored_review_score,
    with_revenue,
)
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import (
    CUSTOMER_RFM,
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_ORDERS,
    FACT_ORDER_ITEMS,
)
from stallbook.sources.warehouse import Warehouse

# Default segment filter for the RFM sheet.
DEFAULT_SEGMENTS = ("114", "555")

ZIP_PREFIX_COL = "customer_zip_code_prefix"


def single_value_or_asterisk(min_value: Column, max_value: Column) -> Column:
    """Return a mark's label for a non-grouping column: its only distinct value, or ``*`` if there are several."""
    return F.when(min_value != max_value, "*").otherwise(min_value.cast("string"))


def kpi_cards(sales: DataFrame) -> DataFrame:
    """Compute the three KPIs as numeric values and formatted display strings.

    Total revenue sums all prices and freight; average order value only sums items where both are non-null.
    """
    totals = sales.agg(
        money.dashboard_revenue().alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        money.sum_amount("revenue").alias("revenue"),
    )
    revenue_millions = money.divide_decimal(F.col("total_revenue"), F.lit(1_000_000))
    revenue_per_order = money.divide_decimal(F.col("revenue"), F.col("total_orders"))
    return totals.select(
        "total_revenue",
        "total_orders",
        money.average_order_value(),
        money.format_currency(revenue_millions, "M").alias("revenue_text"),
        F.format_number("total_orders", 0).alias("orders_text"),
        money.format_currency(revenue_per_order).alias("average_order_value_text"),
    )


def sales_map(
    sales: DataFrame,
    customers: DataFrame,
    geolocation: DataFrame,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Build one map mark per state and zip prefix. A customer's sales count once in each where they have an address."""
    if states:
        customers = customers.filter(F.col("customer_state").isin(list(states)))
    customer_locations = customers.groupBy(
        CUSTOMER, "customer_state", ZIP_PREFIX_COL
    ).agg(
        F.min("customer_city").alias("first_city"),
        F.max("customer_city").alias("last_city"),
    )
    customer_totals = sales.groupBy(CUSTOMER).agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")
    )
    location_revenue = (
        lookup_join(customer_locations, customer_totals, CUSTOMER, "left")
        .groupBy("customer_state", ZIP_PREFIX_COL)
        .agg(
            single_value_or_asterisk(F.min("first_city"), F.max("last_city")).alias(
                "customer_city"
            ),
            money.dashboard_revenue().alias("total_revenue"),
        )
    )
    coordinates = geolocation.withColumnsRenamed(
        {
            "geolocation_zip_code_prefix": ZIP_PREFIX_COL,
            "geolocation_lat": "latitude",
            "geolocation_lng": "longitude",
        }
    )
    return location_revenue.join(coordinates, ZIP_PREFIX_COL, "left").select(
        "customer_state",
        ZIP_PREFIX_COL,
        format_zip_prefix(ZIP_PREFIX_COL),
        "customer_city",
        "latitude",
        "longitude",
        "total_revenue",
    )


def build_rfm_sheet(
    customer_rfm: DataFrame, segments: Sequence[str] = DEFAULT_SEGMENTS
) -> DataFrame:
    """Sum measures and scores per customer in the selected segments. Values double for a customer with two addresses."""
    filtered_rfm = customer_rfm.filter(F.col("rfm_segment").isin(list(segments)))
    return filtered_rfm.groupBy(CUSTOMER, "rfm_segment").agg(
        *[F.sum(name).alias(name) for name in MEASURES + SCORES]
    )


def with_delivery_timeline(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each sale's ``delivery_timeline`` from the order dimension."""
    return lookup_join(
        sales, orders.select("order_id", delivery_timeline()), "order_id"
    )


def review_by_delivery(sales: DataFrame) -> DataFrame:
    """Sum item counts and review scores for on-time and delayed orders. Requires a ``delivery_timeline`` column."""
    return (
        sales.filter(F.col("delivery_timeline").isin(ON_TIME, DELAYED))
        .groupBy("delivery_timeline")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum(F.col("item_rows") * F.col("review_score")).alias("review_score_sum"),
        )
    )


def read_sheet(
    spark: SparkSession,
    warehouse_dir: str,
    sheet: str,
    states: Sequence[str] | None = None,
    segments: Sequence[str] = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Build one sheet from the stored tables: ``kpi_cards``, ``sales_map``, ``rfm`` or ``review_by_delivery``.

    Each sheet reads only the tables it needs, so changing ``segments`` reads only the RFM table.
    """
    read = Warehouse(spark, warehouse_dir).read

    def read_sales() -> DataFrame:
        return with_revenue(read(FACT_ORDER_ITEMS))

    sheet_builders = {
        "kpi_cards": lambda: kpi_cards(read_sales()),
        "sales_map": lambda: sales_map(
            read_sales(), read(DIM_CUSTOMERS), read(DIM_GEOLOCATION), states
        ),
        "rfm": lambda: build_rfm_sheet(read(CUSTOMER_RFM), segments),
        "review_by_delivery": lambda: review_by_delivery(
            with_delivery_timeline(read_sales(), read(DIM_ORDERS))
        ),
    }
    if sheet not in sheet_builders:
        raise ValueError(f"unknown sheet {sheet!r}; choose from {list(sheet_builders)}")
    return sheet_builders[sheet]()


def dashboard_kpi_cards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute and format the three KPI cards."""
    return kpi_cards(aggregate_sales_by_order(Feeds(spark, feed_dir)))


def dashboard_sales_map(
    spark: SparkSession, feed_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Return revenue, city and coordinates per state and zip prefix, optionally filtered by ``states``."""
    feeds = Feeds(spark, feed_dir)
    return sales_map(
        build_customer_sales(feeds),
        build_dim_customers(feeds),
        build_dim_geolocation(feeds),
        states,
    )


def dashboard_rfm_sheet(
    spark: SparkSession, feed_dir: str, segments: Sequence[str] = DEFAULT_SEGMENTS
) -> DataFrame:
    """Return measures and scores for customers in the selected RFM segments."""
    feeds = Feeds(spark, feed_dir)
    return build_rfm_sheet(
        build_customer_rfm(build_customer_sales(feeds), build_dim_customers(feeds)),
        segments,
    )


def dashboard_review_by_delivery(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sum review scores for delayed and on-time deliveries."""
    feeds = Feeds(spark, feed_dir)
    orders = aggregate_sales_by_order(feeds, delivery_timeline=delivery_timeline())
    orders_with_reviews = orders.join(
        aggregate_reviews_by_order(feeds["reviews"]), "order_id", "left"
    )
    return review_by_delivery(
        orders_with_reviews.withColumn("review_score", stored_review_score())
    )
