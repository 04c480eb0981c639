"""Sales by state, month and category. Each sale is attributed to the state of its order's shipping address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.money import average_order_value, safe_divide, sum_amount
from stallbook.functions.sketches import build_hll_sketch
from stallbook.plans.star.sales import (
    count_order_lines,
    order_sales,
    join_items_with_line_counts,
    with_products,
)
from stallbook.sources.feeds import Feeds

CATEGORY = "product_category_name"
STATE = "customer_state"
MONTH = "purchase_month"
MARKET_KEYS = (STATE, MONTH)

# Maps each of the cube's order count columns to its grouping columns. Entries must stay in grouping ID order.
ORDER_COUNT_GROUPINGS = {
    "market_orders": MARKET_KEYS,
    "state_orders": (STATE,),
    "month_orders": (MONTH,),
    "all_orders": (),
}


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute revenue, order count, average order value and month-over-month growth per state and month."""
    monthly_sales = (
        sales.groupBy(*MARKET_KEYS)
        .agg(
            sum_amount("revenue").alias("revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .filter(F.isnotnull(MONTH))
    )
    state_window = Window.partitionBy(STATE).orderBy(MONTH)
    is_consecutive_month = F.lag(MONTH).over(state_window) == F.add_months(MONTH, -1)
    previous_revenue = F.when(is_consecutive_month, F.lag("revenue").over(state_window))
    return monthly_sales.select(
        "*", average_order_value(), previous_revenue.alias("previous_revenue")
    ).withColumn(
        "growth",
        safe_divide(
            F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue")
        ),
    )


def state_monthly_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report revenue, orders, average order value and growth per state and month to identify growing markets."""
    return compute_monthly_growth(order_sales(Feeds(spark, feed_dir), STATE))


def build_sales_cube(items: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Build a cube of revenue and exact distinct orders over category, state and month, with grouping IDs.

    ``cube`` with a distinct count would shuffle every sale eight times. Instead, orders are deduplicated once
    into counts that are additive across states and months, so only cell totals are shuffled and rolled up.
    """
    grouping_id = F.grouping_id().cast("int")
    grouping_sets = [
        ["all_categories", CATEGORY, *group_cols]
        for group_cols in ORDER_COUNT_GROUPINGS.values()
    ]
    cube = (
        _build_cube_cells(items, line_counts)
        .groupingSets(grouping_sets, "all_categories", CATEGORY, *MARKET_KEYS)
        .agg(
            (4 * F.col("all_categories").cast("int") + grouping_id).alias(
                "summed_over"
            ),
            sum_amount("revenue").alias("revenue"),
            F.get(F.array(*map(F.sum, ORDER_COUNT_GROUPINGS)), grouping_id).alias(
                "total_orders"
            ),
        )
    )
    return cube.select(
        "summed_over",
        CATEGORY,
        *MARKET_KEYS,
        "revenue",
        "total_orders",
        average_order_value(),
    )


def _build_cube_cells(items: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Aggregate revenue and the ``ORDER_COUNT_GROUPINGS`` counts per state and month, by category and overall.

    ``line_counts`` has one row per order, state and month. Within each subtotal, only an order's first row is counted.
    """
    first_row_flags = {
        name: F.row_number().over(
            Window.partitionBy("order_id", *group_cols).orderBy(*MARKET_KEYS)
        )
        == 1
        for name, group_cols in ORDER_COUNT_GROUPINGS.items()
    }
    category = F.when(~F.col("all_categories"), F.col(CATEGORY)).alias(CATEGORY)
    return (
        join_items_with_line_counts(items, line_counts.withColumns(first_row_flags))
        .withColumn("all_categories", F.explode(F.lit([False, True])))
        .groupBy(
            "order_id", "all_categories", category, *MARKET_KEYS, *ORDER_COUNT_GROUPINGS
        )
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("all_categories", CATEGORY, *MARKET_KEYS)
        .agg(
            F.sum("revenue").alias("revenue"),
            *[F.count_if(name).alias(name) for name in ORDER_COUNT_GROUPINGS],
        )
    )


def revenue_cube(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report sales KPIs for every combination of category, state and month, including all subtotals."""
    feeds = Feeds(spark, feed_dir)
    return build_sales_cube(
        with_products(feeds["order_items"], feeds),
        count_order_lines(feeds, *MARKET_KEYS),
    )


def build_approx_sales_rollup(sales: DataFrame) -> DataFrame:
    """Compute exact revenue and approximate distinct orders and customers per state and month, with subtotals.

    HyperLogLog sketches are built once at the finest grain, then merged for the subtotals.
    """
    sketches = sales.groupBy(*MARKET_KEYS).agg(
        F.sum("revenue").alias("revenue"),
        build_hll_sketch("order_id").alias("orders"),
        build_hll_sketch("customer_unique_id").alias("customers"),
    )
    cube = sketches.cube(*MARKET_KEYS).agg(
        F.grouping_id().cast("int").alias("summed_over"),
        sum_amount("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return cube.select("summed_over", *cube.drop("summed_over").columns)


def approx_state_month_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per state and month, with subtotals, for fast dashboard filters."""
    return build_approx_sales_rollup(
        order_sales(Feeds(spark, feed_dir), STATE, "customer_unique_id")
    )
