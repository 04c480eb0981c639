"""The fact table and the pre-aggregated sales views used by downstream analyses.

A sale is one row of the inner join of order lines, customers and items. Nothing is deduplicated:
duplicate feed rows are counted again, and unmatched rows are dropped.

Only the fact table has one row per sale. The other views count duplicates before each join and
multiply the counts, which avoids join fan-out when an order is duplicated in all three feeds. Each
view row represents ``item_rows`` sales, and its ``AMOUNTS`` are the sums over those sales.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.delivery import PURCHASED_AT_COL
from stallbook.functions.money import (
    AMOUNT_TYPE,
    item_revenue,
    zero_if_null,
    sum_amount_or_zero,
)
from stallbook.functions.times import month_of
from stallbook.operators.joins import find_hot_keys, lookup_join, semi_join, salted_join
from stallbook.plans.star.dimensions import build_dim_products
from stallbook.sources.feeds import FeedFrames, with_parsed_times
from stallbook.sources.tables import FACT_ORDER_ITEMS, with_cut_text

AMOUNTS = ("revenue", "price", "freight_value")

# Item-level fact columns that order- and customer-level reports don't need.
ITEM_DETAILS = ("order_item_id", "product_id", "seller_id")


def filter_feeds_by_lines(
    feeds: FeedFrames, order_lines: DataFrame, *extra_feeds: str
) -> FeedFrames:
    """Return ``order_lines``, which should be materialized, with matching customers, items and ``extra_feeds`` rows.

    When ``order_lines`` is small, the other feeds are filtered during the scan, avoiding a full shuffle.
    """
    filtered_feeds = {
        feed: semi_join(feeds[feed], order_lines, "order_id")
        for feed in ("order_items", *extra_feeds)
    }
    return {
        "orders": order_lines,
        "customers": semi_join(feeds["customers"], order_lines, "customer_id"),
        **filtered_feeds,
    }


def build_order_lines(feeds: FeedFrames) -> DataFrame:
    """Parse each order line's timestamps and join it to its customer and shipping address."""
    return _join_lines_with_salting(
        feeds,
        with_parsed_times(feeds["orders"]),
        with_cut_text(feeds["customers"]),
        "customer_id",
    )


def sale_rows(feeds: FeedFrames) -> DataFrame:
    """Join order lines to their items, producing one row per sale."""
    return _join_lines_with_salting(
        feeds, build_order_lines(feeds), feeds["order_items"], "order_id"
    )


def _join_lines_with_salting(
    feeds: FeedFrames,
    order_lines: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join rows derived from the orders feed, salting that feed's hot keys to mitigate skew."""
    hot_keys = (
        find_hot_keys(feeds["orders"], key) if "line_no" in order_lines.columns else {}
    )
    return (
        salted_join(order_lines, other, key, hot_keys, "line_no", how)
        if hot_keys
        else join(order_lines, other, key, how)
    )


def with_revenue(items: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``item_rows`` to item rows, so the stored fact table can be used in place of any view."""
    return items.withColumns({"revenue": item_revenue(), "item_rows": F.lit(1)})


def order_sales(feeds: FeedFrames, *buyer_columns: str) -> DataFrame:
    """Aggregate sales by order line and the given columns of the customers feed."""
    order_lines = _join_lines_with_customers(feeds, buyer_columns)
    return _scale_by_copies(
        _join_lines_with_salting(
            feeds,
            order_lines,
            aggregate_items_by_order(feeds),
            "order_id",
            join=lookup_join,
        )
    )


def aggregate_sales_by_order(
    feeds: FeedFrames, **first_line_exprs: Column
) -> DataFrame:
    """Aggregate sales to one row per order, taking ``first_line_exprs`` from the order's first line.

    Both sides are pre-aggregated to one row per order, so the join has no skew and needs no additional shuffle.
    """
    first_line_aggs = [
        F.min_by(expr, "line_no").alias(name) for name, expr in first_line_exprs.items()
    ]
    orders = (
        _join_lines_with_customers(feeds, (), "left")
        .groupBy("order_id")
        .agg(F.sum("copies").alias("copies"), *first_line_aggs)
    )
    return _scale_by_copies(
        orders.filter(F.isnotnull("copies")).join(
            aggregate_items_by_order(feeds), "order_id"
        )
    )


def aggregate_items_by_order(feeds: FeedFrames) -> DataFrame:
    """Count item rows and sum their ``AMOUNTS`` per order."""
    sums = [F.sum(name).alias(name) for name in ("item_rows", *AMOUNTS)]
    return with_revenue(feeds["order_items"]).groupBy("order_id").agg(*sums)


def build_customer_sales(feeds: FeedFrames) -> DataFrame:
    """Aggregate sales by order line and customer."""
    return order_sales(feeds, "customer_unique_id")


def build_item_sales(feeds: FeedFrames, *line_columns: str) -> DataFrame:
    """Build item-level sales for seller or product analyses, split by ``line_columns`` as in ``count_order_lines``."""
    return join_items_with_line_counts(
        feeds["order_items"], count_order_lines(feeds, *line_columns)
    )


def join_items_with_line_counts(items: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Join items to the output of ``count_order_lines`` and scale their measures by ``copies``."""
    return _scale_by_copies(lookup_join(with_revenue(items), line_counts, "order_id"))


def count_order_lines(feeds: FeedFrames, *columns: str) -> DataFrame:
    """Count each order's rows as ``copies``, grouped by the given order, customer or ``purchase_month`` columns."""
    return (
        _join_lines_with_customers(feeds, columns)
        .groupBy("order_id", *columns)
        .agg(F.sum("copies").alias("copies"))
    )


def with_products(items: DataFrame, feeds: FeedFrames) -> DataFrame:
    """Add the product dimension columns to items or item sales; they are null for unmatched products."""
    return lookup_join(items, build_dim_products(feeds), "product_id", "left")


def _join_lines_with_customers(
    feeds: FeedFrames, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    customers = with_cut_text(feeds["customers"])
    customer_cols = [name for name in columns if name in customers.columns]
    customer_counts = customers.groupBy("customer_id", *customer_cols).agg(
        F.count("*").alias("copies")
    )
    order_lines = with_parsed_times(feeds["orders"]).withColumn(
        "purchase_month", month_of(PURCHASED_AT_COL)
    )
    return _join_lines_with_salting(
        feeds, order_lines, customer_counts, "customer_id", how, lookup_join
    )


def _scale_by_copies(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(name) * F.col("copies") for name in ("item_rows", *AMOUNTS)}
    ).drop("copies")


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Compute each order's payment count, total, maximum installments and most frequent type (smallest on ties)."""
    # Counting per type first keeps the aggregation buffers flat; ``mode`` would hold a map for every order.
    type_totals = (
        payments.filter(F.isnotnull("order_id"))
        .groupBy("order_id", "payment_type")
        .agg(
            F.count("*").alias("uses"),
            F.sum("payment_value").alias("paid"),
            F.max("payment_installments").alias("installments"),
        )
    )
    type_sort_key = F.when(
        F.isnotnull("payment_type"),
        F.struct((-F.col("uses")).alias("rarity"), "payment_type"),
    )
    return type_totals.groupBy("order_id").agg(
        F.sum("uses").alias("payment_count"),
        sum_amount_or_zero("paid").alias("payment_value"),
        F.max("installments").alias("payment_installments"),
        F.min(type_sort_key)["payment_type"].alias("payment_type"),
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Compute each order's score count, mean score and the truncated mean stored in the fact table (0 if unscored)."""
    return (
        reviews.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.count("review_score").alias("review_count"),
            F.avg("review_score").alias("mean_score"),
        )
        .withColumn("stored_score", zero_if_null(F.col("mean_score").cast("int")))
    )


def stored_review_score() -> Column:
    """Return the review score as stored in the fact table, for rows joined with ``aggregate_reviews_by_order``."""
    return zero_if_null("stored_score").try_cast("smallint")


def with_review_score(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the order's stored review score to each sale."""
    sales_with_reviews = lookup_join(
        sales, aggregate_reviews_by_order(reviews), "order_id", "left"
    )
    return sales_with_reviews.withColumn("review_score", stored_review_score())


def build_order_attributes(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the order-level payment and review attributes used by the fact table."""
    order_attributes = aggregate_payments_by_order(payments).join(
        aggregate_reviews_by_order(reviews), "order_id", "full"
    )
    return order_attributes.select(
        "order_id",
        "payment_value",
        "payment_installments",
        "payment_type",
        "stored_score",
    )


def build_fact_rows(sales: DataFrame, order_attributes: DataFrame) -> DataFrame:
    """Build fact rows by joining item-level sales to the output of ``build_order_attributes``.

    Order-level payment and review values are repeated on every item, so summing them counts each once per item.
    """
    return _select_fact_columns(
        lookup_join(sales, order_attributes, "order_id", "left")
    )


def build_fact(feeds: FeedFrames) -> DataFrame:
    """Build the fact table: one row per sale, with its customer, purchase time and order-level payment and review."""
    order_attributes = build_order_attributes(feeds["payments"], feeds["reviews"])
    return _select_fact_columns(
        _join_lines_with_salting(
            feeds, sale_rows(feeds), order_attributes, "order_id", "left", lookup_join
        )
    )


def _select_fact_columns(sales: DataFrame) -> DataFrame:
    attribute_exprs = {
        "payment_value": zero_if_null("payment_value").try_cast(AMOUNT_TYPE),
        "payment_installments": zero_if_null("payment_installments").cast("smallint"),
        "review_score": stored_review_score(),
    }
    return FACT_ORDER_ITEMS.project(sales.withColumns(attribute_exprs))
