"""Daily backlog of open and overdue orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from stallbook.functions.times import date_of
from stallbook.operators.running_totals import with_running_totals
from stallbook.plans.star.dimensions import build_dim_orders
from stallbook.sources.feeds import Feeds

# Statuses in which an order with no delivery timestamp is still expected to be delivered.
IN_PROGRESS_STATUSES = ("created", "processing", "shipped")


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count placed and delivered orders, and end-of-day open and overdue orders, for each day with an event.

    An order is overdue from the day after its estimated delivery date. The backlog counts are running totals
    of +1/-1 events, which avoids exploding each order into one row per day.
    """
    placed_date = date_of(PURCHASED_AT_COL)
    delivered_date = F.when(
        F.isnotnull(DELIVERED_AT_COL),
        F.greatest(date_of(DELIVERED_AT_COL), placed_date),
    )
    overdue_date = F.greatest(
        F.date_add(date_of(ESTIMATED_DELIVERY_COL), 1), placed_date
    )
    is_ever_overdue = F.isnotnull(ESTIMATED_DELIVERY_COL) & (
        delivered_date.isNull() | (delivered_date > overdue_date)
    )
    event_dates = {
        "placed": placed_date,
        "delivered": delivered_date,
        "fell_due": F.when(is_ever_overdue, overdue_date),
        "caught_up": F.when(is_ever_overdue, delivered_date),
    }
    daily_counts = (
        orders.filter(
            F.isnotnull(PURCHASED_AT_COL)
            & (F.isnotnull(DELIVERED_AT_COL) | _is_in_progress())
        )
        .select(*[event_date.alias(event) for event, event_date in event_dates.items()])
        .unpivot([], list(event_dates), "event", "day")
        .filter(F.isnotnull("day"))
        .groupBy("day")
        .agg(
            *[F.count_if(F.col("event") == event).alias(event) for event in event_dates]
        )
    )
    deltas = {
        "open_orders": F.col("placed") - F.col("delivered"),
        "overdue_orders": F.col("fell_due") - F.col("caught_up"),
    }
    return with_running_totals(daily_counts, F.col("day"), deltas).select(
        "day", "placed", "delivered", *deltas
    )


def _is_in_progress() -> Column:
    return F.lower(F.trim("order_status")).isin(*IN_PROGRESS_STATUSES)


def order_backlog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return daily open and overdue order counts, showing when deliveries fell behind."""
    return compute_daily_backlog(build_dim_orders(Feeds(spark, feed_dir)))
