"""The two definitions of a late delivery. Both read an order's parsed delivery and promised times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.times import days_between

PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
SHIPPED_AT_COL = "order_delivered_carrier_date"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

# Display labels used in reports.
ON_TIME = "On-Time or Early"
DELAYED = "Delayed"
IN_TRANSIT = "In Transit"


def is_delayed() -> Column:
    """Return whether delivery was later than estimated by any amount, or null if either timestamp is null."""
    return F.col(DELIVERED_AT_COL) > F.col(ESTIMATED_DELIVERY_COL)


def delivery_timeline() -> Column:
    """Classify orders for the dashboards: any delay is late, and an order missing either timestamp is in transit."""
    return (
        F.when(is_delayed(), DELAYED)
        .when(~is_delayed(), ON_TIME)
        .otherwise(IN_TRANSIT)
        .alias("delivery_timeline")
    )


def delivery_delay_days() -> Column:
    """Return days past the estimated delivery time, rounded down: 12 hours late is 0 and 12 hours early is -1."""
    return (
        F.floor(days_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL))
        .cast("int")
        .alias("delivery_delay")
    )


def delivery_timeliness() -> Column:
    """Classify orders for exploratory analysis: a delay of a full day or more is late; undelivered is not late."""
    return (
        F.when(delivery_delay_days() > 0, DELAYED)
        .otherwise(ON_TIME)
        .alias("delivery_timeliness")
    )
