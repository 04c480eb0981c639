"""Revenue measures and currency formatting for the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(38,2)"


def item_revenue() -> Column:
    """Return price plus freight for one order item, or null if either is null."""
    return F.col("price") + F.col("freight_value")


def sum_amount(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amount_or_zero(amount: Column | str) -> Column:
    return zero_if_null(sum_amount(amount))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def dashboard_revenue() -> Column:
    """Return total price plus total freight. Unlike ``item_revenue``, an item missing one still adds the other."""
    return (F.sum("price") + F.sum("freight_value")).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def average_order_value(revenue_col: str = "revenue") -> Column:
    return safe_divide(F.col(revenue_col), F.col("total_orders")).alias(
        "average_order_value"
    )


def format_currency(amount: Column, suffix: str = "") -> Column:
    """Format a decimal amount as ``$1,072.30``, or ``($5.00)`` if negative, rounding half away from zero."""
    formatted = F.concat(
        F.lit("$"), F.format_number(F.round(F.abs(amount), 2), 2), F.lit(suffix)
    )
    return F.when(amount < 0, F.concat(F.lit("("), formatted, F.lit(")"))).otherwise(
        formatted
    )


def divide_decimal(amount: Column, divisor: Column) -> Column:
    """Divide decimals with enough scale to avoid double rounding when the result is rounded to cents."""
    return F.try_divide(amount.cast("decimal(24,2)"), divisor.cast("decimal(19,0)"))
