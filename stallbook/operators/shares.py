"""Compute each row's share of a column total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import safe_divide
from stallbook.scratch import materialize


def with_share_of_total(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add ``amount_col`` divided by its sum over all rows, or null if the sum is 0.

    ``df`` is materialized first to avoid recomputing upstream aggregations for the sum.
    """
    df = materialize(df)
    return df.withColumn(
        output_col, safe_divide(F.col(amount_col), df.agg(F.sum(amount_col)).scalar())
    )
