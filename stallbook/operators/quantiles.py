"""Exact order statistics computed from value counts.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. Counting values
first and ranking them across range partitions gives the same result for groups of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.operators.running_totals import (
    materialize_range_partitions,
    with_partitioned_running_totals,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
FENCE_FACTOR = 1.5


def describe_by_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and interpolated quartiles per group."""
    return (
        counts_with_quartiles(df, group_col, value_col)
        .groupBy(group_col, "value_count", "mean_value", *QUARTILES)
        .agg(
            F.sum(F.col("count") * (F.col(value_col) - F.col("mean_value")) ** 2).alias(
                "squares"
            ),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
        )
        .withColumn(
            "std_value", F.sqrt(F.try_divide("squares", F.col("value_count") - 1))
        )
        .select(
            group_col,
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def compute_box_plot_stats(
    df: DataFrame, group_col: str, value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the quartiles, whiskers (min and max within the fences) and outlier count per group."""
    fence_margin = FENCE_FACTOR * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(
        F.col("q1") - fence_margin, F.col("q3") + fence_margin
    )
    return (
        counts_with_quartiles(df, group_col, value_col, weight_col)
        .groupBy(group_col, "value_count", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias(
                "outlier_count"
            ),
        )
    )


def counts_with_quartiles(
    df: DataFrame, group_col: str, value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Count each non-null value per non-null group, and add the group's size, mean and quartiles.

    ``weight_col`` holds optional frequency weights. By default, each row counts once.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(group_col, value_col)
        .agg(F.sum(weight_col or F.lit(1)).alias("count"))
    )
    counts = materialize_range_partitions(counts, F.col(value_col), [group_col])
    summary = (
        with_partitioned_running_totals(
            counts, F.col(value_col), {"through": F.col("count")}
        )
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("value_count"),
            (
                F.sum(F.col("count") * F.col(value_col).cast("double")) / F.sum("count")
            ).alias("mean_value"),
            *[
                _quantile(value_col, fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ],
        )
    )
    return lookup_join(counts.select(group_col, value_col, "count"), summary, group_col)


def _quantile(value_col: str, fraction: float) -> Column:
    position = (F.col("through_total") - 1) * fraction
    lower, upper = (
        F.min(F.when(F.col("through") > index, F.col(value_col).cast("double")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
